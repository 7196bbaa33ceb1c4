"""Core tables of the conformed model: county plan codes (HCP), members and coverage spans."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, trim

from rosterline.codes import (
    MEMBER,
    PLAN,
    SOURCE_VERSION_KEY,
    SPAN_END,
    SPAN_KEY,
    SPAN_START,
    VERSION_KEY,
)
from rosterline.functions.dates import cast_to_date, null_listed_dates
from rosterline.functions.numbers import parse_integer
from rosterline.functions.text import clean_text, truncate_text
from rosterline.operators.filters import (
    drop_soft_deleted,
    is_effective,
    filter_required_values,
    filter_valid_spans,
)
from rosterline.operators.joins import nullify_orphan_keys, scope_to_members
from rosterline.operators.ranking import keep_first_per_key, limit_rows
from rosterline.operators.reshape import max_per_key

# Source columns that must be populated for a row to be loaded.
MEMBER_REQUIRED_COLUMNS = ("member_hcc_id", "member_status")
SPAN_REQUIRED_COLUMNS = (
    "member_hcc_id",
    "benefit_plan_hcc_id",
    "member_plan_start_date",
)

NAME_PARTS = ("last_name", "first_name", "middle_name", "name_prefix", "name_suffix")


def member_id() -> Column:
    """Return the conformed member identifier for a source row."""
    return trim("member_hcc_id").alias(MEMBER)


def conform_hcp(county_crosswalk: DataFrame) -> DataFrame:
    """Return one row per county plan code, resolving conflicts with each column's maximum."""
    counties = filter_required_values(
        county_crosswalk, not_blank=["state_hcp_num"]
    ).select(
        trim("state_hcp_num").alias("hcp_number"),
        col("county_name").alias("hcp_name"),
        truncate_text("county_code", 2).alias("county_code"),
        parse_integer("county_no", "smallint").alias("county_number"),
        truncate_text("program", 30).alias("county_program_name"),
    )
    return max_per_key(counties, ["hcp_number"])


def stage_member_versions(member_history: DataFrame) -> DataFrame:
    """Clean all valid member versions, keeping their effective and expiration dates."""
    return filter_required_values(
        drop_soft_deleted(member_history), MEMBER_REQUIRED_COLUMNS
    ).select(
        member_id(),
        *[clean_text(f"member_{part}").alias(part) for part in NAME_PARTS],
        cast_to_date("member_birth_date").alias("birth_date"),
        cast_to_date("member_death_date").alias("death_date"),
        truncate_text("member_gender_code", 1).alias("gender_code"),
        truncate_text("marital_status_code", 1).alias("marital_status_code"),
        lit(None).cast("string").alias("medicare_status_code"),
        truncate_text("is_native_american_alaskan", 1).alias(
            "native_american_alaskan_flag"
        ),
        truncate_text("member_status", 1).alias("member_status_code"),
        clean_text("hcp_number").alias("hcp_number"),
        cast_to_date("member_effective_date").alias("enrollment_start_date"),
        null_listed_dates("member_termination_date").alias("enrollment_end_date"),
        lit("N").alias("ccs_flag"),
        clean_text("employment_status_code").alias("employment_status_code"),
        col(SOURCE_VERSION_KEY).alias(VERSION_KEY),
        "version_eff_date",
        "version_exp_date",
    )


def stage_members(
    member_history: DataFrame, as_of: date, row_limit: int = 0
) -> DataFrame:
    """Stage member versions effective on ``as_of``. A positive ``row_limit`` caps a trial run."""
    effective_versions = stage_member_versions(member_history).filter(
        is_effective(as_of)
    )
    staged = effective_versions.drop("version_eff_date", "version_exp_date")
    return limit_rows(staged, row_limit, [MEMBER, VERSION_KEY])


def version_precedence() -> list[Column]:
    """Return the sort order for overlapping versions: latest enrollment, then highest key."""
    return [desc("enrollment_start_date"), desc(VERSION_KEY)]


def choose_versions(staged: DataFrame) -> DataFrame:
    """Deduplicate members, keeping the highest-precedence version of each."""
    return keep_first_per_key(staged, [MEMBER], version_precedence())


def conform_members(members: DataFrame, hcp: DataFrame) -> DataFrame:
    """Finalize member rows by nulling county plan codes that are missing from the crosswalk."""
    return nullify_orphan_keys(members, hcp, "hcp_number")


def span_bounds() -> dict[str, Column]:
    """Return expressions for a plan selection's span key and exclusive end date (null if open)."""
    return {
        MEMBER: member_id(),
        PLAN: truncate_text(trim("benefit_plan_hcc_id"), 50),
        SPAN_START: cast_to_date("member_plan_start_date"),
        SPAN_END: null_listed_dates("member_plan_end_date"),
    }


def stage_spans(plan_selection: DataFrame) -> DataFrame:
    """Clean all valid span records, including those with no matching member."""
    spans = filter_required_values(
        drop_soft_deleted(plan_selection), SPAN_REQUIRED_COLUMNS
    ).select(
        *[expr.alias(name) for name, expr in span_bounds().items()],
        truncate_text("is_fullscope", 1).alias("full_scope_flag"),
        truncate_text("is_soc", 1).alias("share_of_cost_flag"),
        clean_text("member_terminate_reason_name").alias("terminate_reason_name"),
        clean_text("disenroll_reason").alias("disenroll_reason"),
        col("member_plan_sel_hist_fact_key").alias(VERSION_KEY),
    )
    return filter_valid_spans(spans, SPAN_START, SPAN_END)


def conform_spans(plan_selection: DataFrame, members: DataFrame) -> DataFrame:
    """Return one span per member, plan and start date, preferring closed spans to open ones.

    Spans are deduplicated before the join to members to limit skew: a holding account contributes
    only one row per plan and start date, however many source rows it has.
    """
    return scope_to_members(max_per_key(stage_spans(plan_selection), SPAN_KEY), members)
