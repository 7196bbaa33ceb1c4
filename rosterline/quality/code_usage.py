"""Find unmatched codes: data values missing from crosswalks, and feed settings that match no data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    count_distinct,
    explode,
    lit,
    trim,
    when,
)

from rosterline.codes import MEMBER, PLAN
from rosterline.conform.addresses import is_home_address
from rosterline.conform.assignments import is_pseudo_location
from rosterline.conform.core import member_id
from rosterline.conform.crosswalks import is_current_entry
from rosterline.conform.model import ConformedModel
from rosterline.conform.satellites import stage_languages
from rosterline.functions.text import clean_text, map_codes, split_list, with_default
from rosterline.operators.filters import drop_soft_deleted, is_unexpired
from rosterline.operators.joins import join_lookup, scope_to_members
from rosterline.operators.reshape import unpivot_columns, union_all

# The conformed column that the items of each list setting are matched against.
MATCHED_COLUMNS = {
    "member_status_filter": "member_status_code",
    "county_filter": "county_2char_code",
    "benefit_plan_filter": PLAN,
    "capitation_network_scope": "supplier_network_identifier",
    "capitation_supplier_scope": "supplier_identifier",
    "wellrec_county_exception": "county_2char_code",
    "exclude_hcp_list": "hcp_number",
    "exclude_benefit_plan_list": PLAN,
}


def _count_unresolved(
    usage_df: DataFrame, lookup_df: DataFrame, **labels: str
) -> DataFrame:
    """Count distinct members for each code that has no current lookup entry.

    ``usage_df`` holds (member, code) rows and ``lookup_df`` holds (code, is_current) rows.
    """
    known_codes_df = lookup_df.groupBy("code").agg(
        bool_or("is_current").alias("is_current")
    )
    counts_df = (
        usage_df.dropna(subset="code")
        .groupBy("code")
        .agg(count_distinct(MEMBER).alias("members"))
    )
    is_current = col("is_current")
    cause = when(is_current.isNull(), "UNKNOWN").otherwise("EXPIRED")
    label_cols = [lit(value).alias(name) for name, value in labels.items()]
    unresolved_df = counts_df.join(known_codes_df, "code", "left").filter(
        ~is_current.eqNullSafe(True)
    )
    return unresolved_df.select(*label_cols, "code", cause.alias("cause"), "members")


def unresolved_codes(model: ConformedModel) -> DataFrame:
    """Return the county and language codes in use that have no current crosswalk entry."""
    counties_df = model.chosen_versions().select(
        MEMBER, col("hcp_number").alias("code")
    )
    county_lookup_df = model.hcp.selectExpr("hcp_number AS code", "true AS is_current")
    languages_df = stage_languages(
        model.extract.details("LANGUAGE"), model.roster
    ).select(member_id(), clean_text("language_domain_code").alias("code"))
    language_lookup_df = model.extract.crosswalk("LANGUAGE").select(
        trim("lang_hrp_code").alias("code"),
        is_current_entry(model.now).alias("is_current"),
    )
    checks = {
        "COUNTY": (counties_df, county_lookup_df),
        "LANGUAGE": (languages_df, language_lookup_df),
    }
    # Nearly all rows resolve, so drop those with an anti join before the aggregation shuffle.
    return union_all(
        _count_unresolved(
            join_lookup(usage_df, lookup_df.filter("is_current"), "code", "left_anti"),
            lookup_df,
            xwalk_name=name,
        )
        for name, (usage_df, lookup_df) in checks.items()
    )


def unresolved_providers(model: ConformedModel) -> DataFrame:
    """Return the assigned suppliers and non-pseudo locations that have no unexpired record."""
    history_df = drop_soft_deleted(model.extract.table("supplier_history"))
    assignments = {
        "SUPPLIER": ("supplier", model.assignment),
        "LOCATION": (
            "supplier_location",
            model.assignment.filter(~is_pseudo_location()),
        ),
    }
    return union_all(
        _count_unresolved(
            df.select(MEMBER, col(f"{prefix}_identifier").alias("code")),
            history_df.filter(col("record_kind") == kind).select(
                trim(f"{prefix}_hcc_id").alias("code"),
                is_unexpired(model.as_of).alias("is_current"),
            ),
            record_kind=kind,
        )
        for kind, (prefix, df) in assignments.items()
    )


def count_setting_matches(settings_df: DataFrame, model: ConformedModel) -> DataFrame:
    """Count the members that exactly match each item in each feed's list settings.

    Values that no feed lists are filtered out before the shuffle.
    """
    join_keys = ["column_name", "value"]
    items_df = unpivot_columns(
        settings_df, list(MATCHED_COLUMNS), feed_code=col("feed_code")
    ).select(
        "feed_code",
        col("column_name").alias("setting"),
        map_codes("column_name", MATCHED_COLUMNS).alias("column_name"),
        explode(array_distinct(split_list("value"))).alias("value"),
    )
    value_sources = [
        (model.member, ["member_status_code", "hcp_number"]),
        (model.address.filter(is_home_address()), ["county_2char_code"]),
        (model.span, [PLAN]),
        (
            scope_to_members(model.assignment, model.roster),
            ["supplier_network_identifier", "supplier_identifier"],
        ),
    ]
    values_df = union_all(
        unpivot_columns(df, columns, member=col(MEMBER))
        for df, columns in value_sources
    )
    matched_df = join_lookup(
        values_df, items_df.select(*join_keys), join_keys, "left_semi"
    )
    counts_df = matched_df.groupBy(*join_keys).agg(
        count_distinct("member").alias("members")
    )
    return items_df.join(counts_df, join_keys, "left").select(
        "feed_code",
        "setting",
        col("value").alias("item"),
        with_default("members", default=0).alias("matching_members"),
    )
