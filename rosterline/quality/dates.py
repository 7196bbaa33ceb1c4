"""Profile sentinel dates in the sources and detect those that leak into the conformed tables."""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, when

from rosterline.codes import MEMBER, SOURCE_VERSION_KEY
from rosterline.conform.core import member_id
from rosterline.conform.model import UPSTREAM_ENTITIES, ConformedModel
from rosterline.conform.satellites import is_member_identifier
from rosterline.functions.dates import (
    PLAUSIBLE_DATE_BOUNDS,
    Bounds,
    cast_to_date,
    is_plausible,
)
from rosterline.functions.logic import any_of
from rosterline.functions.numbers import total
from rosterline.operators.filters import (
    filter_current_rows,
    drop_soft_deleted,
    version_as_of,
)
from rosterline.operators.joins import join_skewed, scope_to_version
from rosterline.operators.reshape import unpivot_columns, union_all
from rosterline.session import run_in_parallel
from rosterline.sources.extract import Extract
from rosterline.sources.scratch import store_table
from rosterline.sources.tables import CONFORMED_TABLES

type Columns = Mapping[str, Sequence[str]]

# Business date columns by source table.
SOURCE_DATES = {
    "member_history": (
        "member_birth_date",
        "member_death_date",
        "member_effective_date",
        "member_termination_date",
    ),
    "plan_selection": ("member_plan_start_date", "member_plan_end_date"),
    "postal_address": ("eff_date", "end_date"),
    "member_other_id": ("effective_start_date", "effective_end_date"),
    "member_provider": (
        "member_provider_effective_date",
        "member_provider_expiration_date",
    ),
    "compliance_program": ("member_compl_prog_eff_date", "member_compl_prog_term_date"),
    "other_insurance": ("effective_date", "termination_date"),
}

# The two date columns that determine whether coverage has ended.
END_DATES = {
    "member_history": ("member_termination_date",),
    "plan_selection": ("member_plan_end_date",),
}

# Conformed tables with at least one uncleaned or partially cleaned date column.
PARTLY_CLEANED = (
    "member",
    "span",
    "identifier",
    "provider",
    "compliance_program",
    "other_insurance",
)


def _rows_in_scope(model: ConformedModel, source: str) -> DataFrame:
    """Return the source rows in scope for a load, before required-value checks and deduplication."""
    df = drop_soft_deleted(model.extract.table(source))
    match source:
        case "member_history":
            return version_as_of(df, model.as_of)
        case "other_insurance":
            df = version_as_of(df, model.as_of)
        case "member_other_id":
            df = df.filter(is_member_identifier())
        case "member_provider":
            df = filter_current_rows(df, "member_provider_current_flag")
        case "compliance_program":
            df = filter_current_rows(df, "member_compl_prog_current_flag")
    if SOURCE_VERSION_KEY in df.columns:
        return scope_to_version(df, model.roster)
    return join_skewed(df.select("*", member_id()), model.roster.select(MEMBER), MEMBER)


def _unpivot_source_dates(
    model: ConformedModel, columns: Columns, only_outside: Bounds | None = None
) -> DataFrame:
    unpivoted_dfs = []
    for source, date_cols in columns.items():
        dates_df = _rows_in_scope(model, source).select(
            *[cast_to_date(name).alias(name) for name in date_cols]
        )
        if only_outside:
            dates_df = dates_df.filter(
                any_of(~is_plausible(name, only_outside) for name in date_cols)
            )
        unpivoted_dfs.append(unpivot_columns(dates_df, date_cols, source_table=source))
    return union_all(unpivoted_dfs)


def sentinel_values(
    model: ConformedModel,
    bounds: Bounds = PLAUSIBLE_DATE_BOUNDS,
    columns: Columns = SOURCE_DATES,
) -> DataFrame:
    """Count rows per out-of-bounds date in each source column, most frequent first."""
    return (
        _unpivot_source_dates(model, columns, only_outside=bounds)
        .filter(~is_plausible("value", bounds))
        .groupBy("source_table", "column_name", col("value").alias("sentinel_value"))
        .agg(count("*").alias("row_count"))
        .orderBy("source_table", "column_name", desc("row_count"), "sentinel_value")
    )


def date_profile(
    model: ConformedModel,
    bounds: Bounds = PLAUSIBLE_DATE_BOUNDS,
    columns: Columns = END_DATES,
) -> DataFrame:
    """Return null, valid and sentinel counts and the valid date range for each source column."""
    date_col = col("value")
    valid_date = when(is_plausible(date_col, bounds), date_col)
    return (
        _unpivot_source_dates(model, columns)
        .groupBy("source_table", "column_name")
        .agg(
            count("*").alias("total_rows"),
            count_if(date_col.isNull()).alias("null_rows"),
            count(valid_date).alias("real_rows"),
            count_if(~is_plausible(date_col, bounds)).alias("sentinel_rows"),
            F.min(valid_date).alias("earliest_real"),
            F.max(valid_date).alias("latest_real"),
        )
        .orderBy("source_table", "column_name")
    )


class DateAudit(NamedTuple):
    """The ``sentinel_values`` and ``date_profile`` reports for one as-of date."""

    placeholders: DataFrame
    profile: DataFrame


def audit_dates(
    extract: Extract,
    path: str,
    as_of: date | None = None,
    bounds: Bounds = PLAUSIBLE_DATE_BOUNDS,
) -> DateAudit:
    """Build both date reports for ``as_of`` (default: today) and write them under a new path."""
    model = ConformedModel(extract, as_of or date.today())
    reports = DateAudit(
        sentinel_values(model, bounds), date_profile(model, bounds)
    )._asdict()

    def write_report(name: str) -> DataFrame:
        return store_table(reports[name], f"{path}/{name}")

    return DateAudit(*run_in_parallel(extract.spark, write_report, reports))


def sentinel_drift(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two ``sentinel_values`` reports and classify the change in each sentinel's count."""
    old_count = col("old_rows")
    new_count = col("new_rows")
    drift = (
        when(old_count == 0, "NEW")
        .when(new_count == 0, "GONE")
        .when(new_count > old_count, "UP")
        .when(new_count < old_count, "DOWN")
        .otherwise("SAME")
    )
    reports = {"old_rows": old_df, "new_rows": new_df}
    return (
        union_all(
            df.withColumnRenamed("row_count", name) for name, df in reports.items()
        )
        .groupBy("source_table", "column_name", "sentinel_value")
        .agg(*map(total, reports))
        .withColumn("drift", drift)
    )


def find_leaked_sentinels(
    model: ConformedModel, entities: Sequence[str] = PARTLY_CLEANED
) -> DataFrame:
    """Return each sentinel date in the conformed tables with its row and member counts."""
    unpivoted_dfs = []
    for entity in entities:
        date_cols = CONFORMED_TABLES[entity].date_columns
        # The upstream table has the same rows and dates but needs fewer joins.
        df = model.table(UPSTREAM_ENTITIES.get(entity, entity))
        df = df.filter(any_of(~is_plausible(name) for name in date_cols))
        unpivoted_dfs.append(
            unpivot_columns(df, date_cols, entity_name=entity, member=col(MEMBER))
        )
    return (
        union_all(unpivoted_dfs)
        .filter(~is_plausible("value"))
        .groupBy("entity_name", "column_name", col("value").alias("sentinel_value"))
        .agg(count("*").alias("row_count"), count_distinct("member").alias("members"))
    )
