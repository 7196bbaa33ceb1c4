"""Report source rows that the core load deduplicates, and whether their values conflict."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, max_by, struct

from rosterline.codes import MEMBER, SPAN_END, SPAN_KEY, VERSION_KEY
from rosterline.conform.core import stage_members, stage_spans
from rosterline.operators.joins import scope_to_members

COMPARED_COLUMNS = {
    "status_differs": "member_status_code",
    "hcp_differs": "hcp_number",
    "birth_date_differs": "birth_date",
}


def _has_multiple_values(column: str) -> Column:
    """Check whether a group has multiple distinct values, including null, without collecting them."""
    return ~F.min(column).eqNullSafe(F.max(column)) | ~count(column).isin(0, count("*"))


def conflicting_versions(member_history_df: DataFrame, as_of: date) -> DataFrame:
    """Report members with multiple effective versions, the version kept and the fields that differ."""
    versions_df = stage_members(member_history_df, as_of).select(
        MEMBER, VERSION_KEY, "enrollment_start_date", *COMPARED_COLUMNS.values()
    )
    return (
        versions_df.distinct()
        .groupBy(MEMBER)
        .agg(
            count("*").alias("versions"),
            F.max(struct("enrollment_start_date", VERSION_KEY))[VERSION_KEY].alias(
                "kept_version_key"
            ),
            F.max(VERSION_KEY).alias("newest_version_key"),
            *[
                _has_multiple_values(column).alias(name)
                for name, column in COMPARED_COLUMNS.items()
            ],
        )
        .filter(col("versions") > 1)
    )


def conflicting_span_ends(
    plan_selection_df: DataFrame, members_df: DataFrame
) -> DataFrame:
    """Report spans with conflicting end dates, comparing the loaded date to the latest version's."""
    end_dates_df = (
        stage_spans(plan_selection_df)
        .groupBy(*SPAN_KEY, SPAN_END)
        .agg(
            count_distinct(VERSION_KEY).alias("statements"),
            F.max(VERSION_KEY).alias("newest"),
        )
    )
    loaded_end = F.max(SPAN_END)
    latest_version_end = max_by(SPAN_END, "newest")
    spans_df = end_dates_df.groupBy(*SPAN_KEY).agg(
        F.sum("statements").alias("statements"),
        count("*").alias("distinct_ends"),
        loaded_end.alias("loaded_end_date"),
        latest_version_end.alias("newest_end_date"),
        bool_or(col(SPAN_END).isNull()).alias("open_lost"),
        (~latest_version_end.eqNullSafe(loaded_end)).alias("newest_overruled"),
    )
    return scope_to_members(spans_df.filter(col("distinct_ends") > 1), members_df)
