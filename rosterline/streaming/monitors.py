"""Streaming counts over deduplicated source rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, trunc

from rosterline.codes import OPEN_END_PLACEHOLDERS, SOURCE_VERSION_KEY
from rosterline.functions.dates import cast_to_date, is_plausible
from rosterline.functions.text import truncate_text
from rosterline.operators.filters import drop_soft_deleted, is_deleted
from rosterline.operators.reshape import unpivot_columns
from rosterline.streaming.live_table import LiveTable, upsert_into_table


def live_placeholder_counts(selections: DataFrame, folder: str) -> LiveTable:
    """Count placeholder dates in plan selections and flag those that the span load cleans."""
    row_key = "member_plan_sel_hist_fact_key"
    start_column = "member_plan_start_date"
    end_column = "member_plan_end_date"
    key_columns = ["column_name", "sentinel_value"]
    is_cleaned = (col("column_name") == end_column) & col("sentinel_value").isin(
        *OPEN_END_PLACEHOLDERS
    )
    counts_df = (
        unpivot_columns(
            drop_soft_deleted(selections),
            [start_column, end_column],
            row_key=col(row_key),
        )
        .withColumn("sentinel_value", cast_to_date("value"))
        .filter(~is_plausible("sentinel_value"))
        .dropDuplicates(["row_key", "column_name"])
        .groupBy(*key_columns)
        .agg(count("*").alias("row_count"), F.min("row_key").alias("first_row_key"))
        .withColumn("cleaned_by_load", is_cleaned)
    )
    return upsert_into_table(counts_df, folder, key_columns)


def live_version_activity(history: DataFrame, folder: str) -> LiveTable:
    """Count member versions by status and effective week. Weeks start on Monday."""
    key_columns = ["week_start", "member_status_code"]
    counts_df = (
        history.filter(is_plausible("version_eff_date"))
        .select(
            SOURCE_VERSION_KEY,
            trunc(cast_to_date("version_eff_date"), "week").alias("week_start"),
            truncate_text("member_status", 1).alias("member_status_code"),
            is_deleted().alias("is_deleted"),
        )
        .dropDuplicates([SOURCE_VERSION_KEY])
        .groupBy(*key_columns)
        .agg(
            count("*").alias("versions"),
            count_if("is_deleted").alias("deleted_versions"),
        )
    )
    return upsert_into_table(counts_df, folder, key_columns)
