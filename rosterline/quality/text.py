"""Profile source string columns and audit truncation to the outbound field widths.

Both reports pre-aggregate by value, so a dominant value collapses to one row for the shuffle and
distinct counts are exact.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    left,
    lit,
    posexplode,
    trim,
    when,
)

from rosterline.codes import OUTBOUND_WIDTHS
from rosterline.conform.model import ConformedModel
from rosterline.functions.numbers import total
from rosterline.functions.text import map_codes
from rosterline.operators.reshape import constant_rows, unpivot_columns, union_all


def _profile_table(source: str, df: DataFrame) -> DataFrame:
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    value = col("value")
    trimmed = col("trimmed")
    col_index = col("place")
    value_counts_df = (
        df.select(posexplode(array(*string_cols)).alias("place", "value"))
        .filter(value.isNotNull())
        .withColumn("trimmed", trim(value))
        .groupBy(col_index, trimmed)
        .agg(
            count("*").alias("rows"),
            count_if(value != trimmed).alias("padded"),
            F.max(F.length(value)).alias("max_length"),
        )
    )
    col_indexes_df = df.sparkSession.range(0, len(string_cols), 1, 1).toDF("place")
    total_rows = df.agg(count("*")).scalar()
    return (
        union_all([value_counts_df, col_indexes_df])
        .groupBy(col_index)
        .agg(
            total("rows"),
            total(when(trimmed == "", col("rows")), "blank_rows"),
            total(when(trimmed != "", col("padded")), "padded_rows"),
            F.max("max_length").alias("max_length"),
            count_if(trimmed != "").alias("distinct_values"),
        )
        .select(
            lit(source).alias("source_table"),
            lit(string_cols)[col_index].alias("column_name"),
            total_rows.alias("total_rows"),
            (total_rows - col("rows")).alias("null_rows"),
            "blank_rows",
            "padded_rows",
            "max_length",
            "distinct_values",
        )
    )


def text_profile(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Profile nulls, blanks, padding, maximum length and distinct values of each string column.

    Most cells in a unioned source are null, so nulls are filtered out and their count is derived
    from the total row count.
    """
    return union_all(_profile_table(source, df) for source, df in sources.items())


def truncation_losses(
    model: ConformedModel, widths: Mapping[str, Mapping[str, int]] = OUTBOUND_WIDTHS
) -> DataFrame:
    """Count truncated rows and the resulting value collisions for each outbound field."""
    group_cols = ["entity_name", "column_name", "width"]
    unpivoted_dfs, field_rows = [], []
    for entity, column_widths in widths.items():
        unpivoted_df = unpivot_columns(
            model.table(entity), list(column_widths), entity_name=entity
        )
        unpivoted_dfs.append(
            unpivoted_df.withColumn("width", map_codes("column_name", column_widths))
        )
        field_rows += [
            dict(zip(group_cols, (entity, *field_spec)))
            for field_spec in column_widths.items()
        ]

    length = F.length("value")
    truncation_stats_df = (
        union_all(unpivoted_dfs)
        .filter(col("value").isNotNull())
        .groupBy(*group_cols, "value")
        .count()
        .groupBy(*group_cols, left("value", "width").alias("cut"))
        .agg(
            F.sum("count").alias("filled"),
            F.sum(when(length > col("width"), col("count"))).alias("truncated"),
            F.max(length).alias("max_length"),
            (count("*") - 1).alias("merged"),
        )
    )
    return (
        union_all([truncation_stats_df, constant_rows(model.extract.spark, field_rows)])
        .groupBy(*group_cols)
        .agg(
            total("filled", "filled_rows"),
            total("truncated", "truncated_rows"),
            F.max("max_length").alias("max_length"),
            total("merged", "values_merged"),
        )
    )
