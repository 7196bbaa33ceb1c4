"""Distributed prefix sums over groups of any size.

Each group is split into ordered blocks. Blocks are summed map-side, and each block then gets one
extra offset row holding the total of the preceding blocks. A window partition therefore contains
either a single block or one row per block, rather than the whole group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from rosterline.functions import ColumnOrName
from rosterline.llm.columns import hash_uniform
from rosterline.operators.joins import join_lookup
from rosterline.operators.lanes import find_hot_keys
from rosterline.operators.reshape import union_all
from rosterline.sources.scratch import materialize

# Keys with more rows than this are salted and ranked across multiple tasks.
HOT_KEY_ROWS = 10_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_col: str,
    block: Column,
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` within each group.

    ``block`` must be non-decreasing in ``order_by`` order. The input is scanned twice; the first
    scan reads only the columns needed for the group, block and value.
    """
    data_df = df.withColumns(
        {"_block": block, "_value": value.cast("long"), "_own": lit(True)}
    )

    def sum_preceding(keys: Sequence[str], order: Sequence[ColumnOrName]) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum("_value").over(window), lit(0))

    totals_df = data_df.groupBy(group_col, "_block").agg(
        F.sum("_value").alias("_value")
    )
    offsets_df = totals_df.withColumns(
        {"_value": sum_preceding([group_col], ["_block"]), "_own": lit(False)}
    )
    prefix_sum = sum_preceding([group_col, "_block"], ["_own", *order_by])
    summed_df = union_all([data_df, offsets_df]).withColumn(output_col, prefix_sum)
    return summed_df.filter("_own").drop("_block", "_value", "_own")


def with_shuffled_rank(
    df: DataFrame, output_col: str, group_col: str, key_col: str
) -> DataFrame:
    """Add a consecutive, zero-based row number within each group, ordered by a hash of the key.

    The numbering is independent of partitioning. Rows with equal keys get adjacent numbers in
    unspecified order. Hot keys are salted into dedicated blocks, and the salt is materialized so
    that retried tasks see the same assignment.
    """
    num_partitions = get_shuffle_partitions(df)
    hashed_df = df.withColumn("_lot", hash_uniform(lit(output_col), key_col))
    block = floor(col("_lot") * num_partitions)
    hot_keys_df = find_hot_keys(hashed_df, "_lot", HOT_KEY_ROWS)
    if hot_keys_df is not None:
        flagged_df = join_lookup(
            hashed_df, hot_keys_df.selectExpr("_lot", "_lot AS _crowd"), "_lot"
        )
        salt = floor(hash_uniform(monotonically_increasing_id()) * num_partitions)
        hot_key_salt = when(col("_crowd").isNotNull(), salt)
        hashed_df = materialize(flagged_df.withColumn("_lane", hot_key_salt))
        block = struct(block, "_crowd", "_lane")
    ranked_df = with_prefix_sum(
        hashed_df, output_col, lit(1), group_col, block, ["_lot", key_col]
    )
    return ranked_df.drop("_lot", "_crowd", "_lane")
