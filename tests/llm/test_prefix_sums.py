"""Test that ranks stay contiguous under key skew and that a hot key is split across tasks."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from rosterline.llm.prefix_sums import HOT_KEY_ROWS, with_shuffled_rank
from rosterline.session import changed_settings


@pytest.mark.parametrize("hot", [-7, None])
def test_hot_key_is_ranked_across_multiple_tasks(spark, hot):
    hot_count = HOT_KEY_ROWS + 1
    key = when(col("id") < hot_count, hot).otherwise(col("id")).alias("key")
    df = spark.range(hot_count + 500).select(key, lit("only").alias("group"))
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        ranked_df = with_shuffled_rank(df, "rank", "group", "key")
        rows = ranked_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row.rank for row in rows) == list(range(hot_count + 500))

    hot_rows = [row for row in rows if row.key == hot]
    assert (
        max(row.rank for row in hot_rows) - min(row.rank for row in hot_rows)
        == hot_count - 1
    )
    assert max(Counter(row.task for row in hot_rows).values()) < 0.6 * hot_count

    repartitioned_rows = with_shuffled_rank(
        df.repartition(3), "rank", "group", "key"
    ).collect()
    assert {row.rank: row.key for row in repartitioned_rows} == {
        row.rank: row.key for row in rows
    }
