"""Salting for many-to-many joins with skewed output.

Adaptive query execution detects skew from join input sizes. A few thousand rows per side go
undetected, yet produce millions of rows in one task. Each hot key's largest side is therefore
hashed into salt buckets, and its rows on the other sides are replicated to every bucket.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import prod
from typing import Self

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from rosterline.functions.text import with_default
from rosterline.operators.joins import join_lookup, hint_shuffle_join
from rosterline.operators.reshape import union_all
from rosterline.sources.scratch import materialize, materialize_counting

# A key is hot if any side exceeds this row count, or its join output exceeds the square of it.
CROWD = 100

ROWS_PER_TASK = 500_000

# Use more salt buckets than tasks to smooth out uneven hash distribution.
SALT_BUCKETS_PER_TASK = 8


def find_hot_keys(df: DataFrame, key: str, threshold: int) -> DataFrame | None:
    """Materialize the keys with over ``threshold`` rows and their ``count``; None if no key is hot."""
    counts = df.groupBy(key).count().filter(col("count") > threshold)
    hot_keys, metrics = materialize_counting(counts, keys=col(key).isNotNull())
    return hot_keys if metrics["keys"] else None


@dataclass(frozen=True)
class SaltPlan:
    """Salt bucket counts for each hot key. Joins are unsalted if there are no hot keys."""

    key: str
    crowded: DataFrame | None = None
    tasks: int = 0

    @classmethod
    def of(cls, df: DataFrame, key: str, *others: DataFrame) -> Self:
        """Build a plan from the hot keys in ``df`` and the DataFrames that will be joined to it.

        The inputs are scanned, so they should be materialized. An omitted side is always replicated.
        """
        sides = [
            side.select(key, lit(n).alias("side"))
            for n, side in enumerate([df, *others])
        ]
        counts = array(*[count_if(col("side") == n) for n in range(len(sides))])
        sizes = col("sizes")
        max_size = array_max("sizes")
        output_rows = prod(greatest(sizes[n], lit(1.0)) for n in range(len(sides)))
        is_hot = col(key).isNotNull() & ((max_size > CROWD) | (output_rows > CROWD**2))

        observation = Observation()
        hot_keys = materialize(
            union_all(sides)
            .groupBy(key)
            .agg(counts.alias("sizes"))
            .filter(sizes[0] > 0)
            .observe(
                observation,
                count_if(is_hot).alias("keys"),
                F.sum(output_rows).alias("rows"),
            )
            .filter(is_hot)
        )
        if not observation.get["keys"]:
            return cls(key)
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(parallelism, int(observation.get["rows"]) // ROWS_PER_TASK)
        num_buckets = least(max_size, lit(num_tasks * SALT_BUCKETS_PER_TASK)).alias(
            "_lanes"
        )
        hashed_side = (array_position(sizes, max_size) - 1).alias("_dealt")
        return cls(key, hot_keys.select(key, num_buckets, hashed_side), num_tasks)

    def join(
        self, df: DataFrame, *others: DataFrame, how: str, also_on: Sequence[str] = ()
    ) -> DataFrame:
        """Inner or left join each of ``others`` to ``df`` on the key and any ``also_on`` columns.

        The salt is a hash of the row's values, so rows within a side should be distinct. For a left
        join with ``also_on``, the plan must have been built from ``df`` alone.
        """
        join_keys = [self.key, *also_on]
        if self.crowded is None:
            for other in others:
                df = df.join(hint_shuffle_join(other), join_keys, how)
            return df
        join_keys.append("_lane")
        df = self._spread(df, 0, join_keys)
        for side, other in enumerate(others, 1):
            salted = (
                self._spread(other, side, join_keys)
                .drop("_dealt")
                .withColumn("_met", lit(True))
            )
            # An empty salt bucket on the hashed side does not mean the key is unmatched.
            df = (
                df.join(salted, join_keys, how)
                .filter(f"_met OR NOT _dealt <=> {side}")
                .drop("_met")
            )
        return df.drop("_lane", "_dealt")

    def repeat(self, df: DataFrame, count_col: str) -> DataFrame:
        """Repeat each row ``count_col`` times (at least once), spreading the work across tasks."""
        num_shards = least(count_col, lit(max(self.tasks * SALT_BUCKETS_PER_TASK, 1)))
        sharded = df.withColumn("_share", explode(sequence(lit(1), num_shards)))
        if self.crowded is not None:
            sharded = sharded.repartition(self.tasks, *sharded.columns)
        return sharded.select(
            "*", explode(sequence("_share", count_col, num_shards))
        ).select(df.columns)

    def _spread(self, df: DataFrame, side: int, join_keys: Sequence[str]) -> DataFrame:
        """Salt one side, fixing the partition count so Spark cannot coalesce small join inputs."""
        num_buckets = with_default("_lanes", default=1)
        row_salt = array(pmod(xxhash64(*df.columns), num_buckets))
        all_salts = sequence(lit(0), num_buckets - 1)
        salt = explode(when(col("_dealt") == side, row_salt).otherwise(all_salts))
        salted = (
            join_lookup(df, self.crowded, self.key)
            .withColumn("_lane", salt)
            .drop("_lanes")
        )
        return salted.repartition(self.tasks, *join_keys)
