"""Skew-tolerant lag and running count operations over each key's ordered rows.

A window partitioned by key processes each key on one core, even if it has a third of all rows.
Instead, the table is sorted globally and split into fixed-size blocks regardless of key
boundaries. Windows then run per key and block, and only the state that crosses a block boundary is
carried over to the next block.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from math import isqrt
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    split,
)

from rosterline.functions import ColumnOrName
from rosterline.functions.text import with_default
from rosterline.operators.joins import join_null_safe
from rosterline.sources.scratch import materialize

MIN_BLOCK_ROWS = 1024

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
INDEX_BITS = 33


@dataclass(frozen=True)
class OrderedRows:
    """A DataFrame with a zero-based global ``_position``, ordered by key and sort columns."""

    rows: DataFrame
    keys: tuple[str, ...]
    block_rows: int

    @classmethod
    def sort(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[ColumnOrName],
        block_rows: int | None = None,
    ) -> Self:
        """Sort and number the rows, which must be unique on (keys, order_by).

        The sorted rows are materialized so that positions are stable after an executor loss. Block
        size defaults to the square root of the row count, with a minimum of ``MIN_BLOCK_ROWS``.
        """
        sort_id = col("_sort_id")
        ordered = df.orderBy(*keys, *order_by).withColumn(
            "_sort_id", monotonically_increasing_id()
        )
        materialized = materialize(ordered)

        partition_id = shiftright(sort_id, INDEX_BITS).cast("int")
        sizes = dict(materialized.groupBy(partition_id).count().collect())
        counts = [sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)]
        offsets = ",".join(map(str, accumulate(counts, initial=0)))
        offset = split(lit(offsets), ",").cast("array<bigint>")[partition_id]

        numbered = materialized.withColumn(
            "_position", offset + sort_id % (1 << INDEX_BITS)
        )
        block_rows = block_rows or max(MIN_BLOCK_ROWS, isqrt(sum(counts)))
        return cls(numbered.drop("_sort_id"), tuple(keys), block_rows)

    def with_previous(self, name: str, value: ColumnOrName) -> Self:
        """Add the value from the key's previous row, or null for its first row."""
        rows = self.with_trailing(name, value, 1).rows
        return replace(self, rows=rows.withColumn(name, col(name)[0]))

    def with_trailing(self, name: str, value: ColumnOrName, lookback: int) -> Self:
        """Add an array of values from the key's previous ``lookback`` rows, nearest first.

        The array is padded with nulls if there are fewer rows. The rows just before each block are
        replicated into it, then dropped after the window is evaluated.
        """
        source_block = self._block()
        replicated = self.rows.withColumn(
            "_block", explode(sequence(source_block, self._block(lookback)))
        )
        window = Window.partitionBy(*self.keys, "_block").orderBy("_position")
        trailing = array(
            *[lag(value, offset).over(window) for offset in range(1, lookback + 1)]
        )
        rows = replicated.withColumn(name, trailing).filter(
            col("_block") == source_block
        )
        return replace(self, rows=rows)

    def with_running_count(self, name: str, condition: Column) -> Self:
        """Add a per-key running count of rows matching ``condition``, including the current row."""
        rows = self.rows
        if "_block" not in rows.columns:
            rows = rows.withColumn("_block", self._block())
        block_key = [*self.keys, "_block"]

        preceding = Window.partitionBy(*self.keys).orderBy("_block")
        preceding = preceding.rowsBetween(Window.unboundedPreceding, -1)
        block_offsets = (
            rows.groupBy(*block_key)
            .agg(count_if(condition).alias("_in_block"))
            .select(*block_key, F.sum("_in_block").over(preceding).alias("_carried"))
            .filter(col("_carried") > 0)
        )
        running_window = Window.partitionBy(*block_key).orderBy("_position")
        running_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        counted = rows.withColumn(name, count_if(condition).over(running_window))
        joined = join_null_safe(counted, block_offsets, block_key, "left")
        total = col(name) + with_default("_carried", default=0)
        return replace(self, rows=joined.withColumn(name, total).drop("_carried"))

    def _block(self, offset: int = 0) -> Column:
        return expr(f"(_position + {offset}) div {self.block_rows}")
