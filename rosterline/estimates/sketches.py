"""Distinct counts, quantiles and frequent values, using sketches that merge map-side."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    datediff,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    trim,
    when,
    xxhash64,
    year,
)

from rosterline.codes import MEMBER, PLAN, SPAN_START
from rosterline.conform.core import SPAN_REQUIRED_COLUMNS, span_bounds
from rosterline.coverage.periods import get_valid_spans
from rosterline.functions.dates import is_plausible
from rosterline.operators.filters import drop_soft_deleted, filter_required_values
from rosterline.operators.reshape import union_all

# A HyperLogLog sketch of 2 ** 14 registers takes 8 KB and has a standard error of 0.8%.
SKETCH_BITS = 14

PERCENTILES = (25, 50, 75, 90, 99)


def build_member_sketches(plan_selection: DataFrame) -> DataFrame:
    """Compute a row count and a HyperLogLog sketch of member IDs per plan and start year."""
    selections = filter_required_values(
        drop_soft_deleted(plan_selection), SPAN_REQUIRED_COLUMNS
    )
    return (
        selections.withColumns(span_bounds())
        .filter(is_plausible(SPAN_START))
        .groupBy(PLAN, year(SPAN_START).alias("start_year"))
        .agg(
            count("*").alias("row_count"),
            # Hash first: the sketch ignores empty strings, but an empty ID must still be counted.
            hll_sketch_agg(xxhash64(MEMBER), SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_member_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct members per plan and year, per plan and in total, from sketches alone.

    Sketches from multiple extracts can be unioned first; each member is still counted once.
    """
    levels = when(grouping(PLAN) == 1, "TOTAL").when(
        grouping("start_year") == 1, "PLAN"
    )
    return (
        sketches.rollup(PLAN, "start_year")
        .agg(
            levels.otherwise("PLAN_YEAR").alias("level"),
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_members"),
        )
        .select("level", PLAN, "start_year", "row_count", "approx_members")
    )


def span_length_percentiles(
    spans: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of closed span length in days per plan, within 0.01% rank error."""
    closed_spans = get_valid_spans(spans).filter(col("end").isNotNull())
    fractions = [percentile / 100 for percentile in percentiles]
    percentile = lit(list(percentiles))[col("place")]
    return (
        closed_spans.groupBy(PLAN)
        .agg(
            count("*").alias("spans"),
            percentile_approx(datediff("end", "start"), fractions, 10_000).alias(
                "lengths"
            ),
        )
        .select(PLAN, "spans", posexplode("lengths").alias("place", "approx_days"))
        .select(PLAN, percentile.alias("percentile"), "spans", "approx_days")
    )


def find_frequent_values(
    columns: Mapping[tuple[str, str], DataFrame], min_share: float = 0.005
) -> DataFrame:
    """Count values that make up at least ``min_share`` of the non-blank rows per (table, column).

    The first scan keeps a fixed number of counters per task and finds at most 2 / ``min_share``
    candidates per column, including every frequent value. The second scan counts only those
    candidates. The raw values, nearly all of which are rare, are never shuffled.
    """
    label_columns = ["source_table", "column_name"]
    value_dfs, candidate_dfs = [], []
    for column_ref, table in columns.items():
        labels = [
            lit(name).alias(label) for label, name in zip(label_columns, column_ref)
        ]
        non_blank = table.select(trim(column_ref[1]).alias("value")).filter(
            col("value") != ""
        )
        value_dfs.append(non_blank.select(*labels, "value"))
        frequent_items = non_blank.freqItems(["value"], min_share / 2)
        candidate_dfs.append(
            frequent_items.select(*labels, explode(frequent_items[0]).alias("value"))
        )

    candidates = broadcast(
        union_all(candidate_dfs).withColumn("key_value", col("value"))
    )
    row_count = col("approx_rows")
    key = col("key_value")
    non_blank = F.sum(row_count).over(Window.partitionBy(*label_columns))
    return (
        union_all(value_dfs)
        .join(candidates, [*label_columns, "value"], "left")
        .groupBy(*label_columns, key)
        .agg(count("*").alias("approx_rows"))
        .select(*label_columns, key, non_blank.alias("filled_rows"), row_count)
        .filter(key.isNotNull() & (row_count / col("filled_rows") >= min_share))
    )
