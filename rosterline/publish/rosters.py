"""Reconcile published snapshots against the rosters reported by their recipients."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count_if, greatest, lit, trim, when

from rosterline.codes import MEMBER, PLAN, SNAPSHOT_KEY, SPAN_END, SPAN_KEY, SPAN_START
from rosterline.functions.dates import null_implausible_dates
from rosterline.functions.numbers import total
from rosterline.operators.joins import join_lookup
from rosterline.operators.reshape import union_all
from rosterline.sources.warehouse import SnapshotId, Warehouse, snapshot_table


def reconcile_rosters(
    warehouse: Warehouse, snapshots: Sequence[SnapshotId], rosters_df: DataFrame
) -> DataFrame:
    """Run ``compare_spans`` on the requested snapshots that have a recipient roster."""
    requested_df = snapshot_table(warehouse.spark, snapshots)
    roster_spans_df = join_lookup(
        rosters_df, requested_df, requested_df.columns, "left_semi"
    ).select(
        *SNAPSHOT_KEY,
        trim("member_id").alias(MEMBER),
        trim("plan_id").alias(PLAN),
        col("start_date").alias(SPAN_START),
        col("end_date").alias(SPAN_END),
    )
    roster_snapshots = [
        SnapshotId(*row)
        for row in roster_spans_df.select(*SNAPSHOT_KEY).distinct().collect()
    ]
    warehouse.require_complete(*roster_snapshots)
    return compare_spans(
        warehouse.read_snapshots("published_span", roster_snapshots), roster_spans_df
    )


def compare_spans(published_df: DataFrame, roster_spans_df: DataFrame) -> DataFrame:
    """Compare distinct published and roster spans for each snapshot and member in either input.

    A published span is matched, on the roster with a wrong end date, or missing from it. A roster
    span is extra if its plan and start date were not published. Sentinel end dates are treated as
    open-ended, and comparisons are null-safe. The inputs are unioned and aggregated in three
    stages to avoid a join on member.
    """
    end_date = null_implausible_dates(SPAN_END).alias(SPAN_END)
    tagged_dfs = [
        df.select(
            *SNAPSHOT_KEY, *SPAN_KEY, end_date, lit(is_published).alias("is_ours")
        )
        for df, is_published in ((published_df, True), (roster_spans_df, False))
    ]
    published_col, roster_col, matched_col = map(col, ("ours", "theirs", "matched"))
    counts_df = (
        union_all(tagged_dfs)
        .groupBy(*SNAPSHOT_KEY, *SPAN_KEY, SPAN_END)
        .agg(bool_or("is_ours").alias("ours"), bool_or(~col("is_ours")).alias("theirs"))
        .groupBy(*SNAPSHOT_KEY, *SPAN_KEY)
        .agg(
            count_if(published_col).alias("ours"),
            count_if(roster_col).alias("theirs"),
            count_if(published_col & roster_col).alias("matched"),
        )
        .groupBy(*SNAPSHOT_KEY, MEMBER)
        .agg(
            total(published_col, "published_spans"),
            total(roster_col, "roster_spans"),
            total(matched_col, "matched_spans"),
            total(when(roster_col > 0, published_col - matched_col), "wrong_end_spans"),
            total(when(roster_col == 0, published_col), "missing_spans"),
            total(when(published_col == 0, roster_col), "extra_spans"),
        )
    )
    metric_cols = [name for name in counts_df.columns if name.endswith("_spans")]
    return counts_df.select(
        *SNAPSHOT_KEY, MEMBER, _reconciliation_outcome().alias("outcome"), *metric_cols
    )


def _reconciliation_outcome() -> Column:
    return (
        when(col("roster_spans") == 0, "NOT_ON_ROSTER")
        .when(col("published_spans") == 0, "NOT_PUBLISHED")
        .when(
            col("matched_spans") == greatest("published_spans", "roster_spans"), "MATCH"
        )
        .otherwise("DIFFERENT")
    )
