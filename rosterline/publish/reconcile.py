"""Control totals for reconciling published snapshots against recipients' expected counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from rosterline.codes import MEMBER, SNAPSHOT_KEY, SPAN_END, SPAN_START
from rosterline.conform.model import ConformedModel
from rosterline.functions.numbers import safe_ratio, total
from rosterline.operators.reshape import union_all
from rosterline.publish.members import (
    fan_out_factor,
    child_counts,
    fan_out_child_tables,
)
from rosterline.sources.warehouse import SnapshotId, Warehouse, snapshot_table


def _records_per_member(
    warehouse: Warehouse, snapshots: Sequence[SnapshotId]
) -> DataFrame:
    return (
        warehouse.read_snapshots("published_span", snapshots)
        .groupBy(*SNAPSHOT_KEY, MEMBER)
        .agg(
            count("*").alias("span_rows"),
            F.min(SPAN_START).alias("earliest_start"),
            F.max(SPAN_END).alias("latest_end"),
        )
    )


def snapshot_sizes(warehouse: Warehouse, snapshots: Sequence[SnapshotId]) -> DataFrame:
    """Return row counts, member count and date range per snapshot, including empty snapshots."""
    child_tables = {
        "language_rows": "published_language",
        "insurance_rows": "published_other_insurance",
    }
    dfs = [
        _records_per_member(warehouse, snapshots),
        snapshot_table(warehouse.spark, snapshots),
    ]
    for column, entity in child_tables.items():
        child_df = warehouse.read_snapshots(entity, snapshots)
        dfs.append(child_df.select(*SNAPSHOT_KEY, lit(1).alias(column)))
    return (
        union_all(dfs)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            total("span_rows"),
            count(MEMBER).alias("members"),
            *map(total, child_tables),
            F.min("earliest_start").alias("earliest_start"),
            F.max("latest_end").alias("latest_end"),
        )
    )


def reconcile_feed(warehouse: Warehouse, snapshot: SnapshotId) -> DataFrame:
    """Return one row with a snapshot's record and member counts, their ratio and the date range."""
    totals = _records_per_member(warehouse, [snapshot]).agg(
        total("span_rows"),
        count(MEMBER).alias("members"),
        F.min("earliest_start").alias("earliest_start"),
        F.max("latest_end").alias("latest_end"),
    )
    return totals.select(
        *[lit(value).alias(name) for name, value in snapshot._asdict().items()],
        col("span_rows").alias("rows_published"),
        "members",
        safe_ratio("span_rows", "members", 9, 2).alias("spans_per_member"),
        "earliest_start",
        "latest_end",
    )


def span_histogram(records: DataFrame) -> DataFrame:
    """Return a histogram of a snapshot's span records per member."""
    return _histogram(records.groupBy(MEMBER).agg(count("*").alias("spans_held")))


def expected_span_histogram(population: DataFrame, model: ConformedModel) -> DataFrame:
    """Compute the ``span_histogram`` for one feed's population without building its records."""
    record_count = col("spans") * col("ethnicities") * col("pcps")
    return _histogram(
        _record_factors(population, model).select(record_count.alias("spans_held"))
    )


def _histogram(counts: DataFrame) -> DataFrame:
    return (
        counts.groupBy("spans_held")
        .agg(count("*").alias("members"))
        .orderBy("spans_held")
    )


def _record_factors(population: DataFrame, model: ConformedModel) -> DataFrame:
    """Return the span, ethnicity and PCP factors of the record count per feed and member."""
    child_tables = fan_out_child_tables(model)
    span_counts = population.groupBy(MEMBER, "feed_code").agg(count("*").alias("spans"))
    counts = span_counts.join(child_counts(**child_tables), MEMBER, "left")
    return counts.withColumns({name: fan_out_factor(name) for name in child_tables})


def record_count_waterfall(population: DataFrame, model: ConformedModel) -> DataFrame:
    """Return a waterfall that exactly reconciles each feed's member and span record counts.

    Recipients get more records than members because of fan-out: each additional span adds a
    record, each additional ethnicity repeats the spans, and each additional PCP repeats all these.
    """
    spans, ethnicities, pcps = map(col, ("spans", "ethnicities", "pcps"))
    factors = _record_factors(population, model)
    return factors.groupBy("feed_code").agg(
        count("*").alias("members"),
        total(spans - 1, "further_spans"),
        total(spans * (ethnicities - 1), "ethnicity_repeats"),
        total(spans * ethnicities * (pcps - 1), "pcp_repeats"),
        total(spans * ethnicities * pcps, "span_rows"),
    )


def member_turnover(warehouse: Warehouse, snapshots: Sequence[SnapshotId]) -> DataFrame:
    """Count the members added and dropped between consecutive snapshots of one feed.

    ``snapshots`` must be in date order. Returns one row for each date except the first.
    """
    dates = [snapshot.reference_date for snapshot in snapshots]
    presence = (
        warehouse.read_snapshots("published_span", snapshots)
        .groupBy(MEMBER)
        .agg(
            array(*[bool_or(col("reference_date") == day) for day in dates]).alias(
                "seen"
            )
        )
    )
    is_present = col("seen")
    deltas = [
        struct(
            lit(day).alias("reference_date"),
            count_if(is_present[i] & ~is_present[max(i - 1, 0)]).alias("members_added"),
            count_if(~is_present[i] & is_present[max(i - 1, 0)]).alias(
                "members_dropped"
            ),
        )
        for i, day in enumerate(dates)
    ]
    turnover = presence.agg(array(*deltas).alias("steps")).select(inline("steps"))
    return turnover.filter(col("reference_date") > dates[0])
