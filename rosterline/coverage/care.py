"""Compare plan coverage with primary care provider (PCP) assignments and other insurance."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, date_add, desc

from rosterline.codes import MEMBER, MIN_PLAUSIBLE_DATE
from rosterline.conform.assignments import is_primary_care, is_pseudo_location
from rosterline.coverage.periods import get_valid_spans, members_covered_on
from rosterline.functions.dates import interval_contains_day
from rosterline.operators import intervals
from rosterline.operators.joins import join_null_safe, scope_to_members
from rosterline.operators.ranking import keep_first_per_key
from rosterline.sources.scratch import materialize

NETWORK = "supplier_network_identifier"


def compute_panel_sizes(
    assignments: DataFrame, spans: DataFrame, as_of: date
) -> DataFrame:
    """Count covered members per primary care supplier on ``as_of`` and rank within each network.

    Ranks are computed over each network's distinct panel sizes, which keeps window partitions
    small even when one network has most of the suppliers.
    """
    active = assignments.filter(
        is_primary_care()
        & interval_contains_day("effective_date", "expiration_date", as_of)
    )
    latest = keep_first_per_key(active, [MEMBER], [desc("effective_date")]).filter(
        ~is_pseudo_location()
    )
    panels = materialize(
        scope_to_members(latest, members_covered_on(spans, as_of))
        .groupBy(NETWORK, "supplier_identifier")
        .agg(
            count("*").alias("members"),
            count_if(col("auto_assigned_flag") == "Y").alias("auto_assigned_members"),
            count_distinct("supplier_location_identifier").alias("locations"),
        )
    )
    network_window = Window.partitionBy(NETWORK)
    panel_size = col("members")
    supplier_count = col("count")
    larger_panel_count = (
        F.sum(supplier_count).over(network_window.orderBy(panel_size.desc()))
        - supplier_count
    )
    size_counts = panels.groupBy(NETWORK, "members").count()
    size_ranks = size_counts.select(
        NETWORK,
        "members",
        (panel_size / F.sum(panel_size * supplier_count).over(network_window)).alias(
            "network_share"
        ),
        (larger_panel_count + 1).cast("int").alias("network_rank"),
    )
    return join_null_safe(panels, size_ranks, [NETWORK, "members"])


def find_primary_care_gaps(
    assignments: DataFrame, spans: DataFrame, start: date, end: date
) -> DataFrame:
    """Find the intervals within ``[start, end)`` in which a covered member had no PCP.

    Assignments to pseudo locations are ignored.
    """
    pcp_intervals = assignments.filter(
        is_primary_care() & ~is_pseudo_location()
    ).selectExpr(MEMBER, "effective_date AS start", "expiration_date AS end")
    gaps = intervals.subtract_intervals(
        intervals.clip_intervals(get_valid_spans(spans), start, end),
        intervals.clip_intervals(pcp_intervals, start, end),
        [MEMBER],
    )
    return gaps.selectExpr(
        MEMBER,
        "start AS gap_start",
        "end AS gap_end",
        "datediff(end, start) AS gap_days",
    )


def compute_dual_coverage(
    policies: DataFrame, spans: DataFrame, cutoff: date
) -> DataFrame:
    """Count the days before ``cutoff`` that each other-insurance policy overlaps plan coverage."""
    policy_intervals = policies.select(
        MEMBER,
        "cob_policy_identifier",
        "carrier_name",
        "primary_payer_flag",
        col("effective_date").alias("start"),
        # The termination date is inclusive, so add a day to get an exclusive end.
        date_add("termination_date", 1).alias("end"),
    )
    clipped_spans = intervals.clip_intervals(
        get_valid_spans(spans), MIN_PLAUSIBLE_DATE, cutoff
    )
    return intervals.days_in_periods(
        intervals.clip_intervals(policy_intervals, MIN_PLAUSIBLE_DATE, cutoff),
        intervals.merge_intervals(clipped_spans, [MEMBER]),
        MEMBER,
    )
