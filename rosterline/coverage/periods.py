"""Derive continuous coverage periods and enrollment metrics from member spans."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    struct,
    when,
)

from rosterline.codes import MEMBER, PLAN, MAX_PLAUSIBLE_DATE, SPAN_END, SPAN_START
from rosterline.functions.dates import interval_contains_day, is_plausible
from rosterline.operators import intervals
from rosterline.operators.sequences import OrderedRows
from rosterline.sources.scratch import materialize


def get_valid_spans(spans: DataFrame) -> DataFrame:
    """Return non-empty spans with a plausible start date, as (member, plan, start, end).

    A far-future end date is a sentinel that the load did not remove, and is treated as open-ended.
    """
    start, end = col(SPAN_START), col(SPAN_END)
    return spans.filter(is_plausible(start) & (end.isNull() | (end > start))).select(
        MEMBER,
        PLAN,
        start.alias("start"),
        when(end <= MAX_PLAUSIBLE_DATE, end).alias("end"),
    )


def build_coverage_periods(spans: DataFrame) -> DataFrame:
    """Merge spans across plans into continuous periods, as (member, start, end, previous_end)."""
    return intervals.merge_intervals(get_valid_spans(spans), [MEMBER])


def members_covered_on(spans: DataFrame, as_of: date) -> DataFrame:
    """Return the distinct members covered on ``as_of``."""
    return (
        get_valid_spans(spans)
        .filter(interval_contains_day("start", "end", as_of))
        .select(MEMBER)
        .distinct()
    )


def summarize_periods(spans: DataFrame) -> DataFrame:
    """Return each continuous period with its span count, plan count and preceding gap in days."""
    valid_spans = get_valid_spans(spans)
    spans_with_period = valid_spans.drop("end").join(
        intervals.assign_period_starts(valid_spans, [MEMBER]), [MEMBER, "start"]
    )
    max_end = F.max("end")
    return spans_with_period.groupBy(MEMBER, "period_start").agg(
        when(max_end < intervals.OPEN_END_DATE, max_end).alias("period_end"),
        count("*").alias("span_count"),
        count_distinct(PLAN).alias("plan_count"),
        datediff("period_start", F.max("previous_end")).alias("gap_days_before"),
    )


def continuous_enrollment(
    spans: DataFrame, year: int, allowed_gap_days: int = 45
) -> DataFrame:
    """Compute each member's covered days, gaps and continuous enrollment flag for a year.

    Enrollment is continuous if the last day of the year is covered and there is at most one gap,
    no longer than ``allowed_gap_days``.
    """
    year_start = date(year, 1, 1)
    next_year_start = date(year + 1, 1, 1)
    year_spans = intervals.clip_intervals(
        get_valid_spans(spans), year_start, next_year_start
    )
    gap_before = datediff("start", coalesce("previous_end", lit(year_start)))
    trailing_gap = datediff(lit(next_year_start), F.max("end"))
    gap_count = count_if(gap_before > 0) + (trailing_gap > 0).cast("int")
    longest_gap = greatest(F.max(gap_before), trailing_gap)
    is_continuous = (
        (trailing_gap == 0) & (gap_count <= 1) & (longest_gap <= allowed_gap_days)
    )
    return (
        intervals.merge_intervals(year_spans, [MEMBER])
        .groupBy(MEMBER)
        .agg(
            F.sum(datediff("end", "start")).cast("int").alias("covered_days"),
            gap_count.cast("int").alias("gap_count"),
            longest_gap.alias("longest_gap_days"),
            is_continuous.alias("continuously_enrolled"),
        )
    )


def find_span_overlaps(spans: DataFrame) -> DataFrame:
    """Find all pairs of overlapping spans per member, with the overlap length in days."""
    overlap_end = least("first.end", "second.end")
    return intervals.overlapping_pairs(
        materialize(get_valid_spans(spans)), MEMBER, PLAN
    ).select(
        MEMBER,
        col(f"first.{PLAN}").alias("first_plan"),
        col("first.start").alias("first_start_date"),
        col(f"second.{PLAN}").alias("second_plan"),
        col("second.start").alias("second_start_date"),
        overlap_end.alias("overlap_end_date"),
        datediff(overlap_end, "second.start").alias("overlap_days"),
    )


def count_plan_transitions(spans: DataFrame) -> DataFrame:
    """Count span-to-span transitions per plan pair as seamless, overlapping or after a gap."""
    sorted_spans = OrderedRows.sort(get_valid_spans(spans), [MEMBER], ["start", PLAN])
    transitions = sorted_spans.with_previous("earlier", struct(PLAN, "end")).rows
    gap = datediff("start", "earlier.end")
    return (
        transitions.filter(col("earlier").isNotNull())
        .groupBy(col(f"earlier.{PLAN}").alias("from_plan"), col(PLAN).alias("to_plan"))
        .agg(
            count("*").alias("transitions"),
            count_distinct(MEMBER).alias("members"),
            count_if(gap == 0).alias("seamless"),
            count_if(gap.isNull() | (gap < 0)).alias("overlapping"),
            count_if(gap > 0).alias("after_gap"),
            avg(when(gap > 0, gap)).alias("mean_gap_days"),
        )
    )
