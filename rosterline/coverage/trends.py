"""Enrollment trends over time.

Spans are first merged into non-overlapping periods. Each member is then counted at most once per
day, so distinct member counts become sums that support map-side aggregation.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    least,
    lit,
    months_between,
    sequence,
    trunc,
    when,
)

from rosterline.codes import MEMBER, PLAN
from rosterline.coverage.periods import build_coverage_periods, get_valid_spans
from rosterline.functions.dates import interval_contains_day, inclusive_end, month_start
from rosterline.functions.numbers import total
from rosterline.operators.intervals import clip_intervals, merge_intervals
from rosterline.operators.reshape import explode_variants, explode_rows, union_all


def monthly_coverage(
    spans: DataFrame, members: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count covered members and member days per month at the PLAN, HCP and TOTAL levels."""
    clipped_spans = clip_intervals(
        get_valid_spans(spans), first_month, month_start(last_month, 1)
    )
    level_variants = [
        {"level": "PLAN", "plan": col(PLAN)},
        {"level": "HCP", "plan": None},
    ]
    spans_with_hcp = clipped_spans.join(members.select(MEMBER, "hcp_number"), MEMBER)
    periods = merge_intervals(
        explode_variants(spans_with_hcp, level_variants),
        [MEMBER, "hcp_number", "level", "plan"],
    )

    month = col("month_start")
    start_month = trunc("start", "month")
    max_offset = months_between(trunc(inclusive_end("end"), "month"), start_month)
    days = datediff(least("end", add_months(month, 1)), greatest("start", month))
    is_first_in_month = col("previous_end").isNull() | (col("previous_end") <= month)
    monthly_counts = (
        periods.withColumn("offset", explode(sequence(lit(0), max_offset.cast("int"))))
        .withColumn("month_start", add_months(start_month, "offset"))
        .groupBy("month_start", "level", "hcp_number", col("plan").alias(PLAN))
        .agg(
            count_if(is_first_in_month).alias("members"),
            F.sum(days).alias("member_days"),
        )
    )

    # A member has one county plan code, so the total is the sum of the HCP rows.
    rollups = [
        {"line": col("level"), "hcp": col("hcp_number")},
        {"line": "TOTAL", "hcp": None},
    ]
    return (
        explode_variants(monthly_counts, rollups, [lit(True), col("level") == "HCP"])
        .groupBy(
            month, col("line").alias("level"), col("hcp").alias("hcp_number"), PLAN
        )
        .agg(total("members"), total("member_days"))
    )


def daily_churn(
    spans: DataFrame, members: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count covered, new, returning and leaving members per day and county plan code.

    Each period produces a start and an end event, and the covered count is their running total.
    Events before ``first_day`` are assigned to the day before it, which provides the initial count
    and is excluded from the output.
    """
    member_hcps = members.select(MEMBER, "hcp_number")
    start_event = when(col("previous_end").isNull(), "new_members").otherwise(
        "returning_members"
    )
    event_variants = [
        {"day": col("start"), "event": start_event},
        {"day": col("end"), "event": "leaving_members"},
    ]
    baseline_date = date_sub(lit(first_day), 1)
    events = (
        build_coverage_periods(spans)
        .join(member_hcps, MEMBER)
        .select("hcp_number", explode_rows(event_variants))
        .filter(col("day") <= last_day)
        .select(
            greatest("day", baseline_date).alias("calendar_date"), "hcp_number", "event"
        )
    )
    calendar_date = explode(sequence(lit(first_day), lit(last_day))).alias(
        "calendar_date"
    )
    date_spine = (
        member_hcps.select("hcp_number").distinct().select(calendar_date, "hcp_number")
    )

    event_types = ("new_members", "returning_members", "leaving_members")
    new, returning, leaving = map(col, event_types)
    running_window = Window.partitionBy("hcp_number").orderBy("calendar_date")
    covered_count = (
        F.sum(new + returning - leaving).over(running_window).alias("members")
    )
    return (
        union_all([events, date_spine])
        .groupBy("calendar_date", "hcp_number")
        .agg(
            *[
                count_if(col("event") == event_type).alias(event_type)
                for event_type in event_types
            ]
        )
        .select("calendar_date", "hcp_number", covered_count, *event_types)
        .filter(col("calendar_date") >= first_day)
    )


def retention_by_cohort(
    spans: DataFrame, last_day: date, months: int = 24
) -> DataFrame:
    """Compute retention at the start of each later month, by month of first coverage."""
    cohort_month = trunc(F.min("start").over(Window.partitionBy(MEMBER)), "month")
    check_day = add_months("cohort_month", "months_later")
    is_covered = interval_contains_day("start", "end", check_day)
    is_first_period = col("previous_end").isNull()
    return (
        build_coverage_periods(spans)
        .withColumn("cohort_month", cohort_month)
        .filter(col("start") <= add_months("cohort_month", months))
        .withColumn("months_later", explode(sequence(lit(1), lit(months))))
        .filter(check_day <= last_day)
        .groupBy("cohort_month", "months_later")
        .agg(
            count_if(is_first_period).alias("cohort_members"),
            count_if(is_covered).alias("covered_members"),
            count_if(is_covered & is_first_period).alias("unbroken_members"),
        )
        .withColumn("retention", col("covered_members") / col("cohort_members"))
    )
