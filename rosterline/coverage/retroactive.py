"""Detect retroactive changes to published monthly coverage caused by late-arriving records.

Instead of rebuilding monthly snapshots of the span table, each span gets one version per month in
which an update became known. Only months where a version differs from the final span are compared.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    collect_set,
    date_sub,
    datediff,
    dayofmonth,
    explode,
    greatest,
    last_day,
    lead,
    least,
    lit,
    months_between,
    row_number,
    sequence,
    trunc,
    when,
)

from rosterline.codes import MEMBER, PLAN, SPAN_END, SPAN_KEY, SPAN_START, VERSION_KEY
from rosterline.conform.core import stage_spans
from rosterline.conform.model import ConformedModel
from rosterline.functions.dates import (
    ceil_to_date,
    interval_contains_day,
    is_plausible,
    month_start,
)
from rosterline.functions.text import with_default
from rosterline.operators.joins import join_skewed, scope_to_members
from rosterline.operators.reshape import explode_variants
from rosterline.sources.scratch import materialize


def find_retroactive_changes(
    model: ConformedModel, first_month: date, last_month: date
) -> DataFrame:
    """Return one row per member, plan and month whose covered days differ from those published.

    A month is treated as published at the start of its first day, using the plan selections
    received by then. Selections without a receipt are treated as always known. Feed rules are not
    applied.
    """
    cutoff = month_start(last_month, 1)
    versions = materialize(_span_versions(model, month_start(first_month), cutoff))

    diff_start = greatest("known_from", trunc(least("end", "final_end"), "month"))
    diff_end = date_sub(least("known_until", greatest("end", "final_end")), 1)
    max_month_offset = months_between(trunc(diff_end, "month"), diff_start).cast("int")
    candidate_months = (
        versions.filter((col("end") != col("final_end")) & (diff_start <= diff_end))
        .withColumn("later", explode(sequence(lit(0), max_month_offset)))
        .groupBy(MEMBER, PLAN)
        .agg(collect_set(add_months(diff_start, "later")).alias("months"))
    )

    version_months = F.filter(
        "months",
        lambda month: interval_contains_day("known_from", "known_until", month),
    )
    published_mask = col("then")
    current_mask = col("now")
    change_type = (
        when(published_mask == 0, "ADDED")
        .when(current_mask == 0, "REMOVED")
        .otherwise("ADJUSTED")
    )
    return (
        join_skewed(
            versions, scope_to_members(candidate_months, model.roster), [MEMBER, PLAN]
        )
        .withColumn("month_start", explode(version_months))
        .groupBy(MEMBER, PLAN, "month_start")
        .agg(
            bit_or(_covered_days_bitmask("end")).alias("then"),
            bit_or(_covered_days_bitmask("final_end")).alias("now"),
        )
        .filter(published_mask != current_mask)
        .select(
            MEMBER,
            PLAN,
            "month_start",
            change_type.alias("change_type"),
            bit_count(published_mask).alias("published_days"),
            bit_count(current_mask).alias("current_days"),
            bit_count(current_mask.bitwiseAND(bitwise_not(published_mask))).alias(
                "days_added"
            ),
            bit_count(published_mask.bitwiseAND(bitwise_not(current_mask))).alias(
                "days_removed"
            ),
        )
    )


def _span_versions(model: ConformedModel, first_month: date, cutoff: date) -> DataFrame:
    """Return each span's ``end`` per ``[known_from, known_until)`` interval and its ``final_end``.

    Intervals are aligned to month starts. Open-ended spans end at ``cutoff``, and spans not yet
    received have zero length.
    """
    receipts = (
        model.extract.table("plan_selection_receipt")
        .groupBy(col("member_plan_sel_hist_fact_key").alias(VERSION_KEY))
        .agg(F.min("stated_at").alias("stated_at"))
    )
    next_month = add_months(trunc(date_sub(ceil_to_date("stated_at"), 1), "month"), 1)
    known_month = least(greatest(next_month, lit(first_month)), lit(cutoff))
    staged_spans = stage_spans(model.extract.table("plan_selection")).filter(
        is_plausible(SPAN_START)
    )
    monthly_updates = (
        join_skewed(staged_spans, receipts, VERSION_KEY, "left")
        .groupBy(*SPAN_KEY, known_month.alias("known"))
        .agg(F.max(SPAN_END).alias(SPAN_END))
    )

    running_window = Window.partitionBy(*SPAN_KEY).orderBy("known")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    history = monthly_updates.withColumns(
        {
            "end_so_far": with_default(
                F.max(SPAN_END).over(running_window), default=cutoff
            ),
            "final_end": with_default(
                F.max(SPAN_END).over(full_window), default=cutoff
            ),
            "next_known": with_default(
                lead("known").over(running_window), default=cutoff
            ),
            "is_first": row_number().over(running_window) == 1,
        }
    )
    fields = ("known_from", "known_until", "end")
    before_receipt = dict(zip(fields, (first_month, col("known"), col(SPAN_START))))
    after_receipt = dict(zip(fields, map(col, ("known", "next_known", "end_so_far"))))
    versions = explode_variants(
        history, [before_receipt, after_receipt], [col("is_first"), lit(True)]
    )
    return versions.filter("known_from < known_until").select(
        *SPAN_KEY, *fields, "final_end"
    )


def _covered_days_bitmask(end_column: str) -> Column:
    """Return a bitmask of the month's days from the span start to ``end_column`` (exclusive)."""

    def mask_days_before(date_column: str) -> Column:
        days_in_month = dayofmonth(last_day("month_start"))
        day_count = least(
            greatest(datediff(date_column, "month_start"), lit(0)), days_in_month
        )
        return call_function("shiftleft", lit(1).cast("long"), day_count) - 1

    return mask_days_before(end_column).bitwiseAND(
        bitwise_not(mask_days_before(SPAN_START))
    )
