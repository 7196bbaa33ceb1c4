"""Operators on date intervals defined by ``start`` and ``end`` columns.

``end`` is exclusive, and null for open-ended intervals. Rows are aggregated to one per key and day
before any per-key window, so window partition size is bounded by the number of calendar days
regardless of how many intervals a key has.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    trunc,
    unix_date,
    when,
)

from rosterline.functions.numbers import total
from rosterline.functions.text import with_default
from rosterline.operators.joins import join_skewed, join_lookup
from rosterline.operators.lanes import SaltPlan, find_hot_keys
from rosterline.operators.ranking import keep_first_per_key
from rosterline.operators.reshape import explode_rows, union_all

# Sentinel that replaces a null end date in comparisons.
OPEN_END_DATE = date.max

# Keys with at most this many intervals are searched with a direct join and filter.
DIRECT_SEARCH_LIMIT = 64

# Every representable timestamp is within 2 ** DAY_BITS days of the Unix epoch.
DAY_BITS = 27


def _cumulative_window(keys: Sequence[str], *order_by: str | Column) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_window(keys: Sequence[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _fill_open_end(end_col: str = "end") -> Column:
    return with_default(end_col, default=OPEN_END_DATE)


def clip_intervals(df: DataFrame, start: date, end: date) -> DataFrame:
    """Clip intervals to ``[start, end)`` and drop empty ones. A null start is unbounded."""
    bounds = {"start": greatest("start", lit(start)), "end": least("end", lit(end))}
    return df.withColumns(bounds).filter(col("start") < col("end"))


def assign_period_starts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key and start date, with its contiguous period's ``period_start``."""
    starts = df.groupBy(*keys, "start").agg(F.max(_fill_open_end()).alias("end"))
    is_new_period = col("reached").isNull() | (col("reached") < col("start"))
    period_start = F.max(when(is_new_period, col("start"))).over(
        _cumulative_window(keys, "start")
    )
    return starts.withColumn(
        "reached", F.max("end").over(_preceding_window(keys, "start"))
    ).select(
        *starts.columns,
        period_start.alias("period_start"),
        when(is_new_period, col("reached")).alias("previous_end"),
    )


def merge_intervals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's overlapping and adjacent intervals into contiguous periods.

    Returns the keys, ``start``, ``end`` and ``previous_end``, the end of the key's previous period.
    """
    return (
        assign_period_starts(df, keys)
        .groupBy(*keys, col("period_start").alias("start"))
        .agg(F.max("end").alias("end"), F.max("previous_end").alias("previous_end"))
        .withColumn("end", when(col("end") < OPEN_END_DATE, col("end")))
    )


def subtract_intervals(
    df: DataFrame, exclusions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the maximal intervals covered by ``df`` but not by ``exclusions``.

    All intervals must be bounded and cover at least one day. Either input may contain overlaps.
    """

    def to_deltas(intervals: DataFrame, delta_col: str) -> DataFrame:
        events = [
            {"day": col("start"), delta_col: 1},
            {"day": col("end"), delta_col: -1},
        ]
        return intervals.select(*keys, explode_rows(events))

    daily_deltas = (
        union_all([to_deltas(df, "kept"), to_deltas(exclusions, "removed")])
        .groupBy(*keys, "day")
        .agg(total("kept"), total("removed"))
    )
    num_included, num_excluded = (
        F.sum(name).over(_cumulative_window(keys, "day"))
        for name in ("kept", "removed")
    )
    is_covered = (num_included > 0) & (num_excluded == 0)
    was_covered = (num_included > col("kept")) & (num_excluded == col("removed"))
    next_transition = lead("day").over(Window.partitionBy(*keys).orderBy("day"))
    return (
        daily_deltas.withColumns(
            {"inside": is_covered, "turns": is_covered != was_covered}
        )
        .filter("turns")
        .withColumn("end", next_transition)
        .filter("inside")
        .select(*keys, col("day").alias("start"), "end")
    )


def days_in_periods(df: DataFrame, periods: DataFrame, key: str) -> DataFrame:
    """Compute the overlap between each interval and its key's periods.

    Intervals must be bounded and unique on their other columns; periods must be bounded and
    disjoint. Intervals with no overlap are dropped. The rest get ``shared_days``,
    ``first_shared_date`` and ``last_shared_date`` in place of their bounds.

    To avoid a range join, a running total of covered days is looked up at both bounds of each
    interval, so the cost scales with the sum of the input sizes rather than their product.
    """
    passthrough_cols = [name for name in df.columns if name not in ("start", "end")]
    bounds = df.select(
        *passthrough_cols,
        explode_rows(
            [{"day": col("start"), "sign": -1}, {"day": col("end"), "sign": 1}]
        ),
    )
    timeline = (
        union_all(
            [bounds.select(key, "day"), periods.selectExpr(key, "start AS day", "end")]
        )
        .groupBy(key, "day")
        .agg(F.max("end").alias("end"))
    )
    day, end = col("day"), col("end")
    preceding = _preceding_window([key], "day")
    previous_end = F.max(end).over(preceding)
    remaining_days = greatest(datediff(previous_end, day), lit(0))
    cumulative_days = with_default(F.sum(datediff(end, day)).over(preceding), default=0)
    next_start = F.min(when(end.isNotNull(), day)).over(
        _cumulative_window([key], day.desc())
    )
    coverage = timeline.select(
        key,
        "day",
        (cumulative_days - remaining_days).alias("covered_before"),
        when(previous_end > day, day).otherwise(next_start).alias("next_covered"),
        date_sub(least(previous_end, day), 1).alias("last_covered"),
    )
    is_start = col("sign") < 0
    return (
        join_skewed(bounds, coverage, [key, "day"])
        .groupBy(*passthrough_cols)
        .agg(
            F.sum(col("sign") * col("covered_before")).cast("int").alias("shared_days"),
            F.max(when(is_start, col("next_covered"))).alias("first_shared_date"),
            F.max(when(~is_start, col("last_covered"))).alias("last_shared_date"),
        )
        .filter(col("shared_days") > 0)
    )


def overlapping_pairs(df: DataFrame, key: str, label_col: str) -> DataFrame:
    """Return each key's overlapping interval pairs as the structs ``first`` and ``second``.

    Intervals must be unique on (start, label_col), which also orders each pair, so the second
    starts within the first. The first is exploded only to the months it spans in which one of the
    key's intervals starts, so join cost scales with output size. Hot keys are salted, even within
    a single month. The input is scanned several times and should be materialized.
    """
    interval = struct("start", label_col, "end")
    month = trunc("start", "month")
    start_months = df.groupBy(key).agg(collect_set(month).alias("months"))
    candidate_months = F.filter(
        "months", lambda m: (m >= month) & (m < _fill_open_end())
    )
    left = df.join(start_months, key).select(
        key, interval.alias("first"), explode(candidate_months).alias("month")
    )
    right = df.select(key, interval.alias("second"), month.alias("month"))
    starts_within = col("second.start") < _fill_open_end("first.end")
    pairs = SaltPlan.of(df, key, df).join(left, right, how="inner", also_on=["month"])
    return pairs.filter((col("first") < col("second")) & starts_within).drop("month")


def lookup_interval_as_of(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    precedence: Sequence[Column],
    direct_limit: int = DIRECT_SEARCH_LIMIT,
) -> DataFrame:
    """Return the first containing interval, by ``precedence``, for each (key, day) in ``points``.

    A null start is also unbounded. Unmatched points are dropped. Keys with at most
    ``direct_limit`` intervals are joined directly; the rest use dyadic interval decomposition.
    """
    columns = [name for name in intervals.columns if name not in ("start", "end")]
    epoch_intervals = intervals.withColumns(
        {
            "start": with_default(unix_date("start"), default=-(1 << DAY_BITS)),
            "end": with_default(unix_date("end"), default=1 << DAY_BITS),
        }
    )
    hot_keys = find_hot_keys(intervals, key, direct_limit)
    hot_matches = []
    if hot_keys is not None:
        hot_inputs = (
            join_lookup(side, hot_keys, key, "left_semi")
            for side in (points, epoch_intervals)
        )
        hot_matches.append(_search_dyadic_intervals(*hot_inputs, key, precedence))
        epoch_intervals = join_lookup(epoch_intervals, hot_keys, key, "left_anti")

    day = unix_date("day")
    direct_matches = points.join(epoch_intervals, key).filter(
        (col("start") <= day) & (day < col("end"))
    )
    candidates = union_all(
        df.select("day", *columns) for df in (direct_matches, *hot_matches)
    )
    return keep_first_per_key(candidates, [key, "day"], precedence)


def _search_dyadic_intervals(
    points: DataFrame,
    epoch_intervals: DataFrame,
    key: str,
    precedence: Sequence[Column],
) -> DataFrame:
    """Return a bounded set of containing intervals per point, including the top-ranked one.

    Each epoch-day interval is decomposed into aligned buckets of 1, 2, 4... days. Each bucket keeps
    only its top-ranked interval, and each point joins to its containing bucket at every level.
    """
    level = explode(sequence(lit(0), lit(DAY_BITS))).alias("size")
    bucket_bounds = {
        "first_tile": expr("-shiftright(-start, size)"),
        "stop_tile": expr("shiftright(end, size)"),
    }
    # At each level, keep only the outermost fully covered buckets that no larger one contains.
    first, stop = map(col, bucket_bounds)
    boundary_buckets = array(when(first % 2 != 0, first), when(stop % 2 != 0, stop - 1))
    buckets = (
        keep_first_per_key(epoch_intervals, [key, "start", "end"], precedence)
        .select("*", level)
        .withColumns(bucket_bounds)
        .filter(first < stop)
        .withColumn("tile", explode(boundary_buckets))
        .filter(col("tile").isNotNull())
    )
    return (
        points.distinct()
        .select("*", level)
        .withColumn("tile", expr("shiftright(unix_date(day), size)"))
        .join(
            keep_first_per_key(buckets, ["tile", "size", key], precedence),
            ["tile", "size", key],
        )
    )
