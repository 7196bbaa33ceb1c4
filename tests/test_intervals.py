"""Test interval operators against a reference implementation based on sets of days."""

from datetime import date, timedelta
from itertools import combinations, groupby
from random import Random

import pytest
from pyspark.sql.functions import desc

from rosterline.operators import intervals
from tests.support import assert_same_rows, create_df

INTERVALS_SCHEMA = "key string, label int, start date, end date"
KEYS = ["hot"] * 10 + [f"k{i}" for i in range(30)]

# The range crosses the Unix epoch, where day numbers change sign.
DAYS = [date(1969, 9, 1) + timedelta(days=offset) for offset in range(400)]
DAY = timedelta(days=1)


def generate_intervals(seed, count=300, open_share=0.05):
    rng, rows = Random(seed), []
    for label in range(count):
        start = rng.choice(DAYS[:300])
        end = start + rng.choice([1, 1, 2, 3, 10, 31, 70]) * DAY
        rows.append(
            (rng.choice(KEYS), label, start, None if rng.random() < open_share else end)
        )
    return rows


def get_interval_days(start, end):
    return {day for day in DAYS if (start or day) <= day and (end is None or day < end)}


def get_covered_days(rows, key):
    return set().union(
        *(get_interval_days(start, end) for k, _, start, end in rows if k == key)
    )


def merge_consecutive_days(days):
    """Yield (start, end) for each run of consecutive days; end is None if it reaches DAYS[-1]."""
    for is_covered, run in groupby(DAYS, days.__contains__):
        if is_covered:
            first, *_, last = [*run] * 2
            yield first, None if last == DAYS[-1] else last + DAY


def test_merge_intervals(spark):
    rows, expected = generate_intervals(1), []
    for key in set(KEYS):
        previous_end = None
        for start, end in merge_consecutive_days(get_covered_days(rows, key)):
            expected.append((key, start, end, previous_end))
            previous_end = end
    assert_same_rows(
        intervals.merge_intervals(
            create_df(spark, INTERVALS_SCHEMA, rows * 2), ["key"]
        ),
        expected,
    )


def test_subtract_intervals(spark):
    left_rows = generate_intervals(2, open_share=0)
    right_rows = generate_intervals(3, 120, open_share=0)
    assert_same_rows(
        intervals.subtract_intervals(
            create_df(spark, INTERVALS_SCHEMA, left_rows),
            create_df(spark, INTERVALS_SCHEMA, right_rows),
            ["key"],
        ),
        [
            (key, *interval)
            for key in set(KEYS)
            for interval in merge_consecutive_days(
                get_covered_days(left_rows, key) - get_covered_days(right_rows, key)
            )
        ],
    )


def test_days_in_periods(spark):
    rows = generate_intervals(4, open_share=0)
    spans = generate_intervals(5, 80, open_share=0)
    periods_df = intervals.merge_intervals(
        create_df(spark, INTERVALS_SCHEMA, spans), ["key"]
    )
    assert_same_rows(
        intervals.days_in_periods(
            create_df(spark, INTERVALS_SCHEMA, rows), periods_df, "key"
        ),
        [
            (key, label, len(overlap), min(overlap), max(overlap))
            for key, label, start, end in rows
            if (overlap := get_interval_days(start, end) & get_covered_days(spans, key))
        ],
    )


def test_overlapping_pairs(spark):
    rows = sorted(generate_intervals(6), key=lambda row: (row[2], row[1]))
    pairs_df = intervals.overlapping_pairs(
        create_df(spark, INTERVALS_SCHEMA, rows), "key", "label"
    )
    assert_same_rows(
        pairs_df.select("first.label", "second.label"),
        [
            (a[1], b[1])
            for a, b in combinations(rows, 2)
            if a[0] == b[0] and get_interval_days(*a[2:]) & get_interval_days(*b[2:])
        ],
    )


@pytest.mark.parametrize("direct_limit", [0, 8, 1000], ids=["tiles", "both", "direct"])
def test_lookup_interval_as_of(spark, direct_limit):
    edge_cases = [
        ("hot", -1, None, None),
        ("k1", -2, None, DAYS[50]),
        ("k2", 999, DAYS[90], DAYS[20]),
    ]
    rows = generate_intervals(7) + edge_cases
    points = [(key, day) for key in ("hot", "k1", "k2", "k3", "none") for day in DAYS]
    result_df = intervals.lookup_interval_as_of(
        create_df(spark, "key string, day date", points * 2),
        create_df(spark, INTERVALS_SCHEMA, rows),
        "key",
        [desc("label")],
        direct_limit,
    )
    expected = {}
    for key, label, start, end in sorted(rows, key=lambda row: row[1]):
        expected |= {(key, day): label for day in get_interval_days(start, end)}
    assert_same_rows(
        result_df.select("key", "day", "label"),
        [(*point, expected[point]) for point in points if point in expected],
    )
