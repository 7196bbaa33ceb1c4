"""Tests that lags and running counts across block boundaries match a plain Python reference."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rosterline.history import timeline
from rosterline.operators.sequences import OrderedRows
from rosterline.session import changed_settings
from rosterline.sources.extract import Extract
from rosterline.sql_definitions import load_sql
from tests.support import assert_matches_sql, assert_same_rows, create_df

SEQUENCE_SCHEMA = "key string, step int, value int"


@pytest.fixture(autouse=True)
def many_sort_partitions(spark):
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        yield


@pytest.fixture(scope="module")
def rows():
    rng = Random(7)
    keys = ["hot"] * 6 + [None, "", "a", "b", *map(str, range(8))]
    return [
        (rng.choice(keys), step, rng.choice([None, 1, 2])) for step in range(-200, 200)
    ]


def get_preceding_values(rows, key, step):
    return [
        value for row_key, row_step, value in rows if row_key == key and row_step < step
    ]


@pytest.mark.parametrize("block_rows", [1, 2, 7, 1000])
def test_trailing_values(spark, rows, block_rows):
    ordered = OrderedRows.sort(
        create_df(spark, SEQUENCE_SCHEMA, rows[::-1]), ["key"], ["step"], block_rows
    )
    actual = ordered.with_trailing("seen", "value", 3).rows
    assert_same_rows(
        actual.selectExpr("key", "step", "seen[0]", "seen[1]", "seen[2]"),
        [
            (k, s, *(get_preceding_values(rows, k, s)[::-1] + [None] * 3)[:3])
            for k, s, _ in rows
        ],
    )


@pytest.mark.parametrize("block_rows", [1, 7, 1000])
def test_running_counts(spark, rows, block_rows):
    ordered = OrderedRows.sort(
        create_df(spark, SEQUENCE_SCHEMA, rows), ["key"], ["step"], block_rows
    )
    assert_same_rows(
        ordered.with_running_count("ones", col("value") == 1).rows.select(
            "key", "step", "ones"
        ),
        [
            (key, step, get_preceding_values(rows, key, step + 1).count(1))
            for key, step, _ in rows
        ],
    )


def test_hot_key_window_partitions_are_limited_to_block_size(spark):
    hot_key_df = spark.range(50_000).withColumn("key", lit("hot"))
    result = (
        OrderedRows.sort(hot_key_df, ["key"], ["id"]).with_previous("before", "id").rows
    )
    assert result.filter("before IS DISTINCT FROM nullif(id - 1, -1)").isEmpty()
    assert result.groupBy("_block").count().agg(F.max("count")).first()[0] == 1024


def test_empty_input_returns_no_rows(spark):
    ordered = OrderedRows.sort(create_df(spark, SEQUENCE_SCHEMA, []), ["key"], ["step"])
    assert ordered.with_previous("before", "value").rows.isEmpty()


@pytest.mark.parametrize(
    ("report", "definition"),
    [
        (timeline.status_periods, "member_status_history"),
        (timeline.window_defects, "version_window_defects"),
    ],
)
def test_history_reports_are_independent_of_block_size(
    spark, awkward_extract, report, definition
):
    history = Extract(spark, awkward_extract).table("member_history")
    assert_matches_sql(
        report(history, block_rows=3), load_sql(definition), awkward_extract
    )
