"""Tests for the query plan properties that jobs need to run at scale."""

import re
from collections import Counter
from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, spark_partition_id, when

from rosterline.catalog import discover_queries
from rosterline.codes import MEMBER, VERSION_KEY
from rosterline.conform.model import build_source_model
from rosterline.coverage.periods import find_span_overlaps
from rosterline.defaults import REPORT_DAY
from rosterline.eligibility.feeds import FeedEdition, Feed
from rosterline.eligibility.population import select_population
from rosterline.identity.linkage import MAX_MEMBERS_PER_KEY
from rosterline.operators import joins, lanes
from rosterline.operators.lanes import SaltPlan
from rosterline.operators.ranking import keep_first_per_key
from rosterline.publish.records import MemberDimensions, OutboundTables
from rosterline.session import changed_settings
from rosterline.sources.scratch import materialize
from rosterline.sql_definitions import load_sql
from tests import rows
from tests.losses import losing_shuffle_output
from tests.support import (
    MAX_CONCURRENT_SCANS,
    SMALL_TABLE_KEYS,
    assert_matches_sql,
    assert_same_rows,
    get_broadcast_join_keys,
    get_executed_plan,
    count_peak_concurrent_scans,
    written_plans,
)

# Disable automatic broadcast joins and lower the skewed partition threshold to a few kilobytes.
CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": 40,
    "spark.sql.maxMetadataStringLength": 2000,
}


@pytest.fixture(autouse=True)
def cluster_settings(spark):
    with changed_settings(spark, CLUSTER_SETTINGS):
        yield


@pytest.fixture
def model(spark, small_extract):
    return build_source_model(spark, small_extract)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000).alias("key")
    return spark.range(0, 90_000, 1, 8).select(
        key, md5(col("id").cast("string")).alias("text")
    )


def execute_and_get_plan(df) -> str:
    df.collect()
    return get_executed_plan(df)


def find_table_scan(table: str, plan: str) -> str:
    [line] = [line for line in plan.splitlines() if f"/{table}.parquet" in line]
    return line


@pytest.mark.parametrize(
    ("entity", "reduction"),
    [
        ("roster", "WindowGroupLimit.*Partial"),
        ("attribute", "WindowGroupLimit.*attribute_name.*Partial"),
        ("other_insurance", "WindowGroupLimit.*cob_policy_key.*Partial"),
        ("span", "Aggregate.*partial_max"),
    ],
)
def test_rows_are_reduced_map_side_before_shuffle_by_member(model, entity, reduction):
    shuffle_pattern = rf"Exchange hashpartitioning\({MEMBER}.*\n.*{reduction}"
    assert re.search(shuffle_pattern, get_executed_plan(model.table(entity)))


def test_load_pushes_down_kind_filter_and_prunes_columns(model):
    scan = find_table_scan("member_detail", get_executed_plan(model.ethnicity))
    assert "EqualTo(detail_kind,ETHNICITY)" in scan
    assert "udt_attr_value" not in scan and "phone_nbr" not in scan
    assert "member_last_name" not in find_table_scan(
        "member_history", get_executed_plan(model.ethnicity)
    )


def test_disabled_rules_add_no_scans(model):
    def get_plan(**overrides):
        return get_executed_plan(
            select_population(model, [FeedEdition(Feed("F", **overrides), REPORT_DAY)])
        )

    for table in ("member_other_id", "member_detail", "postal_address"):
        assert f"/{table}.parquet" not in get_plan()
    assert find_table_scan("member_other_id", get_plan(require_cin_extended=True))


def test_additional_feeds_add_no_scans_or_shuffles(model):
    def count_scans_and_shuffles(num_feeds):
        editions = [FeedEdition(Feed(str(i)), REPORT_DAY) for i in range(num_feeds)]
        plan = get_executed_plan(select_population(model, editions))
        return plan.count("FileScan"), plan.count("Exchange hashpartitioning")

    assert count_scans_and_shuffles(1) == count_scans_and_shuffles(6)


def test_only_lookup_tables_are_broadcast(model):
    assert "BroadcastExchange" not in get_executed_plan(model.provider)
    assert get_executed_plan(model.address).count("BroadcastExchange") == 1


@pytest.mark.parametrize(
    "name",
    [
        "satellite_load",
        "publish_feed",
        "enrollment_interchange_export",
        "publish_active_feeds",
        "full_cycle_reconcile",
        "publish_month_range",
        "recipient_roster_reconcile",
        "constraint_violations",
    ],
)
def test_member_tables_are_not_broadcast_even_when_small(spark, awkward_extract, name):
    assert (
        get_broadcast_join_keys(spark, discover_queries()[name], awkward_extract)
        <= SMALL_TABLE_KEYS
    )


@pytest.mark.parametrize(
    "name",
    [
        "publish_month_range",
        "publish_feed",
        "full_cycle_reconcile",
        "publish_active_feeds",
    ],
)
def test_concurrent_scans_stay_within_limit(spark, awkward_extract, name):
    assert (
        count_peak_concurrent_scans(spark, discover_queries()[name], awkward_extract)
        <= MAX_CONCURRENT_SCANS
    )


def test_publish_feed_counts_member_child_rows_once(spark, awkward_extract):
    with changed_settings(
        spark, {"spark.sql.shuffle.partitions": 2}
    ), written_plans() as plans:
        discover_queries()["publish_feed"](spark, awkward_extract)
    assert sum("count(pcps#" in plan for plan in plans) == 1


def test_linkage_broadcasts_only_small_placeholder_value_lists(spark, awkward_extract):
    query = discover_queries()["probabilistic_member_linkage"]
    assert get_broadcast_join_keys(spark, query, awkward_extract) <= set(
        MAX_MEMBERS_PER_KEY
    )


def test_key_uniqueness_check_uses_sort_aggregate(spark, awkward_extract):
    plan = get_executed_plan(
        discover_queries()["constraint_violations"](spark, awkward_extract)
    )
    aggregate_types = re.findall(
        rf"(\w+)Aggregate\(keys?=\[[^\]]*{MEMBER}.*count\(1\)", plan
    )
    assert set(aggregate_types) == {"Sort"}


def test_lookup_table_over_broadcast_limit_is_shuffled(model, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 10)
    assert "BroadcastExchange" not in get_executed_plan(model.member)


def test_scope_to_version_splits_skewed_partition(spark, lopsided):
    members = spark.range(4000).toDF(VERSION_KEY)
    scoped = joins.scope_to_version(
        lopsided.toDF("member_history_fact_key", "text"), members
    )
    assert "skew=true" in execute_and_get_plan(
        keep_first_per_key(scoped, [F.left("text", lit(1))], ["text"])
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(lopsided):
    def get_join_plan(join_fn):
        joined = join_fn(lopsided, lopsided.groupBy("key").count(), "key")
        return execute_and_get_plan(
            joined.groupBy("key").agg(F.max("text"), F.max("count"))
        )

    assert "skew=true" not in get_join_plan(type(lopsided).join)
    assert "skew=true" in get_join_plan(joins.join_skewed)


@pytest.mark.parametrize("broadcast_bytes", [-1, "10m"])
def test_salted_join_distributes_hot_key_across_tasks(spark, broadcast_bytes):
    key = when(col("id") < 600, 0).when(col("id") < 690, col("id")).alias("key")
    left = spark.range(0, 700, 1, 1).select(key, col("id").alias("a"))
    right = spark.range(550, 650, 1, 1).select(key, col("id").alias("b"))
    with changed_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        joined = replace(SaltPlan.of(left, "key"), tasks=8).join(
            left, right, how="left"
        )
        actual = joined.withColumn("task", spark_partition_id()).collect()
    assert_same_rows([row[:3] for row in actual], left.join(right, "key", "left"))
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 2


def days(count: int) -> list[str]:
    return [str(date(2016, 1, 1) + timedelta(days=offset)) for offset in range(count)]


def assert_distributed_across_tasks(spark, build_df, expected_count: int):
    for broadcast_bytes in (-1, "10m"):
        with changed_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
        ):
            rows_per_task = dict(
                build_df().groupBy(spark_partition_id()).count().collect()
            ).values()
        assert sum(rows_per_task) == expected_count
        assert max(rows_per_task) < expected_count / 2


@pytest.mark.parametrize("plans", [1, 100])
def test_single_member_overlaps_are_distributed_across_tasks(spark, model_of, plans):
    start_dates = days(3000 // plans)
    spans = [
        rows.selection(1, day, plan=str(plan))
        for day in start_dates
        for plan in range(plans)
    ]
    model = model_of(member_history=[rows.member(1)], plan_selection=spans)
    assert_distributed_across_tasks(
        spark, lambda: find_span_overlaps(model.span), 3000 * 2999 // 2
    )


@pytest.mark.parametrize("spans", [1, 100])
def test_single_member_outbound_records_are_distributed_across_tasks(
    spark, model_of, spans
):
    ethnicities = [
        rows.detail(1, "ETHNICITY", ethnicity_code=str(code)) for code in range(20)
    ]
    model = model_of(
        member_history=[rows.member(1)],
        plan_selection=[rows.selection(1, day) for day in days(spans)],
        member_provider=[rows.assignment(1, day) for day in days(2000)],
        member_detail=[*ethnicities, rows.detail(1, "LANGUAGE", spoken_lang="Alphan")],
    ).with_shared("assignment", "ethnicity")
    editions = [FeedEdition(Feed("F"), REPORT_DAY)]
    population = materialize(select_population(model, editions))
    tables = OutboundTables(MemberDimensions(model, materialize), population, editions)
    for build_df in (tables.spans, tables.languages):
        assert_distributed_across_tasks(spark, build_df, spans * 2000 * 20)


@pytest.mark.parametrize(
    "name",
    [
        "provider_eligibility",
        "publish_spans",
        "publish_languages",
        "publish_active_feeds",
    ],
)
def test_salting_does_not_change_results(spark, awkward_extract, monkeypatch, name):
    monkeypatch.setattr(lanes, "CROWD", 2)
    with changed_settings(spark, {"spark.sql.shuffle.partitions": 4}):
        result = discover_queries()[name](spark, awkward_extract)
        assert assert_matches_sql(result, load_sql(name), awkward_extract)


@pytest.mark.parametrize("name", ["member_status_history", "identity_clusters"])
def test_job_recovers_from_loss_of_all_shuffle_output(
    spark, awkward_extract, tmp_path, name
):
    with losing_shuffle_output(spark, tmp_path):
        result = discover_queries()[name](spark, awkward_extract)
        assert assert_matches_sql(result, load_sql(name), awkward_extract)
