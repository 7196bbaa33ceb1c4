"""Test the safeguards that limit driver JVM memory usage in multi-table jobs."""

import re
from dataclasses import replace
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JError

from rosterline import memory
from rosterline.eligibility.feeds import FeedEdition
from rosterline.plans.cycle import run_loads
from rosterline.plans.publication import publish_editions, shared_parts
from rosterline.plans.queries import (
    full_cycle_reconcile,
    publish_active_feeds,
    publish_feed,
)
from rosterline.plans.refresh import create_report_refresh
from rosterline.sources import warehouse
from rosterline.sources.tables import TABLES
from tests import rows
from tests.support import MAX_CONCURRENT_SCANS, write_extract, written_plans

MEMBER_SCAN_PATTERN = r"FileScan parquet \[[^\]]*death_date[^\]]*insert_batch_id"


@pytest.fixture(scope="module")
def extract(tmp_path_factory) -> str:
    return write_extract(
        tmp_path_factory.mktemp("extract"),
        publication_feed=[rows.feed(), rows.feed("007")],
        member_history=[rows.member(1)],
        plan_selection=[
            rows.selection(1, "2026-01-01", plan=str(plan)) for plan in range(120)
        ],
        member_provider=[rows.assignment(1, "2026-01-01")],
    )


@pytest.mark.parametrize(
    ("master", "heap", "collections", "trims"),
    [("yarn", 700, 1, 1), ("yarn", 100, 0, 1), ("local[4]", 700, 0, 0)],
)
def test_gc_runs_only_for_large_heap_outside_local_mode(
    monkeypatch, master, heap, collections, trims
):
    session = Mock()
    unsupported_trim = Mock(side_effect=Py4JError)
    session.sparkContext.master = master
    runtime = session._jvm.java.lang.Runtime.getRuntime()
    runtime.totalMemory.return_value, runtime.maxMemory.return_value = heap, 750
    monkeypatch.setattr(memory, "_trim_native_heap", unsupported_trim)
    memory.release_memory(session)
    assert (runtime.gc.call_count, unsupported_trim.call_count) == (collections, trims)


def test_jvm_supports_native_heap_trim(spark):
    memory._trim_native_heap(spark)


def test_memory_is_released_after_each_table(spark, extract, monkeypatch):
    mock_release = Mock()
    monkeypatch.setattr(warehouse, "release_memory", mock_release)
    publish_feed(spark, extract)
    assert mock_release.call_count == len(TABLES)


def test_multiple_feeds_stay_within_scan_limit_with_skewed_member(spark, extract):
    with written_plans() as plans:
        counts_df = publish_active_feeds(spark, extract)
    assert any("_lane" in plan for plan in plans)
    assert max(plan.count("FileScan") for plan in plans) <= MAX_CONCURRENT_SCANS
    assert {row.feed_code: row.span_rows for row in counts_df.collect()} == {
        "MAIN_M": 120,
        "007": 120,
    }


def test_republishing_from_shared_parts_does_not_rescan_members(spark, extract):
    refresh = run_loads(create_report_refresh(spark, extract))
    feed = refresh.feed()
    reference_date = refresh.reference_date
    latest_span_feed = replace(feed, span_policy="MOST_RECENT_SPAN")
    with shared_parts(refresh) as parts:
        for feed_config, expected_scans, expected_count in (
            (feed, 2, 120),
            (latest_span_feed, 0, 1),
        ):
            with written_plans() as plans:
                publish_editions(
                    refresh, [FeedEdition(feed_config, reference_date)], parts=parts
                )
            assert (
                len(re.findall(MEMBER_SCAN_PATTERN, "".join(plans))) == expected_scans
            )
            published_df = refresh.warehouse.read_snapshots(
                "published_span", [refresh.snapshot]
            )
            assert published_df.count() == expected_count


def test_reconciliation_scans_only_span_records(spark, extract):
    with written_plans() as plans:
        [metrics] = full_cycle_reconcile(spark, extract).collect()
    assert [plan.count("FileScan") for plan in plans if "rows_published" in plan] == [1]
    assert (metrics.feed_code, metrics.rows_published, metrics.members) == (
        "MAIN_M",
        120,
        1,
    )
