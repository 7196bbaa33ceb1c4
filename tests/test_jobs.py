"""Test job validation, table replacement, run logging and failure recovery."""

from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from shutil import copytree

import pytest
from py4j.protocol import Py4JJavaError

from rosterline.codes import MEMBER, BATCH_ID
from rosterline.eligibility.feeds import FeedEdition
from rosterline.errors import JobRefused
from rosterline.functions.dates import month_start, month_starts
from rosterline.plans import publication
from rosterline.plans.cycle import run_full_cycle, run_loads
from rosterline.plans.loads import run_core_load, run_satellite_load
from rosterline.plans.publication import run_publication
from rosterline.plans.refresh import Refresh, create_report_refresh
from rosterline.plans.summaries import live_tables
from rosterline.sources.extract import Extract
from rosterline.sources.tables import CORE_TABLES, SNAPSHOT_TABLES, TABLES
from rosterline.sources.warehouse import SnapshotId, UnfinishedTableError, Warehouse
from tests import rows
from tests.support import assert_same_rows, write_extract

SOURCES = {
    "publication_feed": [
        rows.feed(),
        rows.feed("007"),
        rows.feed("IDLE", active_flag="N"),
    ],
    "member_history": [rows.member(1), rows.member(2)],
    "plan_selection": [
        rows.selection(1, "2026-01-01"),
        rows.selection(2, "2026-09-01"),
    ],
    "member_provider": [rows.assignment(1, "2026-01-01")],
    "member_detail": [rows.detail(1, "LANGUAGE", spoken_lang="Alphan")],
    "other_insurance": [rows.policy(2, 1)],
}


class SimulatedCrash(BaseException):
    """Simulates process termination, which bypasses all error handlers."""


def inject_failure(
    refresh: Refresh, target: str | SnapshotId, error: BaseException
) -> Refresh:
    """Return a copy of the refresh that raises after writing the target entity or snapshot."""

    class FailingWarehouse(Warehouse):
        def make_live(self, subject, runs, *args):
            if subject == target and runs:
                raise error
            super().make_live(subject, runs, *args)

        def write_runs(self, name, *args):
            row_counts = super().write_runs(name, *args)
            if name == target:
                raise error
            return row_counts

    return replace(
        refresh,
        warehouse=FailingWarehouse(refresh.warehouse.spark, refresh.warehouse.root),
    )


def with_sources(refresh: Refresh, base_dir: Path, **overrides) -> Refresh:
    extract = Extract(
        refresh.extract.spark,
        write_extract(base_dir / "changed", **SOURCES | overrides),
    )
    return replace(refresh, extract=extract)


def files(refresh: Refresh) -> dict[Path, bytes]:
    paths = Path(refresh.warehouse.root).rglob("*")
    return {path: path.read_bytes() for path in paths if path.is_file()}


def get_entity_runs(refresh: Refresh, after_run_id: int) -> dict:
    runs_df = (
        refresh.log.runs()
        .filter(f"run_identifier > {after_run_id}")
        .orderBy("run_identifier")
    )
    return {row.entity_name: row for row in runs_df.collect()}


def sizes(refresh: Refresh) -> dict[str, int]:
    return {entity: df.count() for entity, df in live_tables(refresh).items()}


@pytest.fixture(scope="module")
def first_cycle(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("cycle")
    refresh = create_report_refresh(
        spark, write_extract(base_dir / "extract", **SOURCES)
    )
    refresh = replace(refresh, warehouse=Warehouse(spark, base_dir / "warehouse"))
    return refresh, run_full_cycle(refresh)


@pytest.fixture
def refresh(spark, first_cycle, tmp_path) -> Refresh:
    """Return a refresh with an isolated copy of the warehouse after one full cycle (16 runs)."""
    root = copytree(first_cycle[0].warehouse.root, tmp_path / "warehouse")
    return replace(first_cycle[0], warehouse=Warehouse(spark, root))


def test_cycle_logs_every_table_and_sets_batch_ids(first_cycle):
    refresh, report = first_cycle
    runs = get_entity_runs(refresh, 0)
    assert sorted(run.run_identifier for run in runs.values()) == list(range(1, 17))
    for entity, df in live_tables(refresh).items():
        run = runs[entity]
        assert df.dtypes == list(TABLES[entity].stamped.types.items())
        assert (run.status_code, run.reference_date) == (
            "SUCCEEDED",
            refresh.reference_date,
        )
        assert run.feed_code == ("MAIN_M" if entity in SNAPSHOT_TABLES else None)
        assert run.started_at < run.finished_at
        assert_same_rows(
            df.select(BATCH_ID), [(run.run_identifier,)] * run.rows_loaded_count
        )
    assert {run.entity_name for run in report.recent_runs.collect()} == set(
        SNAPSHOT_TABLES
    )
    assert_same_rows(report.spans_per_member, [(1, 2)])
    assert refresh.warehouse.superseded() == []


def test_dates_default_to_today_and_month_start(refresh):
    default_refresh = Refresh(refresh.extract, refresh.warehouse, "MAIN_M")
    assert (default_refresh.as_of, default_refresh.reference_date) == (
        date.today(),
        month_start(date.today()),
    )


@pytest.mark.parametrize(
    ("job", "changes", "code"),
    [
        (
            run_core_load,
            {"feed_code": "main_m", "reference_date": date(2028, 1, 1)},
            50001,
        ),
        (run_core_load, {"reference_date": date(2026, 7, 31)}, 50002),
        (run_satellite_load, {"feed_code": "NONE"}, 50001),
        (run_publication, {"feed_code": "NONE"}, 50020),
        (run_publication, {"feed_code": "IDLE"}, 50020),
        (run_publication, {"reference_date": date(2028, 1, 1)}, 50002),
    ],
)
def test_rejected_job_leaves_warehouse_unchanged(refresh, job, changes, code):
    before = files(refresh)
    with pytest.raises(JobRefused, match=str(code)):
        job(replace(refresh, **changes))
    assert files(refresh) == before


def test_extract_without_members_leaves_warehouse_unchanged(refresh, tmp_path):
    before = files(refresh)
    with pytest.raises(JobRefused, match="50003"):
        run_core_load(with_sources(refresh, tmp_path, member_history=[]))
    assert files(refresh) == before


def test_out_of_order_jobs_are_rejected(spark, refresh):
    empty_refresh = replace(refresh, warehouse=Warehouse(spark))
    with pytest.raises(JobRefused, match="50010"):
        run_satellite_load(empty_refresh)
    with pytest.raises(JobRefused, match="50021"):
        run_publication(empty_refresh)


def test_core_load_clears_downstream_tables_and_logs_row_count_change(
    refresh, tmp_path
):
    other_refresh = replace(refresh, feed_code="007")
    run_publication(other_refresh)
    members = [rows.member(key) for key in range(1, 4)]
    report = run_core_load(with_sources(refresh, tmp_path, member_history=members))
    assert [run[:2] for run in report.runs.collect()] == list(
        enumerate(CORE_TABLES, 21)
    )

    assert {entity for entity, row_count in sizes(refresh).items() if row_count} == {
        "member",
        "span",
    }
    assert (
        other_refresh.warehouse.read_snapshots(
            "published_span", [other_refresh.snapshot]
        ).count()
        == 2
    )
    with pytest.raises(JobRefused, match="50022"):
        run_publication(refresh)

    runs = get_entity_runs(refresh, 20)
    assert list(runs) == list(CORE_TABLES)
    assert (runs["member"].rows_previous_run_count, runs["member"].pct_change) == (
        2,
        Decimal(50),
    )
    assert (runs["hcp"].rows_previous_run_count, runs["hcp"].pct_change) == (0, None)
    assert len(refresh.warehouse.superseded()) == 16


def test_failed_core_load_preserves_live_tables(refresh, tmp_path):
    before = sizes(refresh)
    corrupt_refresh = with_sources(refresh, tmp_path, member_history=[rows.member(9)])
    # Deliberately corrupt the source file.
    Path(corrupt_refresh.extract.root, "plan_selection.parquet").write_bytes(
        b"not a Parquet file"
    )
    with pytest.raises(Py4JJavaError):
        run_core_load(corrupt_refresh)
    assert sizes(refresh) == before
    assert [run.status_code for run in get_entity_runs(refresh, 16).values()] == [
        "FAILED"
    ] * 3


@pytest.mark.parametrize(
    ("error", "status"), [(OSError, "FAILED"), (SimulatedCrash, "RUNNING")]
)
def test_runs_do_not_succeed_before_snapshot_commit(refresh, error, status):
    before = refresh.warehouse.live_runs(refresh.snapshot)
    with pytest.raises(error):
        run_publication(inject_failure(refresh, refresh.snapshot, error()))
    assert [run.status_code for run in get_entity_runs(refresh, 16).values()] == [
        status
    ] * 4
    assert refresh.warehouse.live_runs(refresh.snapshot) == before


def test_error_fails_active_run_and_blocks_publication(refresh):
    with pytest.raises(OSError):
        run_satellite_load(inject_failure(refresh, "attribute", OSError("disk " * 100)))
    runs = get_entity_runs(refresh, 16)
    failed_run = runs.pop("attribute")
    assert (failed_run.status_code, len(failed_run.halt_reason)) == ("FAILED", 400)
    assert [run.status_code for run in runs.values()] == ["SUCCEEDED"] * 8
    with pytest.raises(UnfinishedTableError, match="attribute"):
        run_publication(refresh)


def test_crashed_cycle_blocks_reruns_until_stale_then_recovers(refresh):
    expected_counts = sizes(refresh)
    with pytest.raises(SimulatedCrash):
        run_loads(inject_failure(refresh, "provider", SimulatedCrash()))
    crashed_run = get_entity_runs(refresh, 16)["provider"]
    assert crashed_run.status_code == "RUNNING"
    assert refresh.warehouse.read("provider").isEmpty()

    def with_elapsed_time(**elapsed) -> Refresh:
        return replace(
            refresh, clock=lambda: crashed_run.started_at + timedelta(**elapsed)
        )

    with pytest.raises(JobRefused, match="50005"):
        run_full_cycle(with_elapsed_time(hours=4, microseconds=-1))
    run_full_cycle(with_elapsed_time(hours=4))
    assert sizes(refresh) == expected_counts
    unfinished_df = refresh.log.runs().filter("status_code <> 'SUCCEEDED'")
    assert_same_rows(
        unfinished_df.select("run_identifier", "status_code"),
        [(crashed_run.run_identifier, "ABANDONED")],
    )


def test_resume_loads_only_missing_tables(refresh):
    refresh.warehouse.clear("contact")
    run_loads(refresh, resume=True)
    run_loads(refresh, resume=True)
    [run] = get_entity_runs(refresh, 16).values()
    assert (run.entity_name, run.run_identifier) == ("contact", 17)


def test_has_loaded_is_false_for_row_limited_load_or_different_as_of_date(refresh):
    assert refresh.has_loaded("member")
    assert not replace(refresh, as_of=date(2026, 9, 2)).has_loaded("member")
    run_core_load(refresh, row_limit=1)
    assert not refresh.has_loaded("member")


def test_concurrent_jobs_cannot_both_open_a_run(refresh):
    with refresh.batch(["hcp"]) as first, refresh.batch(["hcp"]) as second:
        first.open("hcp", refresh.reference_date)
        with pytest.raises(JobRefused, match="50005"):
            second.open("hcp", refresh.reference_date)


def test_failed_publication_preserves_previous_snapshot(refresh):
    def collect_batch_ids():
        tables = live_tables(refresh)
        return [tables[entity].select(BATCH_ID).collect() for entity in SNAPSHOT_TABLES]

    before = collect_batch_ids()
    with pytest.raises(OSError):
        run_publication(inject_failure(refresh, "published_language", OSError()))
    assert collect_batch_ids() == before


def test_republishing_can_empty_one_snapshot_without_affecting_others(refresh):
    feed, august = refresh.feed(), date(2026, 8, 1)
    edge_case_editions = [
        FeedEdition(replace(feed, feed_code=code), august)
        for code in ("007", "", "a/b=%41")
    ]
    publication.publish_editions(refresh, edge_case_editions, per_pass=2)
    before = files(refresh)

    empty_feed = replace(feed, include_direct_members_flag=None)
    publication.publish_editions(
        refresh, [FeedEdition(empty_feed, refresh.reference_date)]
    )
    snapshots = [
        refresh.snapshot,
        *[edition.snapshot for edition in edge_case_editions],
    ]
    assert_same_rows(
        refresh.warehouse.read_snapshots("published_span", snapshots).select(
            "feed_code", MEMBER
        ),
        [("007", "M1"), ("", "M1"), ("a/b=%41", "M1")],
    )
    assert refresh.warehouse.is_complete(refresh.snapshot)
    changed_paths = {path for path, _ in before.items() - files(refresh).items()}
    assert all("feed-MAIN_M.json" in path.name for path in changed_paths)


def test_backfill_resumes_without_republishing_months(refresh):
    august, september, october, november = dates = month_starts(date(2026, 8, 1), 4)
    assert publication.publish_missing_dates(refresh, dates, stop_after=1) == [august]
    assert publication.publish_missing_dates(refresh, dates) == [october, november]
    assert publication.publish_missing_dates(refresh, dates) == []
    assert (
        refresh.warehouse.live_runs(SnapshotId(september, "MAIN_M"))["population"] == 13
    )
