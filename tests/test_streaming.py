"""Tests that streaming results match batch results despite late data, duplicates and restarts."""

from datetime import date
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from rosterline.conform.model import build_source_model
from rosterline.defaults import REPORT_DAY
from rosterline.session import changed_settings
from rosterline.sources.merged_table import UpsertedTable
from rosterline.sources.schemas import SOURCE_SCHEMAS
from rosterline.streaming import conformed, monitors
from rosterline.streaming.live_table import append_to_table, read_source_stream
from tests import rows
from tests.rows import at, member
from tests.support import create_arrow_table, assert_same_rows


class LandingDirectory:
    """A directory where a test writes Parquet input files for one streaming source."""

    def __init__(self, spark, base_dir: Path, source: str):
        self.source = source
        self.folder = base_dir / source
        self.folder.mkdir()
        self.stream = read_source_stream(
            spark, source, str(self.folder), files_per_batch=1
        )

    def deliver(self, *batches: list[dict]) -> None:
        for batch in batches:
            table = create_arrow_table(SOURCE_SCHEMAS[self.source], batch)
            pq.write_table(table, self.folder / f"{uuid4().hex}.parquet")


@pytest.mark.parametrize("entity", ["member", "span"])
def test_live_table_converges_to_batch_result(spark, awkward_extract, tmp_path, entity):
    model = build_source_model(spark, awkward_extract)
    output_dir = str(tmp_path / "live")
    landing = LandingDirectory(
        spark, tmp_path, "member_history" if entity == "member" else "plan_selection"
    )

    def run_stream():
        if entity == "member":
            return conformed.live_members(
                landing.stream, model.hcp, REPORT_DAY, output_dir
            ).catch_up()
        return conformed.live_spans(landing.stream, model.roster, output_dir).catch_up()

    assert run_stream().isEmpty()
    source_rows = pq.read_table(
        f"{awkward_extract}/{landing.source}.parquet"
    ).to_pylist()
    landing.deliver(source_rows[::3], source_rows[1::3])
    run_stream()
    landing.deliver(source_rows[2::3] + source_rows[:50])
    assert_same_rows(run_stream(), model.table(entity))


def test_late_arriving_flag_does_not_overwrite_newer_flag(spark, model_of, tmp_path):
    members = model_of(member_history=[member(1), member(2)]).roster
    landing = LandingDirectory(spark, tmp_path, "member_detail")
    older = rows.attribute(1, "Newborn", "TRUE")
    newer = rows.attribute(1, " Newborn", None)
    duplicate = rows.attribute(2, "Duplicate Invalid Record", " true ")
    ignored = [rows.attribute(3, "Newborn", "TRUE"), rows.attribute(2, " ", "TRUE")]
    for batch in ([newer, *ignored], [older, newer, duplicate]):
        landing.deliver(batch)
        flags = conformed.live_exclusion_flags(
            landing.stream, members, f"{tmp_path}/live"
        ).catch_up()
    assert_same_rows(
        flags,
        [
            ("M1", False, False, 2, newer["detail_oid"]),
            ("M2", False, True, 1, duplicate["detail_oid"]),
        ],
    )


def test_skewed_micro_batch_join_is_distributed_across_tasks(spark, model_of, tmp_path):
    members = model_of(member_history=[member(1), member(2)]).roster
    landing = LandingDirectory(spark, tmp_path, "member_detail")
    landing.deliver(
        [rows.attribute(key, "Newborn", "TRUE") for key in [1] * 900 + [2, 3]]
    )
    joined = conformed.filter_to_known_versions(landing.stream, members, salts=32)
    tasks = joined.select(spark_partition_id().alias("task"))
    live_table = append_to_table(tasks, f"{tmp_path}/live")
    # Stateful streams run without adaptive query execution, so disable it here too.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with changed_settings(spark, settings):
        rows_per_task = dict(
            live_table.catch_up(8).groupBy("task").count().collect()
        ).values()
    assert sum(rows_per_task) == 901
    assert max(rows_per_task) < 450


def test_assignments_join_versions_in_either_arrival_order(spark, tmp_path):
    assignments = LandingDirectory(spark, tmp_path, "member_provider")
    versions = LandingDirectory(spark, tmp_path, "member_history")
    early = [rows.assignment(1, "2026-01-01") for _ in range(20)]
    late = rows.assignment(2, "2026-01-01", member_hcc_id="M9")

    def run_stream():
        live_table = conformed.live_assignment_versions(
            assignments.stream, versions.stream, f"{tmp_path}/live"
        )
        return live_table.catch_up().select(
            "member_provider_oid", "member_identifier", "ids_agree"
        )

    assignments.deliver([*early, rows.assignment(3, "2026-01-01")])
    versions.deliver([member(2), member(3, deleted_flag="Y")])
    assert run_stream().isEmpty()
    assignments.deliver([late, early[0]])
    versions.deliver([member(1), member(2)], [member(1)])
    expected = [(row["member_provider_oid"], "M1", True) for row in early]
    assert_same_rows(
        run_stream(), [*expected, (late["member_provider_oid"], "M2", False)]
    )


def test_batch_replay_after_crash_is_idempotent(spark, tmp_path, monkeypatch):
    landing = LandingDirectory(spark, tmp_path, "plan_selection")
    first = rows.selection(1, "1800-01-01", "3000-01-01 05:00")
    second = rows.selection(2, "2100-01-01 08:00", "3000-01-01")

    def run_stream():
        return monitors.live_placeholder_counts(
            landing.stream, f"{tmp_path}/live"
        ).catch_up()

    landing.deliver([second])
    run_stream()
    landing.deliver([first, second])
    original_merge = UpsertedTable.merge

    def upsert_and_crash(table, batch_df):
        original_merge(table, batch_df)
        raise OSError("The table is merged, but the stream has not recorded that.")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertedTable, "merge", upsert_and_crash)
        run_stream()
    key = first["member_plan_sel_hist_fact_key"]
    assert_same_rows(
        run_stream(),
        [
            ("member_plan_start_date", date(1800, 1, 1), 1, key, False),
            ("member_plan_end_date", date(3000, 1, 1), 2, key, True),
        ],
    )


def test_backdated_version_is_counted_in_its_event_time_week(spark, tmp_path):
    landing = LandingDirectory(spark, tmp_path, "member_history")
    sunday_version = member(
        1, version_eff_date=at("2026-09-06 23:59:59"), member_status=None
    )
    batches = [
        [sunday_version, member(2, version_eff_date=at("2026-09-07")), member(3)],
        [
            sunday_version,
            member(4, version_eff_date=at("1900-01-01"), deleted_flag="Y"),
        ],
        [member(5, version_eff_date=at("2026-08-31"), member_status=None)],
    ]
    for batch in batches:
        landing.deliver(batch)
        weekly_counts = monitors.live_version_activity(
            landing.stream, f"{tmp_path}/live"
        ).catch_up()
    assert_same_rows(
        weekly_counts,
        [
            (date(1900, 1, 1), "A", 1, 1),
            (date(2026, 8, 31), None, 2, 0),
            (date(2026, 9, 7), "A", 1, 0),
        ],
    )
