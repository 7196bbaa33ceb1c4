"""End-to-end tests for the monthly workflow and other CLI commands."""

import json
from datetime import date
from shutil import copytree

import pytest

from rosterline.catalog import discover_queries
from rosterline.cli import main
from rosterline.sources.delimited import write_delimited
from rosterline.sources.extract import Extract
from tests import rows
from tests.support import write_extract


@pytest.fixture
def source(spark, tmp_path):
    return write_extract(
        tmp_path / "extract",
        publication_feed=[rows.feed()],
        member_history=[rows.member(1), rows.member(2)],
        plan_selection=[
            rows.selection(1, "2030-01-01"),
            rows.selection(2, "2030-02-01"),
        ],
        member_provider=[rows.assignment(1, "2026-01-01")],
        recipient_roster=[{"feed_code": "MAIN_M", "reference_date": date(2030, 1, 1)}],
    )


def test_load_publish_and_export_commands(source, tmp_path, capsys):
    def run_cli(command, *extra_args, reference_date="2030-01-01", exit_code=0):
        base_args = [
            "--source",
            source,
            "--warehouse",
            f"{tmp_path}/warehouse",
            "--feed",
            "MAIN_M",
        ]
        date_args = [
            "--reference-date",
            reference_date,
            "--window",
            "2030-01-01",
            "2030-12-31",
        ]
        assert main([command, *base_args, *date_args, *extra_args]) == exit_code
        return "".join(capsys.readouterr()).replace(" ", "")

    assert "50021" in run_cli("publish", exit_code=1)
    load_output = run_cli("load-core", "--row-limit", "1")
    assert "|member|1|" in load_output and load_output.count("|SUCCEEDED|") == 3
    assert "|2030-01-01|MAIN_M|1|1|1.00|" in run_cli("cycle")
    assert "|2030-02-01|MAIN_M|2|2|" in run_cli("publish-months", "--months", "2")
    assert "|published_span|1|SUCCEEDED|0|" in run_cli("status")
    assert "|member|2|0|0|0|0|" in run_cli("check")
    assert "|MAIN_M|NOT_ON_ROSTER|1|" in run_cli(
        "check-rosters", "--output", f"{tmp_path}/rosters"
    )

    change_args = ["--since", "2030-01-01", "--output", f"{tmp_path}/changes"]
    assert "|ADD|1|" in run_cli(
        "export-changes", *change_args, reference_date="2030-02-01"
    )
    assert "|M1|" in run_cli("export-json", "--output", f"{tmp_path}/json")
    assert "Notcomplete" in run_cli(
        "export-json", "--output", "unused", reference_date="2030-03-01", exit_code=1
    )

    # The sender ID is a dummy value.
    (tmp_path / "parties.json").write_text(json.dumps({"sender_id": "ACME"}))
    envelope_args = ["--parties", f"{tmp_path}/parties.json", "--control-number", "77"]
    run_cli("export-x12", "--output", f"{tmp_path}/x12", *envelope_args)
    [interchange_path] = (tmp_path / "x12" / "files").rglob("part-*")
    assert "GS*BE*ACME*MAIN_M*" in interchange_path.read_text()
    assert interchange_path.read_text().endswith("IEA*1*000000077~\n")


def test_query_writes_result_to_parquet(spark, source, tmp_path):
    assert (
        main(["query", "load_span", "--source", source, "--output", f"{tmp_path}/out"])
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 2


def test_query_applies_as_of_feed_and_bounds_options(source, capsys):
    def run_query(name, *options):
        assert main(["query", name, "--source", source, *options]) == 0
        return capsys.readouterr().out.replace(" ", "")

    assert "|1|1|" in run_query("spans_per_member", "--as-of", "2030-01-15")
    assert "|1|" not in run_query(
        "spans_per_member", "--as-of", "2030-01-15", "--feed", "OTHER"
    )
    probe_output = run_query(
        "probe_date_sentinels", "--bounds", "1900-01-01", "2030-01-01"
    )
    assert "|2030-02-01|1|" in probe_output and "2030-01-01" not in probe_output
    with pytest.raises(SystemExit, match="takes no --feed"):
        run_query("carrier_directory", "--feed", "MAIN_M")


def test_ingests_and_streams_delimited_files(spark, source, tmp_path, capsys):
    write_delimited(Extract(spark, source).table("plan_selection"), f"{tmp_path}/files")
    ingest_args = ["--files", f"{tmp_path}/files", "--output", f"{tmp_path}/landed"]
    assert main(["ingest", "plan_selection", *ingest_args]) == 0
    assert "|accepted|2|" in capsys.readouterr().out.replace(" ", "")

    copytree(
        tmp_path / "landed" / "outcome=ACCEPTED", tmp_path / "inbox" / "plan_selection"
    )
    path_args = [
        "--inbox",
        f"{tmp_path}/inbox",
        "--source",
        source,
        "--output",
        f"{tmp_path}/live",
    ]
    assert main(["stream", "spans", *path_args, "--as-of", "2030-01-01"]) == 0
    assert capsys.readouterr().out.count("MCAL001") == 2


def test_list_prints_one_line_summary_per_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)
