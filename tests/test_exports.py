"""Tests that parse exported files without Spark and compare them with the source snapshot."""

import json
import re
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from rosterline.codes import (
    MEMBER,
    PLAN,
    MIN_PLAUSIBLE_DATE,
    MAX_PLAUSIBLE_DATE,
    SPAN_END,
    SPAN_START,
)
from rosterline.eligibility.feeds import FeedEdition
from rosterline.exports import ControlTotalError, documents
from rosterline.exports.interchange import (
    compute_control_totals,
    export_interchanges,
    read_lines,
)
from rosterline.exports.queries import enrollment_interchange_export
from rosterline.plans.cycle import load_and_publish_all, run_loads
from rosterline.plans.publication import publish_editions
from rosterline.plans.refresh import create_report_refresh
from rosterline.sources.warehouse import SnapshotId, UnfinishedTableError
from rosterline.sql_definitions import prepend_dependencies, load_sql
from tests import rows
from tests.support import assert_matches_sql, assert_same_rows, run_sql, write_extract

CREATED_AT = datetime(2026, 9, 2, 7, 5)

POPULATION_SIZES_SQL = """-- uses: active_feed, feed_population
SELECT feed_code, count(DISTINCT member_identifier), count(member_identifier)
FROM active_feed LEFT JOIN feed_population USING (feed_code)
GROUP BY ALL
"""

# Segment order in an X12 834 transaction, limited to the segments this library writes.
ADDRESS_PATTERN = "(N3 )?(N4 )?"
COVERAGE_PATTERN = f"HD (DTP ){{1,2}}(LX NM1 {ADDRESS_PATTERN}(PER )?)*(COB (DTP ){{0,2}}(NM1 )?){{0,5}}"
MEMBER_PATTERN = f"INS (REF ){{1,3}}NM1 (PER )?{ADDRESS_PATTERN}DMG (LUI ){{0,2}}(NM1 {ADDRESS_PATTERN})?({COVERAGE_PATTERN})+"
INTERCHANGE_PATTERN = re.compile(
    f"ISA GS ST BGN REF DTP QTY N1 N1 ({MEMBER_PATTERN})*SE GE IEA"
)


@pytest.fixture(scope="module")
def refresh(spark, awkward_extract):
    """Return a refresh after publishing its feed and an EMPTY feed with no members."""
    loaded = run_loads(create_report_refresh(spark, awkward_extract))
    feeds = loaded.feed(), replace(
        loaded.feed(), feed_code="EMPTY", benefit_plan_filter=()
    )
    publish_editions(
        loaded, [FeedEdition(feed, loaded.reference_date) for feed in feeds]
    )
    return loaded


@pytest.fixture(scope="module")
def delivery(refresh, tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("x12")
    snapshots = [refresh.snapshot, SnapshotId(refresh.reference_date, "EMPTY")]
    partners_df = refresh.extract.table("feed_partner")
    totals_df = export_interchanges(
        refresh.warehouse,
        snapshots,
        str(export_dir),
        CREATED_AT,
        members_per_file=10,
        partners=partners_df,
    )
    return export_dir, totals_df.collect()


def interchanges(export_dir: Path, feed_code: str = "*") -> list[list[list[str]]]:
    """Parse each exported X12 file into a list of segments, each a list of elements."""
    paths = sorted(
        export_dir.glob(f"files/*/feed_code={feed_code}/interchange=*/part-*")
    )
    texts = [path.read_bytes().decode().removesuffix("~\n") for path in paths]
    return [[segment.split("*") for segment in text.split("~\n")] for text in texts]


def test_every_file_is_one_well_formed_interchange(delivery):
    export_dir, totals = delivery
    files = interchanges(export_dir)
    assert len(files) == len(totals) > 3
    assert all(row.balanced for row in totals)
    for segments in files:
        tags = [segment[0] for segment in segments]
        assert INTERCHANGE_PATTERN.fullmatch(" ".join(tags))
        isa, gs, st, *_, se, ge, iea = segments
        assert len("*".join(isa)) == 105
        assert (iea[2], ge[2], se[2]) == (isa[13], gs[6], st[2])
        assert int(se[1]) == len(segments) - 4
        assert int(segments[tags.index("QTY")][2]) == tags.count("INS")
        assert all(segment[-1] for segment in segments)


def test_exports_each_coverage_and_policy_once_in_member_order(refresh, delivery):
    coverages, policies = [], []
    for segments in interchanges(delivery[0], "MAIN_M"):
        member_ids = []
        for tag, *elements in ([*segment, "", "", "", ""] for segment in segments):
            if [tag, elements[0]] == ["REF", "0F"]:
                member_ids.append(elements[1])
            elif tag == "HD":
                coverages.append(
                    {"0F": member_ids[-1], "HD": elements[3], "348": None, "349": None}
                )
            elif tag == "DTP" and elements[0] in ("348", "349"):
                coverages[-1][elements[0]] = datetime.strptime(
                    elements[2], "%Y%m%d"
                ).date()
            elif tag == "COB":
                policies.append(
                    (*list(coverages[-1].values())[:3], elements[1] or None)
                )
        assert member_ids == sorted(set(member_ids))

    def read_published_rows(entity):
        return (
            refresh.warehouse.read_snapshots(entity, [refresh.snapshot])
            .distinct()
            .collect()
        )

    expected_coverages = {}
    for row in read_published_rows("population"):
        date_cols = (
            ("pub_start_date", "pub_end_date")
            if row.pub_start_date
            else (SPAN_START, SPAN_END)
        )
        start, end = (row[name] for name in date_cols)
        has_plausible_end = end and MIN_PLAUSIBLE_DATE <= end <= MAX_PLAUSIBLE_DATE
        inclusive_end = end - timedelta(days=1) if has_plausible_end else None
        key = row[MEMBER], row[PLAN], row.pub_start_date
        expected_coverages[key] = (
            row[MEMBER],
            row[PLAN].strip(" "),
            start,
            inclusive_end,
        )
    expected_policies = [
        (
            *expected_coverages[row[MEMBER], row[PLAN], row[SPAN_START]][:3],
            row.cob_policy_identifier,
        )
        for row in read_published_rows("published_other_insurance")
    ]
    assert policies
    assert_same_rows([row.values() for row in coverages], expected_coverages.values())
    assert_same_rows(policies, expected_policies)


def test_export_normalizes_values_and_reports_adjustments_in_manifest(spark, tmp_path):
    ethnicities = [(1, "E1"), (1, "E2"), *((2, f"X{i:02}") for i in range(12))]
    details = [
        rows.detail(key, "ETHNICITY", ethnicity_code=code) for key, code in ethnicities
    ]
    # The trading partner details are dummy values.
    partner = {
        "feed_code": "MAIN_M",
        "sender_id": " PLAN1 ",
        "receiver_id": "to be agreed later",
    }
    partner |= {"sponsor_name": "Aid*Office", "sponsor_tax_id": "000000017"}
    extract_dir = write_extract(
        tmp_path / "extract",
        publication_feed=[
            rows.feed(),
            rows.feed("007", file_type="CHANGE", eligibility_date_source="DENTAL"),
        ],
        feed_partner=[partner],
        member_history=[rows.member(1), rows.member(2)],
        plan_selection=[
            rows.selection(1, "2026-01-01", "2999-01-01"),
            rows.selection(2, "2026-02-01", "2026-07-01"),
        ],
        member_provider=[rows.assignment(1, "2026-03-01", relationship="DENTAL")],
        member_detail=[*details, rows.detail(1, "LANGUAGE", spoken_lang="Alphan")],
    )
    refresh = create_report_refresh(spark, extract_dir)
    snapshots = load_and_publish_all(refresh)
    partners_df = refresh.extract.table("feed_partner")
    manifest_df = export_interchanges(
        refresh.warehouse, snapshots, str(tmp_path), CREATED_AT, partners=partners_df
    )

    def find_segments(feed_code, prefix):
        [segments] = interchanges(tmp_path, feed_code)
        return [line for line in map("*".join, segments) if line.startswith(prefix)]

    closed_span_segments = ["DTP*348*D8*20260201", "DTP*349*D8*20260630"]
    assert find_segments("MAIN_M", "DTP*34") == [
        "DTP*348*D8*20260101",
        *closed_span_segments,
    ]
    assert find_segments("007", "DTP*34") == [
        "DTP*348*D8*20260301",
        *closed_span_segments,
    ]
    assert [find_segments(code, "BGN")[0][-1] for code in ("MAIN_M", "007")] == [
        "4",
        "2",
    ]
    m1_dmg, m2_dmg = find_segments("MAIN_M", "DMG")
    assert (m1_dmg, m2_dmg.count(":RET:")) == ("DMG***U**:RET:E1^:RET:E2", 10)
    assert find_segments("MAIN_M", "GS*BE*PLAN1*MAIN_M*") and find_segments(
        "007", "GS*BE*HEALTHPLAN*007*"
    )
    assert find_segments("MAIN_M", "N1*P5") == ["N1*P5*Aid Office*FI*000000017"]
    assert_same_rows(
        manifest_df.select("feed_code", *manifest_df.columns[-5:]),
        [("MAIN_M", 0, 1, 1, 2, 3), ("007", 1, 0, 1, 2, 6)],
    )


def test_exports_full_population_for_every_active_feed(spark, small_extract):
    totals_df = enrollment_interchange_export(spark, small_extract).filter("balanced")
    _, expected = run_sql(prepend_dependencies(POPULATION_SIZES_SQL), small_extract)
    assert_same_rows(
        totals_df.groupBy("feed_code").sum("members", "coverages"), expected
    )


def test_full_feed_without_members_exports_empty_full_file(delivery):
    [segments] = interchanges(delivery[0], "EMPTY")
    assert ["QTY", "TO", "0"] in segments
    assert [segment[-1] for segment in segments if segment[0] == "BGN"] == ["4"]


def test_control_totals_detect_missing_segment(spark, delivery, tmp_path):
    original_path = next(delivery[0].glob("files/*/feed_code=MAIN_M/*/part-*"))
    corrupt_path = tmp_path / original_path.relative_to(delivery[0])
    corrupt_path.parent.mkdir(parents=True)
    corrupt_path.write_bytes(
        re.sub(rb"DMG.*\n", b"", original_path.read_bytes(), count=1)
    )
    totals_df = compute_control_totals(read_lines(spark, f"{tmp_path}/files"))
    assert_same_rows(totals_df.select("balanced"), [(False,)])


def test_export_rejects_unpublished_snapshot(refresh, tmp_path):
    missing_snapshot = SnapshotId(refresh.reference_date, "007")
    with pytest.raises(UnfinishedTableError):
        export_interchanges(
            refresh.warehouse, [missing_snapshot], str(tmp_path), CREATED_AT
        )
    assert export_interchanges(
        refresh.warehouse, [], str(tmp_path), CREATED_AT
    ).isEmpty()


def test_snapshot_documents_are_validated_against_manifest(spark, refresh, tmp_path):
    documents_df = documents.build_snapshot_documents(
        refresh.warehouse, refresh.snapshot
    )
    with pytest.raises(ControlTotalError, match="no manifest"):
        documents.read_documents(spark, str(tmp_path))
    export_dir = documents.write_documents(
        documents_df, str(tmp_path), refresh.snapshot
    )
    exported_df = documents.read_documents(spark, export_dir)
    assert (
        exported_df.orderBy(MEMBER).collect() == documents_df.orderBy(MEMBER).collect()
    )
    summary_df = documents.summarize_documents(exported_df)
    assert assert_matches_sql(
        summary_df, load_sql("feed_document_export"), refresh.extract.root
    )

    extra_document = {MEMBER: "made up for the test", "spans": []}
    Path(export_dir, "documents", "extra.json").write_text(json.dumps(extra_document))
    with pytest.raises(ControlTotalError, match="but its manifest"):
        documents.read_documents(spark, export_dir)
