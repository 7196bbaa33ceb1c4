"""Tests for the conformed tables, mostly edge cases with hand-computed expected results."""

from datetime import date

from rosterline.codes import MEMBER, SPAN_END, SPAN_START, VERSION_KEY
from rosterline.conform import core
from rosterline.defaults import REPORT_DAY
from rosterline.sources.tables import CONFORMED_TABLES
from tests import rows
from tests.rows import at, member
from tests.support import assert_same_rows


def test_conformed_tables_match_declared_schemas(model_of):
    model = model_of()
    for entity, table in CONFORMED_TABLES.items():
        assert dict(model.table(entity).dtypes) == table.types, entity


def test_version_validity_includes_start_and_excludes_expiry(model_of):
    history = [
        member(1, version_eff_date=at("2026-09-01")),
        member(2, version_exp_date=at("2026-09-01")),
        member(3, version_eff_date=at("2026-09-01 00:01")),
        member(4, version_exp_date=at("2026-09-01 00:01"), deleted_flag="y"),
        member(5, deleted_flag="Y"),
        member(6, member_status=None),
    ]
    assert_same_rows(
        model_of(member_history=history).member.select(MEMBER), [("M1",), ("M4",)]
    )


def test_deduplicates_members_by_latest_enrollment_date_then_version(model_of):
    history = [
        member(11, "M1", member_effective_date=at("2024-01-01 09:00")),
        member(12, " M1 ", member_effective_date=at("2024-01-01"), hcp_number="999"),
        member(13, "M1"),
    ]
    members_df = model_of(
        member_history=history, code_xwalk=[rows.county("501", "01")]
    ).member
    assert_same_rows(
        members_df.select(MEMBER, VERSION_KEY, "hcp_number"), [("M1", 12, None)]
    )


def test_row_limit_applies_before_version_selection(model_of):
    history = [member(1), member(1), member(2, "M2"), member(3, "M2"), member(4)]
    source_df = model_of(member_history=history).extract.table("member_history")
    selected_df = core.choose_versions(
        core.stage_members(source_df, REPORT_DAY, row_limit=3)
    )
    assert_same_rows(selected_df.select(MEMBER, VERSION_KEY), [("M1", 1), ("M2", 2)])


def test_restated_spans_are_aggregated_per_column(model_of):
    selections = [
        rows.selection(1, "2026-01-01", "2026-06-01", is_soc="No"),
        rows.selection(1, "2026-01-01 08:00", "3000-01-01", is_soc="Yes"),
        rows.selection(1, "2026-02-01", "2026-02-01"),
        rows.selection(1, "2026-03-01", "2026-02-28"),
        rows.selection(1, "2026-04-01", "1800-01-01"),
        rows.selection(2, "2026-01-01"),
    ]
    spans_df = model_of(member_history=[member(1)], plan_selection=selections).span
    assert_same_rows(
        spans_df.select(SPAN_START, SPAN_END, "share_of_cost_flag"),
        [
            (date(2026, 1, 1), date(2026, 6, 1), "Y"),
            (date(2026, 2, 1), date(2026, 2, 1), None),
            (date(2026, 4, 1), None, None),
        ],
    )


def test_addresses_rank_null_priority_first_and_use_plan_code_county(model_of):
    addresses_df = model_of(
        member_history=[member(1, hcp_number="501")],
        code_xwalk=[rows.county("501", "01N")],
        postal_address=[
            rows.address(1, "Unranked", county_code="929"),
            rows.address(1, "First", " Residential", priority=1),
            rows.address(1, "Box", "", address_type=" PO Box Address"),
        ],
    ).address
    assert_same_rows(
        addresses_df.select(
            "address_line_1_text", "address_type_name", "county_2char_code"
        ),
        [("Unranked", "Residential", "01"), ("Box", "UNKNOWN", "01")],
    )


def test_child_rows_join_on_selected_version_and_keep_own_member_id(model_of):
    details = [
        rows.attribute(1, "Note", "old version"),
        rows.attribute(2, "Note", "corrected"),
        rows.attribute(2, " Note ", " "),
        rows.attribute(2, "Note", "misfiled", member_hcc_id=None),
    ]
    model = model_of(member_history=[member(1, "M2"), member(2)], member_detail=details)
    assert_same_rows(
        model.attribute.select(MEMBER, "attribute_value"),
        [("M2", None), (None, "misfiled")],
    )


def test_language_mapping_uses_only_current_crosswalk_rows(model_of):
    crosswalk = [
        rows.language_entry("L1", "Alphan", "AA"),
        rows.language_entry("L2", "Betic", "BB", end="2026-09-01"),
        rows.language_entry("L3", "Gammish", "CC", end=None),
    ]
    details = [
        rows.detail(
            1,
            "LANGUAGE",
            language_domain_code=code,
            spoken_lang=code,
            written_lang="any",
        )
        for code in ("L1", "L2", "L3")
    ]
    model = model_of(
        member_history=[member(1)], member_detail=details, code_xwalk=crosswalk
    )
    assert_same_rows(
        model.language.select("language_use", "language_code"),
        [("SPOKEN", "Alphan"), ("SPOKEN", "L2"), ("SPOKEN", "L3")],
    )


def test_multiple_unexpired_supplier_versions_do_not_duplicate_assignments(model_of):
    suppliers = [
        {
            "hist_fact_key": key,
            "record_kind": "SUPPLIER",
            "supplier_hcc_id": "S1",
            "supplier_name": name,
            "version_exp_date": expiry,
        }
        for key, (name, expiry) in enumerate(
            [
                ("Expired", at("2026-09-01")),
                ("Next to expire", at("2027-01-01")),
                ("Open", None),
            ]
        )
    ]
    model = model_of(
        member_history=[member(1)],
        member_provider=[rows.assignment(1, "2026-01-01", supplier_hcc_id="S1 ")],
        supplier_history=suppliers,
    )
    assert_same_rows(
        model.provider.select("provider_organisation_name"), [("Next to expire",)]
    )


def test_policies_are_ranked_by_raw_effective_timestamp(model_of):
    policies = [
        rows.policy(1, 7, effective_date=at("2999-01-01"), plan_name="Placeholder"),
        rows.policy(1, 7, effective_date=at("2026-01-01"), plan_name="Real"),
    ]
    result_df = model_of(
        member_history=[member(1)], other_insurance=policies
    ).other_insurance
    assert_same_rows(
        result_df.select("plan_name", "effective_date"), [("Placeholder", None)]
    )
