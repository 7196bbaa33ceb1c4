"""Report tests on small inputs, with hand-computed expected results for boundary cases."""

from datetime import date
from decimal import Decimal

import pytest

from rosterline.catalog import discover_queries
from tests import rows
from tests.rows import assignment, at, member, selection
from tests.support import assert_same_rows, write_extract

QUERIES = discover_queries()


def plain(value: object) -> object:
    return str(value) if isinstance(value, date | Decimal) else value


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a query and checks its rows, with dates and decimals as strings."""

    def assert_query_result(
        name, tables, expected, where="true", columns="*", **options
    ):
        result = QUERIES[name](
            spark, write_extract(tmp_path / name, **tables), **options
        )
        actual = result.filter(where).select(*columns.split()).collect()
        assert_same_rows([map(plain, row) for row in actual], expected)

    return assert_query_result


# M1 has a 45-day gap in 2025, then two adjacent spans, the second of which overlaps a fourth span.
# M2 has a 46-day gap, dies in 2025, and is covered through 10 March 2026.
COVERAGE_TABLES = {
    "code_xwalk": [rows.county("501", "01")],
    "member_history": [
        member(1, hcp_number="501"),
        member(2, member_death_date=at("2025-12-31")),
    ],
    "plan_selection": [
        selection(1, "2025-01-01", "2025-03-01", "A"),
        selection(1, "2025-04-15", "2025-10-01", "A"),
        selection(1, "2025-10-01", "2999-01-01", "B"),
        selection(1, "2026-01-10", "2026-01-20", "A"),
        selection(1, "2024-06-01", "2024-06-01", "zero days"),
        selection(1, "1800-01-01", None, "no real start"),
        selection(2, "2025-01-01", "2025-03-01", "A"),
        selection(2, "2025-04-16", "2026-03-11", "A"),
        selection(3, "2025-01-01", None, "no such member"),
    ],
}


def test_continuous_coverage_merges_adjacent_and_nested_spans(expect):
    periods = [
        ("M1", "2025-01-01", "2025-03-01", 1, 1, None),
        ("M1", "2025-04-15", None, 3, 2, 45),
        ("M2", "2025-01-01", "2025-03-01", 1, 1, None),
        ("M2", "2025-04-16", "2026-03-11", 1, 1, 46),
    ]
    expect("continuous_coverage", COVERAGE_TABLES, periods)


def test_continuous_enrollment_allows_gap_of_at_most_45_days(expect):
    expected = [("M1", 320, 1, 45, True), ("M2", 319, 1, 46, False)]
    expect("continuous_enrollment_measure", COVERAGE_TABLES, expected)


def test_adjacent_spans_do_not_overlap(expect):
    pair = ("M1", "B", "2025-10-01", "A", "2026-01-10", "2026-01-20", 10)
    expect("overlapping_spans", COVERAGE_TABLES, [pair])


def test_plan_transitions_are_classified_as_seamless_overlap_or_gap(expect):
    transitions = [
        ("A", "A", 2, 2, 0, 0, 2, 45.5),
        ("A", "B", 1, 1, 1, 0, 0, None),
        ("B", "A", 1, 1, 0, 1, 0, None),
    ]
    expect("plan_transitions", COVERAGE_TABLES, transitions)


def test_member_month_subtotals_count_overlapping_plan_days_once(expect):
    january = [
        ("2026-01-01", "PLAN", "501", "A", 1, 10),
        ("2026-01-01", "PLAN", "501", "B", 1, 31),
        ("2026-01-01", "PLAN", None, "A", 1, 31),
        ("2026-01-01", "HCP", "501", None, 1, 31),
        ("2026-01-01", "HCP", None, None, 1, 31),
        ("2026-01-01", "TOTAL", None, None, 2, 62),
    ]
    expect(
        "member_months", COVERAGE_TABLES, january, where="month_start = '2026-01-01'"
    )


def test_churn_ignores_plan_changes_and_counts_disenrollment_on_exclusive_end_date(
    expect,
):
    daily_counts = [
        ("2025-10-01", "501", 1, 0, 0, 0),
        ("2025-10-01", None, 1, 0, 0, 0),
        ("2026-03-11", "501", 1, 0, 0, 0),
        ("2026-03-11", None, 0, 0, 0, 1),
    ]
    predicate = "calendar_date IN ('2025-10-01', '2026-03-11')"
    expect("daily_enrollment_churn", COVERAGE_TABLES, daily_counts, where=predicate)


def test_reenrolled_members_count_as_covered_but_not_continuously_covered(expect):
    retention = [
        (1, 2, 2, 2, 1.0),
        (2, 2, 0, 0, 0.0),
        (4, 2, 2, 0, 1.0),
        (20, 2, 1, 0, 0.5),
    ]
    predicate = "months_later IN (1, 2, 4, 20, 21)"
    expect(
        "cohort_retention",
        COVERAGE_TABLES,
        [("2025-01-01", *row) for row in retention],
        where=predicate,
    )


def test_pcp_panels_use_latest_active_assignment(expect):
    def make_assignment(key, start, supplier, location="L1", **columns):
        network = {"supplier_hcc_id": supplier, "supplier_network_hcc_id": "N"}
        return assignment(key, start, location, **network, **columns)

    tables = {
        "member_history": [member(key) for key in range(5)],
        "plan_selection": [selection(key, "2026-09-01") for key in range(5)],
        "member_provider": [
            make_assignment(0, "2020-01-01", "S1", auto_assigned="Y"),
            make_assignment(0, "2026-09-02", "S2"),
            make_assignment(1, "2020-01-01", "S1", None),
            make_assignment(
                1, "2021-01-01", "S2", member_provider_expiration_date=at("2026-09-01")
            ),
            make_assignment(2, "2026-09-01", "S2"),
            make_assignment(3, "2020-01-01", "S3"),
            make_assignment(4, "2020-01-01", "S3"),
            make_assignment(4, "2021-01-01", "S3", "Pseudo"),
        ],
    }
    panels = [
        ("S1", 2, 1, 1, 0.5, 1),
        ("S2", 1, 0, 1, 0.25, 2),
        ("S3", 1, 0, 1, 0.25, 2),
    ]
    expect("pcp_panel_sizes", tables, [("N", *panel) for panel in panels])


def test_pcp_gaps_are_clipped_to_lookback_year_and_coverage(expect):
    assignments = [
        assignment(1, "2025-09-11", member_provider_expiration_date=at("2026-08-30")),
        assignment(2, "2020-01-01", "Pseudo"),
    ]
    gaps = [
        ("M1", "2025-09-01", "2025-09-11", 10),
        ("M1", "2026-08-30", "2026-09-01", 2),
        ("M2", "2025-09-01", "2026-03-11", 191),
    ]
    expect("days_without_pcp", COVERAGE_TABLES | {"member_provider": assignments}, gaps)


def test_other_insurance_overlap_includes_policy_end_date_and_excludes_coverage_gaps(
    expect,
):
    policies = [
        rows.policy(1, 7, "2025-04-15", effective_date=at("2025-02-28")),
        rows.policy(1, 8, effective_date=at("2026-08-31")),
        rows.policy(2, 9, "2025-04-15", effective_date=at("2025-03-01")),
    ]
    overlaps = [(7, 2, "2025-02-28", "2025-04-15"), (8, 1, "2026-08-31", "2026-08-31")]
    columns = "cob_policy_identifier shared_days first_shared_date last_shared_date"
    tables = COVERAGE_TABLES | {"other_insurance": policies}
    expect("other_insurance_overlap", tables, overlaps, columns=columns)


def test_coverage_after_death_excludes_date_of_death(expect):
    expect(
        "coverage_after_death",
        COVERAGE_TABLES,
        [("M2", "2025-12-31", 69, "2026-01-01", "2026-03-10")],
    )


def test_duplicate_coverage_counts_overlapping_days_for_same_client_number(expect):
    tables = COVERAGE_TABLES | {
        "member_other_id": [rows.identifier(key, "C1") for key in (1, 2)]
    }
    expect("duplicate_coverage_days", tables, [("M1", 2, 563 + 388, 563, 388)])


def test_midnight_cutoff_is_inclusive_and_closed_restatement_removes_days(expect):
    statements = [
        (selection(1, "2026-06-10"), "2026-07-01 00:00"),
        (selection(1, "2026-06-10", "2026-08-21"), "2026-09-01 00:01"),
        (selection(1, "2026-08-26", "2026-09-01"), None),
    ]
    key = "member_plan_sel_hist_fact_key"
    receipts = [
        {key: row[key], "stated_at": time and at(time)} for row, time in statements
    ]
    tables = {
        "member_history": [member(1)],
        "plan_selection": [row for row, _ in statements],
        "plan_selection_receipt": [
            *receipts,
            receipts[0] | {"stated_at": at("2026-10-02")},
        ],
    }
    months = [
        ("2026-06-01", "ADDED", 0, 21, 21, 0),
        ("2026-08-01", "ADJUSTED", 31, 26, 0, 5),
        ("2026-09-01", "REMOVED", 30, 0, 0, 30),
    ]
    expect(
        "retroactive_coverage_changes",
        tables,
        [("M1", "MCAL001", *row) for row in months],
    )


def make_member_version(key, start, end=None, **columns):
    validity = {"version_eff_date": at(start), "version_exp_date": end and at(end)}
    return member(key, "M1", **validity, **columns)


HISTORY_TABLES = {
    "code_xwalk": [rows.county("501", "01")],
    "member_history": [
        make_member_version(1, "2016-10-01 00:00:01", "2022-01-01", hcp_number="501"),
        make_member_version(
            2, "2021-12-01", member_status="Pending", hcp_number="unknown"
        ),
    ],
    "plan_selection": [
        selection(1, day) for day in ("2016-10-01", "2016-10-02", "2021-12-01")
    ],
}


def test_ten_year_census_uses_one_member_version_per_month(expect):
    months = [
        f"{year}-{month:02}-01" for year in range(2016, 2027) for month in range(1, 13)
    ]
    v1_rows = [
        (day, "501", "A", 1, 0) for day in months if "2016-11-01" <= day < "2021-12-01"
    ]
    v2_rows = [
        (day, None, "P", 1, 0) for day in months if "2021-12-01" <= day <= "2026-09-01"
    ]
    expect("member_census_by_month", HISTORY_TABLES, v1_rows + v2_rows, months=120)


def test_span_joins_member_version_as_of_midnight_on_start_date(expect):
    spans = [
        ("2016-10-01", None, None, None, None),
        ("2016-10-02", 1, "A", "501", True),
        ("2021-12-01", 2, "P", None, False),
    ]
    expect(
        "member_at_span_start",
        HISTORY_TABLES,
        [("M1", "MCAL001", *span) for span in spans],
    )


def test_change_set_lists_spans_added_dropped_or_changed_next_month(expect):
    versions = [
        make_member_version(8, "2020-01-01", "2026-10-01"),
        make_member_version(9, "2026-10-01"),
    ]
    tables = {
        "publication_feed": [rows.feed()],
        "member_history": versions,
        "member_provider": [assignment(9, "2026-10-01", member_hcc_id="M1")],
        "plan_selection": [
            selection(1, "2020-01-01", "2025-09-30", "A"),
            selection(1, "2026-01-01", None, "B"),
            selection(1, "2026-10-01", "2027-01-01", "C"),
        ],
    }
    changes = [
        ("A", "2020-01-01", "DROP", "2025-09-30", None, None),
        ("B", "2026-01-01", "CHANGE", None, None, "direct_member_flag"),
        ("C", "2026-10-01", "ADD", None, "2027-01-01", None),
    ]
    expect("feed_change_set", tables, [("MAIN_M", "M1", *change) for change in changes])


# The feed includes M1 with two spans, two ethnicities and three providers, and M2 with one span.
PUBLICATION_TABLES = {
    "publication_feed": [rows.feed(member_status_filter="A")],
    "member_history": [
        member(1, member_gender_code="F"),
        member(2, member_gender_code="X"),
        member(3, member_status="Pending"),
    ],
    "plan_selection": [
        selection(1, "2026-01-01", "2026-03-01"),
        selection(1, "2026-03-01", "2999-01-01"),
        selection(2, "2026-01-01"),
        selection(3, "2026-01-01"),
    ],
    "member_detail": [
        rows.detail(1, "ETHNICITY", ethnicity_code=code) for code in "AB"
    ],
    "member_provider": [assignment(1, f"202{year}-01-01") for year in range(3)],
}


def test_record_bridge_reconciles_member_count_to_record_count(expect):
    expect("feed_record_bridge", PUBLICATION_TABLES, [("MAIN_M", 2, 1, 2, 8, 13)])
    expect("spans_per_member", PUBLICATION_TABLES, [(1, 1), (12, 1)])


def test_covered_member_in_no_feed_is_reported_as_unpublished(expect):
    expect(
        "unpublished_members",
        PUBLICATION_TABLES,
        [("M3", "P", None, None, False, False, False)],
    )


def test_placeholders_and_unknown_codes_count_as_incomplete(expect):
    gaps = [("gender", 1), ("coverage_dates", 1), ("any", 2)]
    predicate = "field IN ('gender', 'coverage_dates', 'any')"
    expect(
        "outbound_completeness",
        PUBLICATION_TABLES,
        [("MAIN_M", *gap, 2) for gap in gaps],
        where=predicate,
    )


def test_roster_reconciliation_compares_distinct_spans_with_inclusive_end_dates(expect):
    recipient_spans = [
        (" M1", date(2026, 1, 1), date(2026, 3, 1)),
        ("M1", date(2026, 3, 1), date(9999, 12, 31)),
        ("M1", date(2026, 3, 1), None),
        ("M1", None, None),
        (None, date(2026, 1, 1), None),
    ]
    snapshot = {
        "feed_code": "MAIN_M",
        "reference_date": date(2026, 9, 1),
        "plan_id": "MCAL001 ",
    }
    roster = [
        snapshot | dict(zip(("member_id", "start_date", "end_date"), row))
        for row in recipient_spans
    ]
    expected = [
        ("MAIN_M", "M1", "DIFFERENT", 2, 3, 1, 1, 0, 1),
        ("MAIN_M", "M2", "NOT_ON_ROSTER", 1, 0, 0, 0, 1, 0),
        ("MAIN_M", None, "NOT_PUBLISHED", 0, 1, 0, 0, 0, 1),
    ]
    expect(
        "recipient_roster_reconcile",
        PUBLICATION_TABLES | {"recipient_roster": roster},
        expected,
    )


def test_duplicate_records_and_leaked_sentinel_end_dates_are_violations(expect):
    expected = [("span", 4, 0, 0, 0, 1), ("published_span", 13, 2, 0, 0, 6)]
    expect(
        "constraint_violations",
        PUBLICATION_TABLES,
        expected,
        where="entity_name LIKE '%span'",
    )


END_DATES = [
    None,
    "1899-12-31 23:59",
    "1900-01-01",
    "2100-01-01 08:00",
    "2999-01-01",
    "3000-01-01",
]
SENTINEL_DATE_TABLES = {
    "member_history": [
        make_member_version(
            1, "2020-01-01", "2026-10-15", member_termination_date=at("3000-01-01")
        ),
        make_member_version(2, "2026-10-15", member_termination_date=at("9999-12-31")),
    ],
    "plan_selection": [
        *[
            selection(1, "2026-01-01", end, str(end))
            for end in [*END_DATES, END_DATES[-1]]
        ],
        selection(1, "2026-01-01", "1753-01-01", deleted_flag="Y"),
        selection(2, "2026-01-01", "1753-01-01"),
    ],
}
PLAN_END_COLUMN = ("plan_selection", "member_plan_end_date")
TERMINATION_COLUMN = ("member_history", "member_termination_date")


def test_date_probes_ignore_time_of_day_and_count_only_rows_in_load_scope(expect):
    date_counts = [("1899-12-31", 1), ("2999-01-01", 1), ("3000-01-01", 2)]
    sentinels = [
        (*TERMINATION_COLUMN, "3000-01-01", 1),
        *[(*PLAN_END_COLUMN, *row) for row in date_counts],
    ]
    expect("probe_date_sentinels", SENTINEL_DATE_TABLES, sentinels)
    profile = [
        (*PLAN_END_COLUMN, 7, 1, 2, 4, "1900-01-01", "2100-01-01"),
        (*TERMINATION_COLUMN, 1, 0, 0, 1, None, None),
    ]
    expect("probe_date_profile", SENTINEL_DATE_TABLES, profile)


def test_date_drift_tracks_versions_and_treats_boundary_dates_as_sentinels(expect):
    drift = [
        (*TERMINATION_COLUMN, "3000-01-01", 1, 0, "GONE"),
        (*TERMINATION_COLUMN, "9999-12-31", 0, 1, "NEW"),
        (*PLAN_END_COLUMN, "2100-01-01", 1, 1, "SAME"),
    ]
    predicate = "drift <> 'SAME' OR sentinel_value = '2100-01-01'"
    expect("probe_date_drift", SENTINEL_DATE_TABLES, drift, where=predicate)


def test_only_unlisted_sentinel_leaks_into_spans(expect):
    leak = ("span", "member_benefit_plan_end_date", "2999-01-01", 1, 1)
    expect("sentinel_leaks", SENTINEL_DATE_TABLES, [leak])


def test_text_profile_treats_only_spaces_as_blank_or_padding(expect):
    names = [None, "", "  ", " Ann", "Ann", "ann", "\tAnn", "𝔘𝔘𝔘"]
    tables = {
        "member_history": [
            member(n, member_last_name=name) for n, name in enumerate(names)
        ]
    }
    profile = ("member_history", "member_last_name", 8, 1, 2, 1, 4, 4)
    expect(
        "source_text_profile",
        tables,
        [profile],
        where="column_name = 'member_last_name'",
    )


def test_truncation_audit_counts_values_that_collide_after_truncation(expect):
    prefixes = ["0123456789", "0123456789a", "0123456789bc", None]
    tables = {
        "member_history": [
            member(n, member_name_prefix=p) for n, p in enumerate(prefixes)
        ]
    }
    audit = ("member", "name_prefix", 10, 3, 2, 12, 2)
    expect("outbound_truncation_audit", tables, [audit], where="filled_rows > 0")


# M1 has two active versions, one of them duplicated, and three source rows for the same span.
RESTATEMENT_TABLES = {
    "member_history": [
        *[member(1, member_effective_date=at("2026-01-01"), hcp_number="9")] * 2,
        member(2, "M1", member_status="Absent", hcp_number=" "),
        member(3, "M1", version_exp_date=at("2026-09-01"), member_status=None),
        member(4, member_status=None),
        member(5, member_status=None, deleted_flag="Y"),
    ],
    "plan_selection": [
        *[
            selection(1, "2026-01-01", end)
            for end in ("2026-06-01", "2026-03-01", "3000-01-01")
        ],
        selection(1, "2026-02-01", "2026-01-31"),
        selection(4, "2026-02-01", "2026-01-31"),
        selection(4, "2026-02-01", plan=None),
    ],
}


def test_reject_ledger_assigns_first_matching_reason(expect):
    members = {
        "LOADED": 1,
        "SUPERSEDED": 2,
        "NOT_IN_FORCE": 1,
        "MISSING_VALUE": 1,
        "DELETED": 1,
    }
    spans = {
        "LOADED": 1,
        "COLLAPSED": 2,
        "REVERSED": 1,
        "UNKNOWN_MEMBER": 1,
        "MISSING_VALUE": 1,
    }
    ledger = [("member_history", *entry) for entry in members.items()]
    ledger += [("plan_selection", *entry) for entry in spans.items()]
    expect("load_reject_ledger", RESTATEMENT_TABLES, ledger)


def test_latest_enrollment_takes_precedence_over_newest_version(expect):
    expect(
        "competing_member_versions",
        RESTATEMENT_TABLES,
        [("M1", 2, 1, 2, False, True, False)],
    )


def test_closed_span_takes_precedence_over_newer_open_ended_span(expect):
    conflict = ("M1", "MCAL001", "2026-01-01", 3, 3, "2026-06-01", None, True, True)
    expect("span_collapse_conflicts", RESTATEMENT_TABLES, [conflict])


def test_child_link_audit_assigns_first_matching_state(expect):
    links = [
        (None, "M1"),
        (99, "M1"),
        (1, None),
        (1, "m1"),
        (1, " M1"),
        (1, "M1"),
        (2, "M1"),
    ]
    children = [
        assignment(key, "2026-01-01", member_hcc_id=member_id)
        for key, member_id in links
    ]
    states = [
        ("NO_VERSION", 1, 1),
        ("UNKNOWN_VERSION", 1, 1),
        ("NO_MEMBER_ID", 1, 0),
        ("OTHER_MEMBER", 1, 1),
        ("CURRENT", 2, 1),
        ("HISTORICAL", 1, 1),
    ]
    tables = RESTATEMENT_TABLES | {"member_provider": children}
    expect(
        "child_link_audit", tables, [("member_provider", *state) for state in states]
    )


def test_crosswalk_entry_is_expired_when_end_date_is_null_or_report_date(expect):
    ends = {"open": None, "today": "2026-09-01", "later": "2026-09-01 00:00:01"}
    language = {"kind": "LANGUAGE", "spoken_lang": "Alphan"}
    tables = RESTATEMENT_TABLES | {
        "code_xwalk": [
            rows.language_entry(c, "Alphan", "AA", end) for c, end in ends.items()
        ],
        "member_detail": [
            rows.detail(1, language_domain_code=c, **language) for c in [*ends, "new"]
        ],
    }
    causes = {"open": "EXPIRED", "today": "EXPIRED", "new": "UNKNOWN"}
    misses = [("LANGUAGE", *miss, 1) for miss in causes.items()]
    expect("crosswalk_misses", tables, [("COUNTY", "9", "UNKNOWN", 1), *misses])


def test_feed_filter_items_count_members_by_exact_match(expect):
    tables = PUBLICATION_TABLES | {
        "publication_feed": [rows.feed(benefit_plan_filter="MCAL 001,MCAL%,,")]
    }
    items = [("MCAL001", 3), ("MCAL%", 0), ("", 0)]
    expect(
        "feed_settings_check",
        tables,
        [("MAIN_M", "benefit_plan_filter", *i) for i in items],
    )


def test_directory_misses_include_supplier_expiring_today_but_not_placeholder_location(
    expect,
):
    expired = {"supplier_hcc_id": "S1", "version_exp_date": at("2026-09-01")}
    tables = {
        "member_history": [member(1), member(2)],
        "supplier_history": [{"hist_fact_key": 1, "record_kind": "SUPPLIER"} | expired],
        "member_provider": [
            assignment(1, "2026-01-01", "L1", supplier_hcc_id="S1"),
            assignment(2, "2026-01-01", "Pseudo", supplier_hcc_id="S1"),
        ],
    }
    misses = [("SUPPLIER", "S1", "EXPIRED", 2), ("LOCATION", "L1", "UNKNOWN", 1)]
    expect("provider_directory_misses", tables, misses)


def run(
    run_id, entity, status="SUCCEEDED", count=None, started="2026-08-01", finished=None
):
    timestamps = {"started_at": at(started), "finished_at": finished and at(finished)}
    row = {"run_identifier": run_id, "entity_name": entity, "status_code": status}
    return row | timestamps | {"rows_loaded_count": count}


LOAD_RUN_TABLES = {
    "load_run": [
        run(1, "span", count=0),
        run(
            2,
            "hcp",
            count=3,
            started="2026-08-01 00:00:10.9",
            finished="2026-08-01 00:00:11.1",
        ),
        run(3, "span", count=2_000_000),
        run(4, "span", "RUNNING", 7),
        run(5, "hcp", count=2, started="2026-09-01"),
        run(6, "span", count=1_999_999),
        run(8, "member", "RUNNING", started="2026-10-15 02:00"),
        run(9, "hcp", "RUNNING", started="2026-10-15 02:00:01"),
    ]
}


def test_row_count_change_uses_previous_successful_run_and_rounds_half_away_from_zero(
    expect,
):
    changes = [
        (1, "span", 0, None, None),
        (2, "hcp", 3, None, None),
        (3, "span", 2_000_000, 0, None),
        (5, "hcp", 2, 3, "-33.3333"),
        (6, "span", 1_999_999, 2_000_000, "-0.0001"),
    ]
    expect("run_row_count_change", LOAD_RUN_TABLES, changes)


def test_run_report_counts_second_boundaries_and_ranks_recency_by_run_id(expect):
    expected = [(2, 1, False), (5, None, False), (6, None, True)]
    predicate = "run_identifier IN (2, 5, 6)"
    expect(
        "run_report",
        LOAD_RUN_TABLES,
        expected,
        where=predicate,
        columns="run_identifier seconds is_recent",
    )


def test_error_marks_open_runs_failed_from_batch_start_onward(expect):
    expected = [(4, "RUNNING"), (8, "FAILED"), (9, "FAILED")]
    predicate = "status_code <> 'SUCCEEDED'"
    expect(
        "fail_open_runs",
        LOAD_RUN_TABLES,
        expected,
        where=predicate,
        columns="run_identifier status_code",
    )


def test_run_is_stale_after_exactly_four_hours(expect):
    expected = [(4, "ABANDONED", False), (8, "ABANDONED", False), (9, "RUNNING", True)]
    columns = "run_identifier status_code blocks_new_load"
    expect(
        "abandon_stale_runs",
        LOAD_RUN_TABLES,
        expected,
        where="status_code <> 'SUCCEEDED'",
        columns=columns,
    )


def test_refresh_cycle_starts_at_each_run_of_first_entity(expect):
    cycles = [
        (0, 1, "PARTIAL", None),
        (1, 3, "RUNNING", "span"),
        (2, 3, "RUNNING", "member"),
        (3, 1, "RUNNING", "hcp"),
    ]
    expect(
        "refresh_cycle_history",
        LOAD_RUN_TABLES,
        cycles,
        columns="cycle_number runs outcome stopped_at",
    )


def test_volume_anomaly_requires_over_20_percent_deviation_from_five_run_median(expect):
    counts = [100, 100, 900, 100, 100, 120, 80, 121, 79]
    tables = {
        "load_run": [run(run_id, "span", count=n) for run_id, n in enumerate(counts)]
    }
    anomalies = [
        (7, "span", None, 121, 100, "SPIKE"),
        (8, "span", None, 79, 100, "DROP"),
    ]
    expect("load_volume_anomalies", tables, anomalies)
