"""Tests for the eligibility rules, using members that each fail a different rule."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from rosterline.catalog import discover_queries
from rosterline.codes import MEMBER, PLAN, SPAN_START
from rosterline.conform.model import build_source_model
from rosterline.defaults import REPORT_DAY
from rosterline.eligibility import explain, feeds
from rosterline.eligibility.feeds import FeedEdition, Feed
from rosterline.eligibility.impact import rule_impact
from rosterline.eligibility.population import (
    select_active_population,
    select_population,
)
from rosterline.operators import passes
from rosterline.sql_definitions import load_sql
from tests import rows
from tests.awkward import generate_edge_case_tables
from tests.rows import at, member
from tests.support import assert_matches_sql, assert_same_rows, write_extract

BASE = Feed(
    "BASE", eligibility_timeframe_count=12, eligibility_timeframe_qualifier="MONTH"
)

MEMBER_SCENARIOS = """usual pending homeless other_county dead newborn duplicate no_extended_id wellness
    kids share_of_cost other_network other_supplier no_pcp pseudo_pcp unlocated_pcp ended
    ended_long_ago future zero_day""".split()
KEY_BY_SCENARIO = {name: key for key, name in enumerate(MEMBER_SCENARIOS)}
SPAN_DATES = {
    "usual": ("2026-09-01", None),
    "ended": ("2020-01-01", "2025-09-01"),
    "ended_long_ago": ("2020-01-01", "2025-08-31"),
    "future": ("2026-09-02", None),
    "zero_day": ("2026-08-01", "2026-08-01"),
}
NEVER_ELIGIBLE = {"ended_long_ago", "future", "zero_day"}

# Case name -> (feed setting overrides, scenarios excluded in addition to NEVER_ELIGIBLE).
CASES = {
    "base": ({}, set()),
    "no lookback": ({"eligibility_timeframe_count": None}, {"ended"}),
    "status": ({"member_status_filter": ("A", "T")}, {"pending"}),
    "empty list": ({"member_status_filter": ("",)}, set(MEMBER_SCENARIOS)),
    "county": ({"county_filter": ("01", "05")}, {"homeless", "other_county"}),
    "hcp": ({"exclude_hcp_list": ("502",)}, {"other_county"}),
    "deceased": ({"exclude_deceased": True}, {"dead"}),
    "newborn": ({"exclude_newborn": True}, {"newborn"}),
    "duplicate": ({"exclude_duplicate": True}, {"duplicate"}),
    "extended id": ({"require_cin_extended": True}, {"no_extended_id"}),
    "wellness": ({"exclude_wellrec_only": True}, {"wellness"}),
    "excepted": (
        {"exclude_wellrec_only": True, "wellrec_county_exception": ("05",)},
        set(),
    ),
    "plan": ({"benefit_plan_filter": ("MCAL001", "WR002")}, {"kids"}),
    "plan exclusion": ({"exclude_benefit_plan_list": ("KID004",)}, {"kids"}),
    "full scope": ({"exclude_non_full_scope": True}, {"kids", "share_of_cost"}),
    "share of cost": ({"exclude_unmet_soc": True}, {"share_of_cost"}),
    "network": (
        {"eligibility_date_source": "PCP", "capitation_network_scope": ("N1",)},
        {"other_network", "no_pcp"},
    ),
    "supplier": (
        {"eligibility_date_source": "PCP", "capitation_supplier_scope": ("S1",)},
        {"other_supplier", "no_pcp"},
    ),
    "network without a source": (
        {"capitation_network_scope": ("N1",)},
        set(MEMBER_SCENARIOS),
    ),
    "not direct": (
        {"include_direct_members_flag": "N"},
        {"no_pcp", "pseudo_pcp", "unlocated_pcp"},
    ),
    "only direct": (
        {"include_direct_members_flag": "O"},
        set(MEMBER_SCENARIOS) - {"no_pcp", "pseudo_pcp"},
    ),
    "direct unset": ({"include_direct_members_flag": None}, set(MEMBER_SCENARIOS)),
}


def build_scenario_tables():
    def get_value(scenario, default, **overrides):
        return overrides.get(scenario, default)

    tables = {
        "code_xwalk": [
            rows.county("501", "01"),
            rows.county("502", "02"),
            rows.county("605", "05", "Wellness and Recovery"),
        ],
        "member_detail": [
            rows.attribute(KEY_BY_SCENARIO["newborn"], "Newborn", "true"),
            rows.attribute(KEY_BY_SCENARIO["usual"], "Newborn", "FALSE"),
            rows.attribute(
                KEY_BY_SCENARIO["duplicate"], "Duplicate Invalid Record", "TRUE"
            ),
        ],
    }
    for scenario, key in KEY_BY_SCENARIO.items():
        row_by_table = {
            "member_history": member(
                key,
                member_status=get_value(scenario, "Active", pending="Pending"),
                hcp_number=get_value(
                    scenario, "501", other_county="502", wellness="605"
                ),
                member_death_date=get_value(scenario, None, dead=at("3000-01-01")),
            ),
            "plan_selection": rows.selection(
                key,
                *SPAN_DATES.get(scenario, ("2020-01-01", None)),
                get_value(scenario, "MCAL001", kids="KID004", share_of_cost="WR002"),
            ),
            "postal_address": rows.address(
                key, address_type=get_value(scenario, None, homeless="PO Box Address")
            ),
            "member_other_id": rows.identifier(
                key, "C1", kind=get_value(scenario, "IT011", no_extended_id="IT002")
            ),
            "member_provider": rows.assignment(
                key,
                "2020-01-01",
                get_value(scenario, "L1", pseudo_pcp="Pseudo1", unlocated_pcp=None),
                get_value(scenario, "PCP", no_pcp="DENTAL"),
                supplier_network_hcc_id=get_value(scenario, "N1", other_network="N2"),
                supplier_hcc_id=get_value(scenario, "S1", other_supplier="S2"),
            ),
        }
        for table_name, row in row_by_table.items():
            tables.setdefault(table_name, []).append(row)
    return tables


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    model = build_source_model(
        spark, write_extract(tmp_path_factory.mktemp("cast"), **build_scenario_tables())
    )
    editions = [
        FeedEdition(replace(BASE, feed_code=case, **overrides), REPORT_DAY)
        for case, (overrides, _) in CASES.items()
    ]
    return select_population(model, editions).collect()


@pytest.mark.parametrize("case", CASES)
def test_rule_excludes_only_expected_members(published, case):
    included = {
        MEMBER_SCENARIOS[int(row[MEMBER][1:])]
        for row in published
        if row.feed_code == case
    }
    assert included == set(MEMBER_SCENARIOS) - NEVER_ELIGIBLE - CASES[case][1]


def test_provider_dates_and_span_policies(model_of):
    model = model_of(
        member_history=[member(1), member(2)],
        plan_selection=[
            rows.selection(1, "2025-01-01", plan="B"),
            rows.selection(1, "2026-01-01", plan="B"),
            rows.selection(1, "2026-01-01", plan="A"),
            rows.selection(2, "2024-01-01", plan="A"),
        ],
        member_provider=[
            rows.assignment(1, "2021-01-01"),
            rows.assignment(1, "2022-01-01", "Pseudo"),
        ],
    )
    all_spans_feed = replace(BASE, feed_code="every", eligibility_date_source="PCP")
    latest_span_feed = replace(
        all_spans_feed, feed_code="latest", span_policy="MOST_RECENT_SPAN"
    )
    population_df = select_population(
        model,
        [
            FeedEdition(all_spans_feed, REPORT_DAY),
            FeedEdition(latest_span_feed, REPORT_DAY),
        ],
    )
    year_cols = map(F.year, (SPAN_START, "pub_start_date"))
    assert_same_rows(
        population_df.select(
            "feed_code", MEMBER, PLAN, *year_cols, "direct_member_flag"
        ),
        [
            *[
                ("every", "M1", plan, 2026, year, "Y")
                for plan in "AB"
                for year in (2021, 2022)
            ],
            ("every", "M2", "A", 2024, None, "Y"),
            ("latest", "M1", "A", 2026, 2022, "Y"),
            ("latest", "M2", "A", 2024, None, "Y"),
        ],
    )


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_population_matches_sql_with_random_settings(spark, tmp_path, seed):
    extract_dir = write_extract(tmp_path, **generate_edge_case_tables(seed))
    population_df = select_active_population(
        build_source_model(spark, extract_dir), REPORT_DAY
    )
    assert assert_matches_sql(population_df, load_sql("feed_population"), extract_dir)


def test_null_flag_is_enabled_and_null_list_filter_is_disabled(model_of):
    row = rows.feed(
        exclude_newborn_flag=None, exclude_deceased_flag="y", county_filter=" 0 1,,02"
    )
    [feed] = feeds.active_feeds(model_of(publication_feed=[row]).extract)
    assert (feed.exclude_newborn, feed.exclude_deceased) == (True, False)
    assert (feed.county_filter, feed.member_status_filter) == (("01", "", "02"), None)


def test_large_feed_list_is_processed_in_bounded_batches(spark, model_of):
    codes = [f"F{i:04}" for i in range(1008)]
    active_feeds = feeds.active_feeds(
        model_of(publication_feed=list(map(rows.feed, codes))).extract
    )
    batch_sizes = []

    def build_feed_rows(batch, df):
        batch_sizes.append(len(batch))
        return df.select(explode(lit([feed.feed_code for feed in batch])))

    assert_same_rows(
        passes.build_in_passes(build_feed_rows, active_feeds, spark.range(0, 1, 1, 1)),
        zip(codes),
    )
    assert max(batch_sizes) == passes.SETTINGS_PER_PASS


@pytest.mark.parametrize(
    "name", ["feed_population", "provider_eligibility", "eligibility_rule_impact"]
)
def test_batching_feeds_does_not_change_results(
    spark, awkward_extract, monkeypatch, name
):
    monkeypatch.setattr(passes, "SETTINGS_PER_PASS", 4)
    result_df = discover_queries()[name](spark, awkward_extract)
    assert assert_matches_sql(result_df, load_sql(name), awkward_extract)


def test_empty_feed_list_returns_no_rows(model_of):
    model = model_of(**build_scenario_tables())
    as_of_date = date(2026, 9, 1)
    assert select_population(model, []).isEmpty()
    assert explain.explain_spans(model.span, [], as_of_date).isEmpty()
    assert explain.explain_providers(model.roster, model.assignment, []).isEmpty()
    assert rule_impact(model, [], as_of_date).isEmpty()
