"""Test that each catalog query with a SQL definition returns the same results as that SQL."""

import re

import pytest

from rosterline.catalog import discover_queries
from rosterline.sources.scratch import materialize
from rosterline.sql_definitions import load_sql
from tests import rows
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    write_extract,
    written_plans,
)

# These queries produce approximations, samples, scores or files, and are tested separately.
QUERIES_WITHOUT_SQL = {
    "approx_frequent_keys",
    "approx_members_by_plan_year",
    "approx_span_length_quantiles",
    "disenrollment_risk",
    "duplicate_record_model",
    "enrollment_interchange_export",
    "feed_audit_sample",
    "probabilistic_member_linkage",
}
QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name not in QUERIES_WITHOUT_SQL
}

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas"
)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_and_avoids_unscalable_operators(spark, small_extract, name):
    with written_plans() as plans:
        result_df = QUERIES[name](spark, small_extract)
    assert_matches_sql(result_df, load_sql(name), small_extract)
    assert not UNSCALABLE_OPERATOR_PATTERN.search(
        "".join([*plans, get_executed_plan(result_df)])
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_on_edge_cases(spark, awkward_extract, name):
    result_df = QUERIES[name](spark, awkward_extract)
    row_count = assert_matches_sql(result_df, load_sql(name), awkward_extract)
    assert row_count, "the comparison proves nothing without rows"


def test_plan_check_detects_operators_upstream_of_materialization(spark):
    with written_plans() as plans:
        materialized_df = materialize(
            spark.range(2).crossJoin(spark.range(2).toDF("other"))
        )
    assert UNSCALABLE_OPERATOR_PATTERN.search(
        plans[0]
    ) and not UNSCALABLE_OPERATOR_PATTERN.search(get_executed_plan(materialized_df))


# Reports that emit rows even when there are no corresponding source rows.
FIXED_ROW_COUNT_QUERIES = (
    "constraint_violations",
    "eligibility_rule_impact",
    "outbound_truncation_audit",
    "source_text_profile",
    "feed_settings_check",
)
PER_FEED_QUERIES = (
    "publish_active_feeds",
    "publish_languages",
    "member_eligibility",
    "feed_change_set",
)


@pytest.mark.parametrize("name", FIXED_ROW_COUNT_QUERIES)
def test_reports_return_rows_for_empty_sources(spark, tmp_path, name):
    extract_dir = write_extract(
        tmp_path, publication_feed=[rows.feed(county_filter="01")]
    )
    assert assert_matches_sql(
        QUERIES[name](spark, extract_dir), load_sql(name), extract_dir
    )


@pytest.mark.parametrize("name", PER_FEED_QUERIES)
def test_per_feed_queries_return_no_rows_without_active_feed(spark, tmp_path, name):
    extract_dir = write_extract(
        tmp_path,
        publication_feed=[rows.feed(active_flag=None)],
        member_history=[rows.member(1)],
        plan_selection=[rows.selection(1, "2026-01-01")],
    )
    assert (
        assert_matches_sql(
            QUERIES[name](spark, extract_dir), load_sql(name), extract_dir
        )
        == 0
    )
