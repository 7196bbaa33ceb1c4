"""Test outbound records against hand-computed results, and check audit sample properties."""

from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date

from pyspark.sql.functions import col, explode, lit, month, sequence, year

from rosterline.codes import MEMBER, SPAN_END, SPAN_START
from rosterline.defaults import REPORT_DAY
from rosterline.eligibility.feeds import FeedEdition, Feed
from rosterline.eligibility.population import select_population
from rosterline.publish.members import outbound_languages, outbound_profiles
from rosterline.publish.queries import feed_audit_sample
from rosterline.publish.records import MemberDimensions, OutboundTables
from rosterline.publish.sampling import draw_audit_sample
from rosterline.sql_definitions import prepend_dependencies
from tests import rows
from tests.rows import member
from tests.support import assert_same_rows, run_sql

STRATA_SQL = """-- uses: feed_population, load_member
SELECT feed_code, hcp_number, list(DISTINCT member_identifier)
FROM feed_population JOIN load_member USING (member_identifier)
GROUP BY ALL
"""


def build_outbound_tables(model, editions=(FeedEdition(Feed("F"), REPORT_DAY),)):
    return OutboundTables(
        MemberDimensions(model), select_population(model, editions), editions
    )


def test_editions_with_same_feed_code_keep_separate_settings(model_of):
    model = model_of(
        member_history=[member(1)],
        plan_selection=[rows.selection(1, "2026-01-01")],
        member_provider=[
            rows.assignment(1, f"{y}-01-01", "L1", "DENTAL") for y in (2024, 2025)
        ],
    )
    full_feed = Feed("F", eligibility_date_source="DENTAL")
    latest_span_feed = replace(
        full_feed, span_policy="MOST_RECENT_SPAN", file_type="CHANGE"
    )
    spans_df = build_outbound_tables(
        model,
        [
            FeedEdition(full_feed, date(2026, 8, 1)),
            FeedEdition(latest_span_feed, REPORT_DAY),
        ],
    ).spans()
    assert_same_rows(
        spans_df.select(
            month("reference_date"), year(SPAN_START), "maintenance_type_code"
        ),
        [(8, 2024, "030"), (8, 2025, "030"), (9, 2025, None)],
    )


def test_end_dates_are_inclusive_and_2999_sentinel_is_not_nulled(model_of):
    end_dates = ["2026-10-01", "3000-01-01", "2999-01-01"]
    selections = [rows.selection(1, "2026-01-01", end, plan=end) for end in end_dates]
    model = model_of(member_history=[member(1)], plan_selection=selections)
    assert_same_rows(
        build_outbound_tables(model).spans().select(SPAN_END),
        [(date(2026, 9, 30),), (None,), (date(2998, 12, 31),)],
    )


def test_records_and_carrier_counts_fan_out_by_ethnicity_and_pcp(model_of):
    expired_policies = [rows.policy(1, i, f"202{i}-01-01") for i in range(5)]
    model = model_of(
        member_history=[member(1), member(2)],
        plan_selection=[
            rows.selection(1, "2026-01-01"),
            rows.selection(2, "2026-01-01"),
        ],
        member_detail=[
            rows.detail(1, "ETHNICITY", ethnicity_code=code) for code in "AB"
        ],
        member_provider=[
            rows.assignment(1, "2024-01-01"),
            rows.assignment(1, "2025-01-01"),
        ],
        other_insurance=[rows.policy(1, 9), *expired_policies],
    )
    outbound_tables = build_outbound_tables(model)
    counts_df = outbound_tables.spans().select(MEMBER, "cob_carrier_count")
    assert_same_rows(counts_df, [("M1", 20)] * 4 + [("M2", None)])
    insurance_df = outbound_tables.other_insurance()
    assert_same_rows(
        insurance_df.select("carrier_sequence", "cob_policy_identifier"),
        [*enumerate("94321", 1)] * 4,
    )


def test_preferred_phone_has_no_fallback_and_client_number_can_be_future_dated(
    model_of,
):
    model = model_of(
        member_history=[member(1), member(2)],
        member_detail=[
            rows.phone(1, "Home phone number", None, "0100"),
            rows.phone(1, "Mobile", "555", "0101"),
            rows.phone(2, "Pager", "555", "0102"),
            rows.phone(2, "Fax", "555", "0103"),
        ],
        member_other_id=[
            rows.identifier(1, "Ahead", "2030-01-01"),
            rows.identifier(1, "Now"),
        ],
    )
    assert_same_rows(
        outbound_profiles(model).select(MEMBER, "phone_number", "cin_identifier"),
        [("M1", None, "Ahead"), ("M2", "5550103", None)],
    )


def test_minimum_language_code_is_selected_before_trimming(model_of):
    model = model_of(
        member_history=[member(1)],
        code_xwalk=[
            rows.language_entry("L1", "Alphan", code) for code in ("AA", " ZZ", " ")
        ],
        member_detail=[
            rows.detail(1, "LANGUAGE", spoken_lang="Alphan"),
            rows.detail(1, "LANGUAGE", written_lang="Unmapped"),
        ],
    )
    languages_df = outbound_languages(model).select(
        "language_use_indicator", "language_code"
    )
    assert_same_rows(languages_df, [("7", "ZZ"), ("6", None)])


def test_audit_sample_covers_every_stratum_with_consecutive_draw_numbers(
    spark, medium_extract
):
    samples_by_stratum = defaultdict(list)
    for row in (
        feed_audit_sample(spark, medium_extract).orderBy("draw_number").collect()
    ):
        samples_by_stratum[row.feed_code, row.hcp_number].append(row)
    _, strata = run_sql(prepend_dependencies(STRATA_SQL), medium_extract)
    assert len(samples_by_stratum) == len(strata)
    assert max(len(members) for *_, members in strata) > 25
    for feed_code, hcp_number, members in strata:
        sample, expected_size = samples_by_stratum[feed_code, hcp_number], min(
            25, len(members)
        )
        assert [row.draw_number for row in sample] == list(range(1, expected_size + 1))
        assert len({row[MEMBER] for row in sample} & set(members)) == expected_size
        assert {row.stratum_members for row in sample} == {len(members)}


def test_audit_sample_is_uniform_and_deterministic(spark):
    members_df = spark.range(20).selectExpr(
        f"string(id) AS {MEMBER}", "string(null) AS hcp_number"
    )
    span_indices = sequence(lit(0), col(MEMBER).cast("int"))
    feed_codes = explode(sequence(lit(1), lit(400))).alias("feed_code")
    population_df = members_df.select(MEMBER, feed_codes, explode(span_indices))
    sample = draw_audit_sample(population_df, members_df, per_stratum=5).collect()

    # Each member is expected in 100 of the 400 feeds (std dev ~9), regardless of span count.
    sample_counts = Counter(row[MEMBER] for row in sample)
    assert len(sample_counts) == 20
    assert all(65 < count < 135 for count in sample_counts.values())
    assert_same_rows(
        draw_audit_sample(population_df.repartition(3), members_df, per_stratum=5),
        sample,
    )
