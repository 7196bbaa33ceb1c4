"""Tests comparing approximate aggregations with exact results."""

from collections import defaultdict

from pyspark.sql.functions import col, when

from rosterline.estimates import queries, sketches
from rosterline.sql_definitions import prepend_dependencies
from tests import rows
from tests.support import assert_same_rows, run_sql

EXACT_MEMBERS_SQL = """
SELECT trim(benefit_plan_hcc_id, ' ')[:50] AS plan, year(member_plan_start_date) AS start_year,
       count(*), count(DISTINCT trim(member_hcc_id, ' '))
FROM plan_selection
WHERE deleted_flag IS DISTINCT FROM 'Y' AND member_hcc_id IS NOT NULL AND plan IS NOT NULL
  AND member_plan_start_date::date BETWEEN '1900-01-01' AND '2100-01-01'
GROUP BY ROLLUP (plan, start_year)
"""

SPAN_LENGTHS_SQL = """-- uses: covering_span
SELECT benefit_plan_identifier, list(end_day - first_day)
FROM covering_span WHERE end_day IS NOT NULL GROUP BY ALL
"""

FREQUENT_KEYS_SQL = """
SELECT '{0}', '{1}', trim({1}, ' ') AS value, (sum(count(*)) OVER ())::bigint AS filled, count(*)
FROM {0} WHERE value <> '' GROUP BY value QUALIFY 200 * count(*) >= filled
"""


def test_approx_distinct_member_counts_are_within_three_percent(spark, large_extract):
    _, exact_rows = run_sql(EXACT_MEMBERS_SQL, large_extract)
    estimates = queries.approx_members_by_plan_year(spark, large_extract).collect()
    estimate_by_key = {
        (row.benefit_plan_identifier, row.start_year): row for row in estimates
    }
    assert len(estimates) == len(exact_rows)
    for plan, year, row_count, member_count in exact_rows:
        row = estimate_by_key[plan, year]
        assert row.level == (
            "TOTAL" if plan is None else "PLAN" if year is None else "PLAN_YEAR"
        )
        assert row.row_count == row_count
        assert abs(row.approx_members - member_count) <= 0.03 * member_count


def test_sketches_merge_across_extracts_and_count_empty_id(model_of):
    def build_sketch(*member_ids):
        selections = [
            rows.selection(0, "2026-01-01", member_hcc_id=member_id)
            for member_id in member_ids
        ]
        model = model_of(plan_selection=selections)
        return sketches.build_member_sketches(model.extract.table("plan_selection"))

    counts_df = sketches.estimate_member_counts(
        build_sketch("A", "", None).union(build_sketch(" A", "B"))
    )
    assert_same_rows(counts_df.select("row_count", "approx_members"), [(4, 3)] * 3)


def test_span_length_percentiles_are_within_rank_tolerance(spark, large_extract):
    lengths = dict(run_sql(prepend_dependencies(SPAN_LENGTHS_SQL), large_extract)[1])
    quantiles_by_plan = defaultdict(list)
    result_df = queries.approx_span_length_quantiles(spark, large_extract).orderBy(
        "percentile"
    )
    for plan, percentile, span_count, days in result_df.collect():
        quantiles_by_plan[plan].append(days)
        assert span_count == len(lengths[plan]) and days in lengths[plan]
        assert (
            sum(x <= days for x in lengths[plan])
            >= (percentile - 0.1) / 100 * span_count - 1
        )
        assert (
            sum(x < days for x in lengths[plan])
            <= (percentile + 0.1) / 100 * span_count + 1
        )
    assert quantiles_by_plan.keys() == lengths.keys()
    assert all(
        len(days) == 5 and days == sorted(days) for days in quantiles_by_plan.values()
    )


def test_finds_frequent_keys_with_exact_counts(spark, large_extract):
    sql = "UNION ALL".join(
        FREQUENT_KEYS_SQL.format(*names) for names in queries.KEY_COLUMNS
    )
    _, exact_rows = run_sql(sql, large_extract)
    assert_same_rows(queries.approx_frequent_keys(spark, large_extract), exact_rows)


def test_finds_value_at_frequency_threshold_among_unique_values(spark):
    id_col = col("id")
    value_col = when(id_col % 200 == 0, " edge ").when(id_col % 201 == 0, "below")
    df = spark.range(0, 100_000, 1, 7).select(
        value_col.otherwise(id_col.cast("string")).alias("c")
    )
    frequent_df = sketches.find_frequent_values({("t", "c"): df})
    assert_same_rows(frequent_df, [("t", "c", "edge", 100_000, 500)])
