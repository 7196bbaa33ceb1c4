"""Test held-out model performance against simple baselines and check for data leakage."""

import json
from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import mean

import pytest
from pyspark.sql.functions import col, when

from rosterline.codes import MEMBER
from rosterline.defaults import REPORT_DAY
from rosterline.functions.dates import year_before
from rosterline.models import queries
from rosterline.models.disenrollment import disenrollment_examples
from rosterline.models.training import train_and_score
from rosterline.sql_definitions import prepend_dependencies
from tests import rows
from tests.support import assert_same_rows, create_df, run_sql

DISENROLLMENT_LABELS_SQL = """-- uses: continuous_coverage, load_member
SELECT member_identifier,
       1 - max((period_start <= '2026-09-01' AND '2026-09-01' < period_end) IS NOT FALSE)::int,
       any_value(year(birth_date) // 10)
FROM continuous_coverage JOIN load_member USING (member_identifier)
GROUP BY 1
HAVING max((period_start <= '2025-09-01' AND '2025-09-01' < period_end) IS NOT FALSE)
"""

DUPLICATE_LABELS_SQL = """-- uses: identity_clusters, load_attribute
SELECT member_identifier,
       CASE upper(attribute_value) WHEN 'TRUE' THEN 1 WHEN 'FALSE' THEN 0 END,
       cluster_size > 1
FROM identity_clusters
LEFT JOIN (FROM load_attribute WHERE attribute_name = 'Duplicate Invalid Record')
    USING (member_identifier)
"""


def get_expected_split(member_id, label):
    return (
        "unlabelled"
        if label is None
        else "test" if member_id.endswith(("0", "5")) else "train"
    )


def area_under_roc(predictions):
    """Compute ROC AUC from (label, score) pairs, giving ties half credit."""
    negative_scores = sorted(score for label, score in predictions if label == 0)
    positive_scores = [score for label, score in predictions if label == 1]
    return (
        mean(
            bisect_left(negative_scores, score) + bisect_right(negative_scores, score)
            for score in positive_scores
        )
        / 2
        / len(negative_scores)
    )


def held_out(scores_df, ground_truth):
    """Validate all labels, splits and score ranges, then return the test (label, score) pairs."""
    scores = scores_df.collect()
    assert_same_rows(
        [row[:3] for row in scores],
        [(m, get_expected_split(m, y), y) for m, y, _ in ground_truth],
    )
    assert all(0 <= row.score <= 1 for row in scores)
    return [(row.label, row.score) for row in scores if row.split == "test"]


def test_disenrollment_risk_beats_birth_decade_baseline_and_is_calibrated(
    spark, large_extract
):
    _, ground_truth = run_sql(
        prepend_dependencies(DISENROLLMENT_LABELS_SQL), large_extract
    )
    predictions = held_out(
        queries.disenrollment_risk(spark, large_extract), ground_truth
    )

    labels_by_decade = defaultdict(list)
    for member_id, label, decade in ground_truth:
        if get_expected_split(member_id, label) == "train":
            labels_by_decade[decade].append(label)
    rates = {decade: mean(labels) for decade, labels in labels_by_decade.items()}
    baseline = [
        (y, rates.get(decade, 0.1))
        for m, y, decade in ground_truth
        if get_expected_split(m, y) == "test"
    ]
    assert area_under_roc(predictions) > area_under_roc(baseline)
    assert abs(mean(score - label for label, score in predictions)) < 0.02


def test_duplicate_model_beats_shared_client_number_baseline(spark, large_extract):
    _, ground_truth = run_sql(prepend_dependencies(DUPLICATE_LABELS_SQL), large_extract)
    predictions = held_out(
        queries.duplicate_record_model(spark, large_extract), ground_truth
    )
    baseline = [
        (y, is_clustered)
        for m, y, is_clustered in ground_truth
        if get_expected_split(m, y) == "test"
    ]
    assert area_under_roc(predictions) > area_under_roc(baseline)


def test_post_cutoff_data_does_not_leak_into_features(model_of):
    model = model_of(
        member_history=[rows.member(key) for key in range(4)],
        plan_selection=[
            rows.selection(0, "2025-01-01"),
            rows.selection(1, "2025-01-01", "2025-09-02"),
            rows.selection(2, "2025-01-01", "2026-01-01"),
            rows.selection(2, "2026-09-01", plan="LATER"),
            rows.selection(3, "2025-01-01", "2025-09-01"),
        ],
    )
    examples_df = disenrollment_examples(
        model.span, model.roster, year_before(REPORT_DAY), REPORT_DAY
    )
    assert_same_rows(
        examples_df.select(MEMBER, "label"), [("M0", 0), ("M1", 1), ("M2", 0)]
    )
    assert examples_df.drop(MEMBER, "label").distinct().count() == 1


def test_scores_are_independent_of_held_out_labels_and_row_order(spark, tmp_path):
    examples_df = spark.range(300).selectExpr(
        f"string(id) AS {MEMBER}",
        "int(id % 3 = 0 OR id % 7 = 0) AS label",
        "string(id % 3) AS x",
    )
    is_held_out = col(MEMBER).rlike("[05]$")
    label = col("label")
    flipped_df = examples_df.withColumn(
        "label", when(is_held_out, 1 - label).otherwise(label)
    )
    assert_same_rows(
        train_and_score(examples_df, f"{tmp_path}/a").drop("label"),
        train_and_score(flipped_df.repartition(3), f"{tmp_path}/b").drop("label"),
    )
    metrics, flipped_metrics = (
        json.loads((tmp_path / name / "quality.json").read_text()) for name in "ab"
    )
    assert metrics["members"] == 60 and metrics["area_under_roc"] > 0.8
    assert flipped_metrics["area_under_roc"] == pytest.approx(
        1 - metrics["area_under_roc"]
    )


def test_members_are_scored_even_without_training_labels(spark, tmp_path):
    schema = f"{MEMBER} string, label int, x double"
    examples_df = create_df(spark, schema, [("", None, None), ("5", 1, 2)])
    scores_df = train_and_score(examples_df, str(tmp_path))
    assert_same_rows(scores_df, [("", "unlabelled", None, 0.5), ("5", "test", 1, 0.5)])
