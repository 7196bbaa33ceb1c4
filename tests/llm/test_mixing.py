"""Test source budgets against hand-computed values, and sampling against a local per-source sort."""

import math
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import lit

from rosterline.llm import recipes
from rosterline.llm.columns import hash_uniform
from rosterline.llm.mixing import mix_sources, explode_copies
from rosterline.llm.queries import source_mix
from tests.llm import support
from tests.support import assert_same_rows, create_df

DOCUMENTS_SCHEMA = "doc_id bigint, source string, size bigint, quality double"


def mixed(spark, rows, weights, share=1.5, max_epochs=2):
    weights_df = create_df(spark, "source string, weight double", weights.items())
    return mix_sources(
        create_df(spark, DOCUMENTS_SCHEMA, rows), weights_df, share, max_epochs
    )


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    sizes = {"tiny": 10, "small": 200, "large": 790, "unweighted": 0}
    rows = [(n, source, size, 1.0) for n, (source, size) in enumerate(sizes.items())]
    weights = {"tiny": 5, "small": 1, "large": 2}
    targets_df = mixed(spark, rows, weights).select("source", "target")
    assert_same_rows(
        targets_df, [("tiny", 20), ("small", 400), ("large", 1080), ("unweighted", 0)]
    )
    all_capped_df = mixed(spark, rows, weights, share=9).select("taken")
    assert_same_rows(all_capped_df, [(2 * size,) for size in sizes.values()])


def test_sample_matches_local_sort_by_sampling_key(spark):
    rng = Random(1)
    rows = [
        (
            n,
            rng.choice(["hot"] * 5 + ["cold", None]),
            rng.randrange(90),
            rng.random() * 1e6,
        )
        for n in range(1500)
    ]
    result_df = mixed(
        spark, rows, {"hot": 3, "cold": 1.5, None: 0.5}, share=0.9, max_epochs=3
    )
    rows_by_source = defaultdict(list)
    for row in result_df.withColumn("u", hash_uniform(lit(0), "doc_id")).collect():
        rows_by_source[row.source].append(row)
    assert sum(
        source_rows[0].target for source_rows in rows_by_source.values()
    ) == pytest.approx(0.9 * sum(row[2] for row in rows))
    for source_rows in rows_by_source.values():
        epochs, remaining_budget = divmod(
            source_rows[0].target, sum(row.size for row in source_rows)
        )
        for row in sorted(source_rows, key=lambda row: -math.log(row.u) / row.quality):
            assert row.copies == epochs + (row.size / 2 < remaining_budget)
            remaining_budget -= row.size


def test_samples_documents_in_proportion_to_quality(spark):
    rows = [(n, "only", 1, 1.0 + 2 * (n % 2)) for n in range(20_000)]
    sampled_df = mixed(spark, rows, {"only": 1}, share=0.04).filter("copies = 1")
    counts = Counter(row.quality for row in sampled_df.collect())
    assert counts.total() == 800
    assert counts[3] / counts[1] == pytest.approx(3, rel=0.2)


def test_handles_duplicates_nulls_and_invalid_values(spark):
    rows = [(1, None, 10, 1.0), (1, None, 10, 1.0), (None, None, 5, math.inf)]
    rows += [(2, None, None, 1.0), (3, None, -4, 1.0), (4, "unweighted", 25, 1.0)]
    rows += [
        (5 + n, None, 10, invalid_quality)
        for n, invalid_quality in enumerate([None, 0.0, -1.0, math.nan, None])
    ]
    result_df = mixed(spark, rows, {None: 1}, share=1)
    expected = [(1, 2, 20), (1, 2, 20), (None, 2, 10), (2, 2, 0), (3, 2, 0), (4, 0, 0)]
    expected += [(doc_id, 1, 10) for doc_id in range(5, 10)]
    assert_same_rows(result_df.select("doc_id", "copies", "taken"), expected)
    expected_exploded = [
        (doc_id, epoch + 1) for doc_id, copies, _ in expected for epoch in range(copies)
    ]
    assert_same_rows(
        explode_copies(result_df).select("doc_id", "epoch"), expected_exploded
    )
    assert mixed(spark, [], {}).isEmpty()


def test_assigns_source_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["a", "B", None, "𝔘", "～", "a"]
    df = create_df(
        spark, "source string, text string", zip(sources, support.EDGE_CASE_TEXTS)
    )
    weights_df = recipes.assign_source_weights(df)
    assert_same_rows(weights_df, [("B", 3), ("a", 1), ("～", 2), ("𝔘", 3), (None, 1)])
    conflicting_df = support.with_conflicting_columns(df.withColumn("doc_id", lit(1)))
    result_df = recipes.mix_corpus(
        recipes.with_size_and_quality(conflicting_df), weights_df
    )
    support.assert_conflicting_columns_preserved(explode_copies(result_df))


def test_each_source_is_within_half_a_document_of_target(spark, medium_extract):
    documents = support.read_rows(medium_extract, "documents")
    sizes = {row["doc_id"]: len(support.words(row["text"])) for row in documents}
    rows = source_mix(spark, medium_extract).collect()
    assert_same_rows([row[:2] for row in rows], sizes.items())
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            target
            <= 2 * source_rows[0].source_size
            == 2 * sum(row.size for row in source_rows)
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)


def test_source_with_duplicates_and_null_keys_meets_target(spark):
    rows = [(7, "only", 10, 1.0)] * 600 + [
        (None, "only", 1 + n % 9, 1.0) for n in range(300)
    ]
    result = mixed(spark, rows, {"only": 1}).collect()
    assert_same_rows([row[:4] for row in result], rows)
    assert abs(sum(row.taken for row in result) - result[0].target) <= 5
    assert {(row.doc_id, row.copies) for row in result} == {
        (7, 1),
        (7, 2),
        (None, 1),
        (None, 2),
    }
    assert_same_rows(mixed(spark, rows[::-1], {"only": 1}), result)
