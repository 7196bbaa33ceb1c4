"""Test top-k search against brute force, and check that the cover trees prune candidates."""

import math

import numpy as np
import pytest

from rosterline.llm import search as searching
from rosterline.llm.cover_tree import CoverTree, DualTreeSearch
from rosterline.llm.queries import nearest_embeddings
from rosterline.llm.search import quantize, top_k_inner_products
from rosterline.sql_definitions import load_sql
from tests.llm import support
from tests.support import assert_same_rows


def brute_force_top_k(query_ids, vectors, k):
    for query_id in query_ids:
        scores = (vectors @ vectors[query_id]).tolist()
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


def generate_vector_datasets():
    rng = np.random.default_rng(16)
    centres = rng.integers(-1000, 1000, (30, 8))
    return {
        "clusters": centres[rng.integers(30, size=1500)]
        + rng.integers(-9, 9, (1500, 8)),
        "ties": rng.integers(-1, 2, (1500, 3)),
        "all equal": np.ones((1500, 4), int),
        "high dimension": rng.integers(-99, 99, (1500, 64)),
        "beyond doubles": rng.integers(2**29, 2**29 + 9, (1500, 4)),
    }


@pytest.mark.parametrize("shape", generate_vector_datasets())
def test_dual_tree_search_matches_brute_force(shape):
    vectors = generate_vector_datasets()[shape]
    query_ids = np.arange(0, 1500, 9)
    query_tree = CoverTree(query_ids, vectors[query_ids], leaf_points=4)
    search = DualTreeSearch(
        query_tree, CoverTree(np.arange(1500), vectors, 16), 3, skip_own=True
    )
    actual = [
        (query_id, rank + 1, search.ids[row, rank], search.scores[row, rank])
        for row, query_id in enumerate(query_tree.ids)
        for rank in range(3)
    ]
    assert_same_rows(actual, brute_force_top_k(query_ids, vectors, 3))
    if shape in ("clusters", "ties", "all equal"):
        assert search.scored < 0.15 * len(query_ids) * len(vectors)


def test_cover_tree_satisfies_covering_nesting_and_separation_invariants():
    tree = CoverTree(
        np.arange(1500), generate_vector_datasets()["clusters"], leaf_points=4
    )
    queue = [tree.root]
    for node in queue:
        distances = np.linalg.norm(tree.vectors[node.points] - node.centre, axis=1)
        assert (distances.min(), distances.max()) == pytest.approx((0, node.radius))
        for i, child in enumerate(node.children):
            separations = [
                np.linalg.norm(child.centre - sibling.centre)
                for sibling in node.children[:i]
            ]
            assert (
                min(separations) > node.radius / 2 if i else child.centre is node.centre
            )
        queue += node.children


def test_raises_when_inner_products_could_overflow():
    tree = CoverTree(np.arange(2), np.full((2, 2), 2**40))
    with pytest.raises(OverflowError):
        DualTreeSearch(tree, tree, 1, skip_own=False)


def test_block_merge_is_exact_with_many_duplicate_vectors(spark):
    vectors = generate_vector_datasets()["ties"][:600]
    vectors[::3] = vectors[0]
    df = spark.createDataFrame(
        enumerate(vectors.tolist()), "vec_id long, vector array<long>"
    )
    result_df = top_k_inner_products(df.filter("vec_id % 2 = 0"), df, 4, block_rows=128)
    assert_same_rows(result_df, brute_force_top_k(range(0, 600, 2), vectors, 4))


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5, 1.0]),
        (1, [0.5, 1.0]),
        (1, [0.6, 0.0]),
        (2, [-1.0]),
    ]
    rows += [
        (3, []),
        (4, None),
        (5, [None, 1.0]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (None, [9.0]),
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    df = support.with_conflicting_columns(
        df.withColumn("vector", quantize("embedding", 256))
    )
    expected = [(0, 1, 1, 256 * 128 - 256), (0, 2, 3, 0), (0, 3, 2, -256 * 256)]
    assert_same_rows(
        top_k_inner_products(df.filter("vec_id IN (0, 4, 6)"), df, 5), expected
    )
    assert top_k_inner_products(df, df.limit(0), 5).isEmpty()
    assert top_k_inner_products(df.limit(0), df, 5).isEmpty()


def test_nearest_embeddings_matches_sql_definition(spark, large_extract):
    expected = support.run_corpus_sql(load_sql("nearest_embeddings"), large_extract)
    assert_same_rows(nearest_embeddings(spark, large_extract), expected)


def test_hot_key_is_deduplicated_before_search_and_scores_like_a_rare_key(spark):
    versions = [[1, -5], [1], [2, 0], [0, None]]
    rows = [
        (0, [3, 1]),
        *[(1, vec) for vec in versions * 100],
        *[(2, vec) for vec in versions],
    ]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    assert (
        searching._prepare_vectors(df, "vec_id", "vector").filter("id = 1").count() == 1
    )
    result_df = top_k_inner_products(df.filter("vec_id = 0"), df, 5)
    assert_same_rows(result_df, [(0, 1, 1, 3), (0, 2, 2, 3)])
