"""Test Jaccard join edges and connected components against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import pytest

from rosterline.llm import jaccard_join
from rosterline.llm.jaccard_join import JaccardJoin, Similarity, drop_near_duplicates
from rosterline.llm.queries import similar_documents
from rosterline.operators import joins, lanes
from rosterline.sql_definitions import load_sql
from tests.llm import support
from tests.losses import losing_shuffle_output
from tests.support import assert_same_rows, create_df


def shingles(text, width):
    words = [word.encode().lower() for word in support.words(text)]
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def generate_near_duplicates(rng, count):
    """Generate texts by lightly editing earlier ones, forming chains and stars of similar pairs."""
    vocabulary = [f"w{i}" for i in range(40)]
    texts = [rng.choices(vocabulary, k=size) for size in (2, 6, 20, 45, 90, 200)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.choice([0, 1, 1, 2, 4])):
            pos = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[pos : pos + rng.randint(0, 2)] = rng.choices(
                vocabulary, k=rng.randint(0, 2)
            )
        texts.append(words)
    return [
        rng.choice([" ", "\t\n"]).join(doc_words).replace("w", rng.choice("wW"))
        for doc_words in texts
    ]


@pytest.mark.parametrize(
    "similarity", [Similarity(4, 85), Similarity(5, 80), Similarity(1, 60)]
)
def test_links_and_components_match_brute_force(spark, monkeypatch, similarity):
    if similarity.words == 5:
        monkeypatch.setattr(lanes, "CROWD", 3)
        monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    texts = [
        *generate_near_duplicates(Random(similarity.percent), 300),
        *support.EDGE_CASE_TEXTS,
        None,
        "É",
        "é",
    ]
    shingle_sets = [shingles(text, similarity.words) for text in texts]
    class_ids = [
        shingle_sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    expected_links = [
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(sorted(set(class_ids)), 2)
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= similarity.percent * len(shingle_sets[a] | shingle_sets[b])
        > 0
    ]
    component_ids = class_ids
    for a, b, _ in expected_links:
        min_id, max_id = sorted((component_ids[a], component_ids[b]))
        component_ids = [
            min_id if component_id == max_id else component_id
            for component_id in component_ids
        ]

    join = JaccardJoin.of(support.create_texts_df(spark, texts), similarity)
    assert_same_rows(join.links().drop("jaccard"), expected_links)
    assert_same_rows(
        join.components().select("doc_id", "n_shingles", "class_id", "component_id"),
        zip(range(len(texts)), map(len, shingle_sets), class_ids, component_ids),
    )
    assert len(expected_links) > 100 and len(set(component_ids)) > 10


def test_comparison_count_is_linear_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    rng = Random(14)
    base_words = [f"w{i}" for i in range(150)]
    texts = [" ".join(base_words)]
    for i in range(1200):
        edits = {pos: f"new{i}" for pos in rng.sample(range(5, 145, 5), i % 4 + 1)}
        texts.append(
            " ".join(edits.get(pos, word) for pos, word in enumerate(base_words))
        )
    comparison_counts = []
    original_verified = JaccardJoin._verified

    def spy_verified(join, pairs, store):
        comparison_counts.append(pairs.distinct().count())
        return original_verified(join, pairs, store)

    monkeypatch.setattr(JaccardJoin, "_verified", spy_verified)
    components_df = JaccardJoin.of(
        support.create_texts_df(spark, texts), Similarity(4, 85)
    ).components()
    assert components_df.filter("component_id = 0").count() == 601
    assert sum(comparison_counts) <= len(texts)


def test_deduplicates_clusters_and_preserves_null_ids_and_blank_texts(spark):
    long_text = support.generate_text(Random(15), 50_000)
    rows = [
        (5, long_text),
        (4, f"{long_text} The end."),
        (4, f"{long_text} The end."),
        (6, "Short"),
        (7, "sHORT"),
    ]
    passthrough_rows = [
        (None, "Short"),
        (None, "Short"),
        (8, None),
        (9, None),
        (10, " "),
        (11, ""),
    ]
    df = support.with_conflicting_columns(
        create_df(spark, "doc_id int, text string", rows + passthrough_rows)
    )
    deduplicated_df = drop_near_duplicates(df)
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [rows[1], rows[3], *passthrough_rows]
    )
    support.assert_conflicting_columns_preserved(deduplicated_df)


def test_rejects_zero_similarity_threshold():
    with pytest.raises(ValueError):
        Similarity(percent=0)


def test_similar_documents_matches_reference_sql_after_executor_loss(
    spark, medium_extract, tmp_path
):
    with losing_shuffle_output(spark, tmp_path):
        actual = similar_documents(spark, medium_extract).collect()
    assert_same_rows(
        actual, support.run_corpus_sql(load_sql("similar_documents"), medium_extract)
    )


def test_duplicate_rows_are_indexed_once(spark, monkeypatch):
    text = support.generate_text(Random(16), 100)
    rows = [(1, text)] * 500 + [(2, f"{text} The end."), (3, "alone"), (3, "alone")]
    indexed_ids = []
    original_profiles = jaccard_join._profiles

    def spy_profiles(sets, similarity):
        indexed_ids.extend(row.doc_id for row in sets.select("doc_id").collect())
        return original_profiles(sets, similarity)

    monkeypatch.setattr(jaccard_join, "_profiles", spy_profiles)
    components_df = JaccardJoin.of(
        create_df(spark, "doc_id bigint, text string", rows)
    ).components()
    expected = [(1, 500, 1), (2, 1, 1), (3, 2, 3)]
    assert_same_rows(components_df.select("doc_id", "n_rows", "component_id"), expected)
    assert sorted(indexed_ids) == [1, 2, 3]
