"""Test text metrics against a Python reference, and learned accuracies against ground truth."""

from collections import Counter
from random import Random

import pytest

from rosterline.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from rosterline.llm.quality import score_quality, add_text_metrics
from rosterline.llm.queries import document_quality
from tests.llm import support
from tests.support import assert_same_rows, written_plans

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def compute_expected_metrics(text):
    words = support.words(text)
    lines = [line for line in (text or "").split("\n") if support.words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeat_positions),
    )


def test_text_metrics_match_reference_implementation(spark):
    rng = Random(2)
    fragments = [*"aabA<   \n\n\r\x0b\xa0\x85", "𝔘#"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(400)]
    texts += [
        *support.EDGE_CASE_TEXTS,
        "a a a a",
        "a b c\n\na b c\n \n \n",
        support.generate_text(rng, 60_000),
    ]
    expected = [
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        add_text_metrics(support.create_texts_df(spark, texts)).select(*METRIC_COLUMNS),
        expected,
    )


def test_label_model_recovers_accuracies_from_votes_alone():
    rng = Random(3)
    true_accuracies = [(0.95, 0.9), (0.8, 0.7), (0.99, 0.5), (0.7, 0.95), (0.9, 0.8)]

    def sample_votes():
        label = GOOD if rng.random() < 0.7 else BAD
        votes = [
            label if rng.random() < accuracy[label == BAD] else -label
            for accuracy in true_accuracies
        ]
        return tuple(ABSTAIN if rng.random() < 0.3 else vote for vote in votes)

    model = fit_label_model(
        Counter(sample_votes() for _ in range(40_000)), len(true_accuracies)
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    for actual, expected in zip(model.accuracies, true_accuracies):
        assert (actual.on_good, actual.on_bad) == pytest.approx(expected, abs=0.03)


def test_text_is_rejected_by_several_failed_rules_but_not_by_one(spark):
    rng = Random(4)
    clean = [support.generate_text(rng, 100) for _ in range(60)]
    unpunctuated = [support.generate_text(rng, 100).replace(".", "") for _ in range(10)]
    low_quality = [
        " ".join(f"{word}###" for word in text.split()) for text in clean[:10]
    ]
    df = support.create_texts_df(spark, [*clean, *unpunctuated, *low_quality])
    scored_rows = score_quality(add_text_metrics(df)).orderBy("doc_id").collect()
    assert [row.kept for row in scored_rows] == [True] * 70 + [False] * 10
    assert all(
        row.votes.sentence_ends == BAD and not row.base_failed
        for row in scored_rows[60:70]
    )


def test_base_filter_applies_exact_thresholds_and_rejects_edge_case_texts(spark):
    def make_text(n_unique, n_repeats):
        return " ".join([*(f"w{n}" for n in range(n_unique)), *["again"] * n_repeats])

    boundary_texts = [
        make_text(49, 0),
        make_text(50, 0),
        make_text(50, 0),
        make_text(25, 25),
        make_text(25, 26),
    ]
    df = support.create_texts_df(spark, [*boundary_texts, *support.EDGE_CASE_TEXTS])
    scored_df = score_quality(add_text_metrics(support.with_conflicting_columns(df)))
    assert_same_rows(
        scored_df.filter("NOT base_failed").select("doc_id"), [(1,), (2,), (3,)]
    )
    assert scored_df.filter(
        "base_failed AND kept OR quality NOT BETWEEN 0 AND 1"
    ).isEmpty()
    support.assert_conflicting_columns_preserved(scored_df)
    assert score_quality(add_text_metrics(df.limit(0))).isEmpty()


def test_quality_predictions_match_unseen_labels(spark, medium_extract):
    with written_plans() as plans:
        rows_by_id = {
            row.doc_id: row for row in document_quality(spark, medium_extract).collect()
        }
    assert "Python" not in "".join(plans)
    for document in support.read_rows(medium_extract, "documents"):
        assert rows_by_id[document["doc_id"]][1:6] == compute_expected_metrics(
            document["text"]
        )
    labels = support.read_rows(medium_extract, "labels")
    cases = [(rows_by_id[label["doc_id"]], label["quality"]) for label in labels]
    matches = [row.kept == is_good for row, is_good in cases if not row.base_failed]
    assert sum(matches) >= 0.98 * len(matches)
