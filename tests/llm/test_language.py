"""Test forward-backward against brute force, and language identification on code-switched text."""

import zlib
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from rosterline.llm import recipes
from rosterline.llm.corpus import is_held_out, read_table
from rosterline.llm.crf import ForwardBackwardLattice
from rosterline.llm.language import fit_language_model, identify_languages
from rosterline.llm.queries import document_languages
from tests.llm import support
from tests.support import assert_same_rows, create_df

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng, languages = Random(8), ["xa", "xo"] * 20
    rows = [
        (n, f"{support.generate_text(rng, 60, lang)} ok", lang)
        for n, lang in enumerate(languages)
    ]
    invalid_rows = [
        (40, "Unlabelled words", None),
        (41, None, "null"),
        (None, "123", "digits"),
    ]
    return fit_language_model(create_df(spark, LABELLED_SCHEMA, rows + invalid_rows))


def test_marginals_and_transitions_match_brute_force():
    rng = np.random.default_rng(9)
    offsets = np.array([0, 0, 2, 7, 8, 8, 12])
    scores = rng.normal(size=(12, 3)) * 3
    transitions = rng.normal(size=(3, 3))
    expected_marginals = np.zeros((12, 3))
    expected_transitions = np.zeros((3, 3))
    for positions in map(np.arange, offsets, offsets[1:]):
        paths = [list(path) for path in product(range(3), repeat=len(positions))]
        path_scores = [
            scores[positions, p].sum() + transitions[p[:-1], p[1:]].sum() for p in paths
        ]
        for path, probability in zip(
            paths, np.exp(path_scores) / np.exp(path_scores).sum()
        ):
            expected_marginals[positions, path] += probability
            for label_pair in pairwise(path):
                expected_transitions[label_pair] += probability
    lattice = ForwardBackwardLattice.run(scores, transitions, offsets)
    assert lattice.marginals() == pytest.approx(expected_marginals)
    assert lattice.expected_transitions() == pytest.approx(expected_transitions)


def test_detects_language_switches_and_labels_ambiguous_words_by_context(spark, model):
    segments = [("Kama nita ok kuku mina taki", "xa"), ("Öster olos ok eled", "xo")]
    segments += [("naku kimi", "xa")]
    text = ", 🙂 ".join(segment for segment, _ in segments)
    _, row = identify_languages(
        support.create_texts_df(spark, ["Olor", text]), model
    ).collect()
    assert [(text[span.start : span.end], span.lang) for span in row.spans] == segments
    assert (row.lang_pred, row.score) == ("xa", pytest.approx(8 / 12, abs=0.05))


def test_long_text_is_not_truncated(spark, model):
    rng = Random(10)
    text = f"{support.generate_text(rng, 20_000, 'xa')} {support.generate_text(rng, 60_000, 'xo')}"
    row = identify_languages(support.create_texts_df(spark, [text]), model).first()
    assert (row.lang_pred, row.score, len(row.spans)) == (
        "xo",
        pytest.approx(0.75, abs=0.01),
        2,
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == ("xa", "xo")
    df = support.with_conflicting_columns(
        support.create_texts_df(spark, support.EDGE_CASE_TEXTS * 2)
    )
    predictions_df = identify_languages(df, model)
    for row in predictions_df.collect():
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])
    assert len(set(predictions_df.select("text", "score").collect())) == len(
        support.EDGE_CASE_TEXTS
    )
    support.assert_conflicting_columns_preserved(predictions_df)
    assert identify_languages(df.limit(0), model).isEmpty()


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = fit_language_model(create_df(spark, LABELLED_SCHEMA, []))
    predictions_df = identify_languages(
        support.create_texts_df(spark, ["Kama nita"]), untrained_model
    )
    assert_same_rows(predictions_df.select("lang_pred"), [("und",)])


def test_held_out_accuracy_meets_threshold(spark, medium_extract):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in support.read_rows(medium_extract, "documents")
    }
    rows = document_languages(spark, medium_extract).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in true_labels],
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_predictions_are_independent_of_held_out_labels_and_partitioning(
    spark, small_extract
):
    documents_df = read_table(spark, small_extract, "documents")
    mislabelled_df = documents_df.withColumn(
        "lang", when(is_held_out(), "wrong").otherwise(col("lang"))
    )
    results = map(recipes.with_languages, (documents_df, mislabelled_df.repartition(3)))
    assert_same_rows(*(df.select("doc_id", "lang_pred", "score") for df in results))


def test_samples_by_text_when_doc_ids_are_null(spark):
    rng = Random(11)
    rows = [
        (None, support.generate_text(rng, 12, lang), lang)
        for lang in ["xa", "xo"] * 2000
    ]
    model = fit_language_model(
        create_df(spark, LABELLED_SCHEMA, rows), documents_per_language=5
    )
    assert model.languages == ("xa", "xo")
