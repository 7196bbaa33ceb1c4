"""Test fuzzy matching against edit distance, context-aware scoring, and scores against labels.

The insults in these tests are invented words.
"""

from random import Random

import pytest

from rosterline.llm import fuzzy_trie, toxicity
from rosterline.llm.fuzzy_trie import FuzzyTrie
from rosterline.llm.queries import document_toxicity
from rosterline.llm.toxic_terms import Lexicon, Term
from rosterline.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from rosterline.llm.words import TokenizedBatch
from tests.llm import support
from tests.support import assert_same_rows, create_df
from tests.test_identity import edit_distance

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["blorf", "snarg", "gruntwazzle"]
LEXICON_MODEL = ToxicityModel(
    Lexicon(dict.fromkeys(INSULTS, Term()), innocent=frozenset({"snare"}))
)


@pytest.mark.parametrize("table_moves", [0, fuzzy_trie.TABLE_MOVES])
def test_fuzzy_trie_matches_brute_force_edit_distance(monkeypatch, table_moves):
    monkeypatch.setattr(fuzzy_trie, "TABLE_MOVES", table_moves)
    rng = Random(11)

    def generate_words(count, alphabet):
        return [
            "".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(count)
        ]

    max_edits = {
        term: rng.randint(0, len(term) // 3) for term in generate_words(25, "abé")
    }
    trie = FuzzyTrie(max_edits)
    for _ in range(3):
        words = generate_words(300, "aabbéz𝔘")
        expected = []
        for word_index, word in enumerate(words):
            distances = [
                (edit_distance(word, term), n) for n, term in enumerate(max_edits)
            ]
            if matches := [
                pair for pair in distances if pair[0] <= max_edits[trie.terms[pair[1]]]
            ]:
                expected.append((word_index, *reversed(min(matches))))
        assert list(zip(*trie.match(TokenizedBatch.of(words)))) == expected != []


@pytest.mark.parametrize(
    ("word", "edits"),
    [
        ("BLORF", 0),
        ("bl0rf", 1),
        ("bl*rf", 1),
        ("blrf", 1),
        ("bloorf", 1),
        ("gruntwazel", 2),
    ],
)
def test_misspelled_term_is_matched_with_correct_offsets(word, edits):
    text = f"🙂 You,{word}***"
    _, [hit] = LEXICON_MODEL.assess(["before", text])["hits"]
    assert (text[hit.start : hit.end], hit.edits) == (word, edits)


@pytest.mark.parametrize(
    ("text", "toxic"),
    [
        ("You are a blorf and a snarg.", True),
        ('He yelled "stop." You blorff, "go" now.', True),
        ("Don't, you blorf, it's the kids' turn.", True),
        ('She said that "blorf" and "snarg" are banned here.', False),
        ("The note read “you are a blorf” in pencil.", False),
        (
            "The word blorf is rude, and we explain in this article where it comes from.",
            False,
        ),
        ("You are a snare drummer from Blorfington.", False),
    ],
)
def test_abuse_scores_high_and_quotation_does_not(text, toxic):
    assert (LEXICON_MODEL.assess([text])["score"][0] >= 0.3) == toxic


def test_edge_case_texts_score_low_and_long_texts_are_not_truncated(spark):
    long_text = f"{support.generate_text(Random(12), 400_000)} You blorf! You snarg! You gruntwazzle!"
    df = support.create_texts_df(
        spark, [*support.EDGE_CASE_TEXTS, long_text, long_text]
    )
    scored_df = score_toxicity(support.with_conflicting_columns(df), LEXICON_MODEL)
    *edge_rows, long_row, duplicate_row = (
        scored_df.orderBy("doc_id").select("score", "hits").collect()
    )
    assert {(row.score < 0.05, len(row.hits)) for row in edge_rows} == {(True, 0)}
    assert long_row == duplicate_row and len(long_row.hits) == 3
    support.assert_conflicting_columns_preserved(scored_df)
    assert score_toxicity(df.limit(0), LEXICON_MODEL).isEmpty()


def test_learns_toxic_terms_without_overfitting_to_duplicate_texts(spark):
    rng = Random(13)

    def generate_toxic_text():
        return " ".join(
            f"{rng.choice(INSULTS)} {support.generate_text(rng, 9)}" for _ in range(3)
        )

    clean = [f"{support.generate_text(rng, 40)} snare" for _ in range(300)]
    toxic = [generate_toxic_text() for _ in range(40)] + [
        f"{generate_toxic_text()} peculiar phrase here"
    ] * 30
    docs_df = support.create_texts_df(spark, [*clean, *toxic, None])
    labels = [
        *enumerate([0] * len(clean) + [1] * (len(toxic) + 1)),
        (None, 1),
        (0, None),
        (0, 0),
    ]
    model = fit_toxicity_model(docs_df, create_df(spark, LABELS_SCHEMA, labels))
    terms = model.lexicon.terms
    assert {name for name in terms if terms[name].weight > 0.99} == set(INSULTS)
    assert terms.keys().isdisjoint({"peculiar", "phrase", "here"})
    assert model.lexicon.innocent == {"snare"}
    scores = model.assess(
        [generate_toxic_text().replace("r", "rr"), clean[0], "peculiar phrase here"]
    )["score"]
    assert (scores >= 0.3).tolist() == [True, False, False]


@pytest.mark.parametrize("labels", [[], [(0, 1)]])
def test_predicts_non_toxic_when_a_training_class_is_missing(spark, labels):
    docs_df = support.create_texts_df(spark, ["You blorf"])
    model = fit_toxicity_model(docs_df, create_df(spark, LABELS_SCHEMA, labels))
    assert_same_rows(
        score_toxicity(docs_df, model).selectExpr("score < 0.3"), [(True,)]
    )


def test_meets_recall_and_precision_targets_on_held_out_documents(spark, large_extract):
    rows_by_id = {
        row.doc_id: row for row in document_toxicity(spark, large_extract).collect()
    }
    assert len(rows_by_id) == len(support.read_rows(large_extract, "documents"))
    assert all(row.predicted == (row.score >= 0.3) for row in rows_by_id.values())
    labels = support.read_rows(large_extract, "labels")
    cases = [(rows_by_id[label["doc_id"]], label["toxic"]) for label in labels]
    outcomes = [(row.predicted, toxic) for row, toxic in cases if row.held_out]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.9 * (true_positives + outcomes.count((0, 1)))
    assert true_positives >= 0.97 * (true_positives + outcomes.count((1, 0)))


def test_hot_key_is_sampled_once_without_displacing_other_keys(spark):
    keys = [0] * 300 + [1, 2, 3]
    texts_df = create_df(
        spark, "key bigint, text string", [(key, f"t{n}") for n, key in enumerate(keys)]
    )
    labels_df = create_df(
        spark, "key bigint, toxic boolean", [(key, key == 0) for key in keys]
    )
    sample_df = toxicity._sample_labelled_rows(texts_df, labels_df, rows=4).select(
        "key", "text"
    )
    assert_same_rows(sample_df, [(0, "t0"), (1, "t300"), (2, "t301"), (3, "t302")])
