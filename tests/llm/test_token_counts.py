"""Test that incrementally updated token counts match a full re-encoding of the edited text."""

import os
import sys
from random import Random

import pytest
from pyspark.sql.functions import expr, lit

from rosterline.llm import token_counts
from rosterline.llm.token_counts import (
    TokenTree,
    apply_edit_log,
    apply_edits,
    attach_edits,
    count_tokens,
)
from rosterline.llm.tokens import Tokenizer
from tests.llm import support
from tests.support import assert_same_rows, create_df

EDITS_SCHEMA = (
    "doc_id bigint, sequence int, start bigint, end bigint, replacement string"
)

# Fragments whose tokenization depends on the adjacent text.
FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "'",
    "s",
    "'ll",
    "the",
    "ing",
    "7",
    "!?",
]
FRAGMENTS += ["é", "𝔘", "漢", "<|endoftext|>", "<|"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer()


def test_token_ids_match_tokenizers_library_across_unicode_planes(tokenizer, encode):
    code_points = [
        p for p in range(0, sys.maxunicode, 7) if p < 0xD800 or 0xE000 <= p < 0x34000
    ]
    text = "".join(
        f"{chr(code_point)}'s " for code_point in [*range(0x300), *code_points]
    )
    assert tokenizer.encode(text).tolist() == encode(text)


def test_token_ids_match_tokenizers_library_for_long_whitespace_runs(tokenizer, encode):
    text = "a".join("\n" * length for length in [*range(250, 262), 513, 1_100_000, 257])
    assert tokenizer.encode(text).tolist() == encode(text)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.mark.parametrize("seed", range(20))
def test_token_count_is_exact_after_every_edit(tokenizer, encode, monkeypatch, seed):
    monkeypatch.setattr(token_counts, "LEAF_CHARS", 3)
    monkeypatch.setattr(token_counts, "MAX_LEAF_CHARS", 12)
    rng = Random(seed)
    text = "".join(rng.choices(FRAGMENTS, k=seed * 8))
    tree = TokenTree.over(token_counts.compute_leaf_counts(text, tokenizer))
    for _ in range(150):
        start = rng.randint(0, len(text))
        end = min(start + rng.choice([0, 0, 1, 2, 9, 60]), len(text))
        replacement = "".join(rng.choices(FRAGMENTS, k=rng.choice([0, 1, 1, 3, 20])))
        text = text[:start] + replacement + text[end:]
        tree.edit(text, start, end, tokenizer)
        assert (tree.characters, tree.tokens) == (len(text), len(encode(text)))


def test_editing_long_persisted_text_reencodes_only_nearby_characters(
    spark, encode, tmp_path
):
    text = support.generate_text(Random(7), 100_000)
    count_tokens(support.create_texts_df(spark, [text])).write.parquet(
        f"{tmp_path}/counted"
    )
    edits_df = create_df(
        spark, EDITS_SCHEMA, [(0, 2, 5, 5, "and "), (0, 1, 300_000, 400_000, "cut")]
    )
    [row] = apply_edits(
        attach_edits(spark.read.parquet(f"{tmp_path}/counted"), edits_df)
    ).collect()
    assert row.text == f"{text[:5]}and {text[5:300_000]}cut{text[400_000:]}"
    assert row.n_tokens == len(encode(row.text))
    assert row.reencoded_chars < 1000


def test_handles_edge_case_texts_and_edits(spark, encode):
    rows = [
        *enumerate(support.EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "no key"),
        (7, None),
    ]
    df = create_df(spark, "doc_id int, text string", rows)
    counted_df = count_tokens(support.with_conflicting_columns(df))
    assert_same_rows(
        counted_df.select("n_tokens"), [(len(encode(text)),) for _, text in rows]
    )

    edit_log = [
        (3, 1, None, None, "!"),
        (3, 1, None, None, "!"),
        (3, 2, -5, 1, None),
        (3, 2, 1, 0, "-"),
    ]
    edit_log += [
        (1, None, 9, 99, "new"),
        (7, 1, 0, 0, "was null"),
        (None, 1, 0, 0, "lost"),
    ]
    edited_df = apply_edits(
        attach_edits(counted_df, create_df(spark, EDITS_SCHEMA, edit_log))
    )
    texts = [
        {1: "new", 3: "n-e!", 7: "was null"}.get(doc_id, text) for doc_id, text in rows
    ]
    assert_same_rows(
        edited_df.select("text", "n_tokens"), [(t, len(encode(t))) for t in texts]
    )
    support.assert_conflicting_columns_preserved(edited_df)
    assert apply_edits(count_tokens(edited_df.limit(0))).isEmpty()


def test_rebuilds_missing_or_stale_token_tree(spark, encode):
    counted_df = count_tokens(support.create_texts_df(spark, ["old", "old"]))
    tree = expr("if(doc_id = 0, token_tree, NULL)")
    overrides = {"text": lit("much newer"), "token_tree": tree}
    edited_df = apply_edits(
        attach_edits(
            counted_df.withColumns(overrides), create_df(spark, EDITS_SCHEMA, [])
        )
    )
    assert_same_rows(edited_df.select("n_tokens"), [(len(encode("much newer")),)] * 2)


@pytest.mark.parametrize("edits_per_pass", [25, 1000])
def test_applies_long_edit_log_in_bounded_passes(
    spark, encode, monkeypatch, edits_per_pass
):
    rng = Random(8)
    texts = [
        support.generate_text(rng, 300),
        support.generate_text(rng, 80),
        "quiet",
        None,
    ]
    counted_df = count_tokens(
        support.with_conflicting_columns(support.create_texts_df(spark, texts))
    )
    edit_log = [(None, 0, 0, 0, "lost")] * 30
    for sequence, doc_id in enumerate([0] * 60 + [1] * 26 + [2] * 3):
        start = rng.randint(0, len(texts[doc_id]))
        replacement = rng.choice(FRAGMENTS)
        edit_log += [(doc_id, sequence, start, start + 2, replacement)] * rng.randint(
            1, 2
        )
        texts[doc_id] = texts[doc_id][:start] + replacement + texts[doc_id][start + 2 :]
    edit_counts = []

    def attach_edits_spy(*args):
        attached_df = attach_edits(*args)
        edit_counts.extend(
            len(edits or ()) for [edits] in attached_df.select("edits").collect()
        )
        return attached_df

    monkeypatch.setattr(token_counts, "attach_edits", attach_edits_spy)
    edited_df = apply_edit_log(
        counted_df, create_df(spark, EDITS_SCHEMA, edit_log[::-1]), edits_per_pass
    )
    expected = [(doc_id, text, len(encode(text))) for doc_id, text in enumerate(texts)]
    assert_same_rows(edited_df.select("doc_id", "text", "n_tokens"), expected)
    assert max(edit_counts) == min(edits_per_pass, 60)
    support.assert_conflicting_columns_preserved(edited_df)
