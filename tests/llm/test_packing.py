"""Test that packing plans match their length histograms and that sequence packing is lossless."""

import zlib
from collections import Counter, defaultdict
from math import ceil
from random import Random

import hypothesis
import numpy as np
import pytest
from hypothesis.strategies import dictionaries, integers

from rosterline.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from rosterline.llm.pattern_fit import (
    pack_best_fit_decreasing,
    fit_patterns,
    plan_patterns,
)
from rosterline.llm.queries import packed_pieces
from tests.llm import support
from tests.support import assert_same_rows, create_df


def count_sequences(patterns):
    return sum(pattern.repeats for pattern in patterns)


def assert_contiguous_packing(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )


@hypothesis.settings(deadline=None, max_examples=60)
@hypothesis.given(dictionaries(integers(1, 24), integers(1, 10**12)))
def test_plan_matches_histogram_exactly(histogram):
    planned_counts = Counter()
    for pattern in plan_patterns(histogram, 24):
        assert 0 < pattern.used <= 24 and pattern.repeats > 0
        for length, num_pieces in pattern.runs:
            planned_counts[length] += num_pieces * pattern.repeats
    assert planned_counts == histogram


def test_planner_finds_optimal_packing_that_best_fit_misses():
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert count_sequences(pack_best_fit_decreasing([], histogram, 100)) == 11_000
    assert count_sequences(plan_patterns(histogram, 100)) == 9000


def test_pattern_fit_has_low_residual_and_padding_at_scale():
    lengths = (
        np.random.default_rng(5).lognormal(6.4, 1, 2_000_000).astype(int) % 2048 + 1
    )
    histogram = Counter(lengths.tolist())
    patterns, residual = fit_patterns(histogram, 2048)
    assert residual.total() < 0.01 * len(lengths)
    assert (
        count_sequences(pack_best_fit_decreasing(patterns, residual, 2048))
        < 1.01 * lengths.sum() / 2048
    )


def test_packing_round_trips_edge_case_and_duplicate_texts(spark, encode):
    rng = Random(6)
    texts = [
        *support.EDGE_CASE_TEXTS,
        "a<|endoftext|>b",
        " a" * 63,
        " a" * 64,
        " a" * 127,
    ]
    rows = [
        *enumerate(texts + [support.generate_text(rng, size) for size in range(40)])
    ]
    rows += [*[rows[3]] * 70, (None, "no key")]
    df = create_df(spark, "doc_id bigint, text string", rows)
    packed_df = pack_pieces(split_into_pieces(df, capacity=64), capacity=64)
    pieces = packed_df.collect()
    assert_contiguous_packing(pieces, 64)
    assert all(piece.length == 64 for piece in pieces if piece.piece)

    token_ids = {
        s.sequence_id: np.frombuffer(s.ids, "<u4")
        for s in assemble_sequences(packed_df).collect()
    }
    actual = [
        (piece.doc_id, piece.start + i, token_ids[piece.sequence_id][piece.offset + i])
        for piece in pieces
        for i in range(piece.length)
    ]
    expected = [
        (doc_id, *token)
        for doc_id, text in rows
        for token in enumerate([*encode(text), 0])
    ]
    assert_same_rows(actual, expected)
    assert_same_rows(pack_pieces(split_into_pieces(df.repartition(3), 64), 64), pieces)


def test_preserves_extra_columns_and_handles_empty_input(spark):
    df = support.with_conflicting_columns(support.create_texts_df(spark, ["a b"]))
    support.assert_conflicting_columns_preserved(
        pack_pieces(split_into_pieces(df, 8), 8)
    )
    assert pack_pieces(split_into_pieces(df.limit(0), 8), 8).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length"):
        pack_pieces(
            create_df(spark, "doc_id int, piece int, length int", [(1, 0, length)]), 8
        )


def test_sequence_count_is_within_one_percent_of_lower_bound(
    spark, medium_extract, encode
):
    documents = support.read_rows(medium_extract, "documents")
    token_ids = {
        row["doc_id"]: np.array([*encode(row["text"]), 0], "<u4") for row in documents
    }
    pieces = packed_pieces(spark, medium_extract).collect()
    assert_contiguous_packing(pieces, 2048)
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len({piece.sequence_id for piece in pieces}) <= 1.01 * ceil(
        total_tokens / 2048
    )
