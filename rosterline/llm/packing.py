"""Pack tokenized documents into fixed-length training sequences with little padding.

The packing plan is built from the histogram of piece lengths, which has one entry per length. It
assigns a slot to the n-th piece of each length, so placement takes one ranking and one small join.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
)

from rosterline.functions import ColumnOrName
from rosterline.llm.columns import pack_passthrough_columns, explode_structs
from rosterline.llm.pattern_fit import Pattern, plan_patterns
from rosterline.llm.prefix_sums import with_shuffled_rank
from rosterline.llm.tokens import broadcast_tokenizer
from rosterline.llm.workers import make_batch_udf
from rosterline.sources.scratch import materialize

SEQUENCE_TOKENS = 2048

_PIECES_SCHEMA = "pieces array<struct<piece:int,start:bigint,length:bigint,ids:binary>>"
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def split_into_pieces(
    df: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
    tokenizer_path: str | None = None,
    text: str = "text",
) -> DataFrame:
    """Tokenize each text into one row per piece: ``piece``, ``start``, ``length`` and ``ids``.

    ``eos_token_id`` is appended to every document, so a null or empty text yields one piece of
    length 1. Only documents longer than ``capacity`` are split, with the short piece first. ``ids``
    holds little-endian unsigned 32-bit integers. The text column is dropped.
    """
    tokenizer = broadcast_tokenizer(df.sparkSession, tokenizer_path)

    def split_document(document: str | None) -> list[tuple]:
        ids = np.append(tokenizer.value.encode(document or ""), eos_token_id).astype(
            "<u4"
        )
        bounds = [0, *range(len(ids), 0, -capacity)[::-1]]
        return [
            (i, start, end - start, ids[start:end].tobytes())
            for i, (start, end) in enumerate(pairwise(bounds))
        ]

    split_udf = make_batch_udf(
        df.sparkSession,
        lambda texts: {"pieces": map(split_document, texts)},
        _PIECES_SCHEMA,
    )
    return explode_structs(df, split_udf(text)["pieces"]).drop(text)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    key: Sequence[ColumnOrName] = ("doc_id", "piece"),
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` in that sequence, both contiguous from 0.

    Every row is placed exactly once, including duplicates and rows with null keys. Pieces of equal
    ``length`` are ordered by a hash of the key, so the result is deterministic. Raises ValueError
    if a length is null or outside 1 to ``capacity``. Empty input produces empty output.
    """
    output_cols = ("sequence_id", "offset")
    rows = materialize(
        pack_passthrough_columns(pieces, output_cols, length="length", key=struct(*key))
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )

    plan = [
        dict(zip(_SLOT_COLUMNS, slot))
        for slot in _generate_slots(plan_patterns(histogram, capacity))
    ]
    table = pa.Table.from_pylist(
        plan, pa.schema((name, pa.int64()) for name in _SLOT_COLUMNS)
    )
    slots = broadcast(pieces.sparkSession.createDataFrame(table))

    ranked = with_shuffled_rank(rows, "rank", "length", "key")
    assigned = ranked.join(slots, "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and piece ``lengths`` for attention masks."""
    pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces")
    ids = aggregate(col("pieces.ids"), lit(b""), lambda acc, x: concat(acc, x))
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.withColumns({"ids": ids, "lengths": col("pieces.length")}).drop(
        "pieces"
    )


def _generate_slots(patterns: Sequence[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield one slot per run of each pattern, with the next rank range for its piece length.

    The number of slots scales with the sequence length, not the corpus size.
    """
    next_rank: Counter = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, n_pieces in pattern.runs:
            first_rank = next_rank[length]
            next_rank[length] += n_pieces * pattern.repeats
            yield length, first_rank, next_rank[length], n_pieces, sequence_id, offset
            offset += length * n_pieces
        sequence_id += pattern.repeats
