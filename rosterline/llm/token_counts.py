"""Maintain exact token counts incrementally as documents are edited.

A document is split into leaves of a few hundred characters at pre-token boundaries: where a space
or line feed follows a non-whitespace character. A segment tree over the leaves sums their character
and token counts. An edit locates the affected leaves by character offset, re-encodes only those
leaves, and updates their ancestors.
"""

import re
from collections.abc import Mapping, Sequence
from math import ceil
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, sort_array, struct

from rosterline.functions import ColumnOrName
from rosterline.llm.columns import pack_passthrough_columns, with_struct_fields
from rosterline.llm.tokens import Tokenizer, broadcast_tokenizer
from rosterline.llm.workers import Columns, make_batch_udf
from rosterline.operators.joins import join_skewed, join_lookup
from rosterline.operators.lanes import find_hot_keys
from rosterline.operators.sequences import OrderedRows
from rosterline.sources.scratch import materialize, working_tables

LEAF_CHARS = 256

# Leaves may grow to this size before the tree is rebuilt with more leaves.
MAX_LEAF_CHARS = 4 * LEAF_CHARS

EDIT_FIELDS = ("sequence", "start", "end", "replacement")

_BOUNDARY = re.compile(r"(?<=\S)[ \n]")


class TokenTree:
    """Segment tree of (characters, tokens) sums. The root is 1; n has children 2n and 2n + 1."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums

    @classmethod
    def over(cls, leaves: np.ndarray) -> Self:
        """Build a tree from leaf counts, padded with empty leaves to a power of two."""
        width = 1 << (len(leaves) - 1).bit_length()
        sums = np.zeros((2 * width, 2), "<i4")
        sums[width : width + len(leaves)] = leaves
        while width > 1:
            level = sums[width : 2 * width]
            sums[width // 2 : width] = level[::2] + level[1::2]
            width //= 2
        return cls(sums)

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        return cls(np.frombuffer(data, "<i4").reshape(-1, 2).copy())

    @property
    def tokens(self) -> int:
        return self.sums.item(1, 1)

    @property
    def characters(self) -> int:
        return self.sums.item(1, 0)

    def edit(self, edited: str, start: int, end: int, tokenizer: Tokenizer) -> int:
        """Update the tree for ``edited``, the text after replacing the old range [start, end).

        The range is widened by one character on each side, because a boundary depends on both
        adjacent characters. Returns the number of re-encoded characters.
        """
        first, region_start, _ = self._leaf_at(start - 1)
        last, _, region_end = self._leaf_at(end)
        region = edited[region_start : region_end + len(edited) - self.characters]
        leaf_chars = ceil(len(region) / (last - first + 1))
        if leaf_chars <= MAX_LEAF_CHARS:
            self._replace(
                first, last, compute_leaf_counts(region, tokenizer, leaf_chars)
            )
        else:
            before = self.sums[len(self.sums) // 2 : first]
            after = self.sums[last + 1 :]
            leaves = np.vstack([before, compute_leaf_counts(region, tokenizer), after])
            self.sums = self.over(leaves[leaves[:, 0] > 0]).sums
        return len(region)

    def _leaf_at(self, offset: int) -> tuple[int, int, int]:
        """Return (node, start, end) of the leaf containing ``offset``, clamped to the text."""
        offset = max(min(offset, self.characters - 1), 0)
        node, start = 1, 0
        while 2 * node < len(self.sums):
            node *= 2
            if offset >= start + self.sums.item(node, 0):
                start += self.sums.item(node, 0)
                node += 1
        return node, start, start + self.sums.item(node, 0)

    def _replace(self, first: int, last: int, leaves: np.ndarray) -> None:
        self.sums[first : last + 1] = 0
        self.sums[first : first + len(leaves)] = leaves
        while first > 1:
            first, last = first // 2, last // 2
            children = self.sums[2 * first : 2 * last + 2]
            self.sums[first : last + 1] = children[::2] + children[1::2]


def compute_leaf_counts(
    text: str, tokenizer: Tokenizer, leaf_chars: int = 0
) -> np.ndarray:
    """Encode a text once and return the (characters, tokens) counts of each leaf."""
    boundaries = [0]
    while match := _BOUNDARY.search(text, boundaries[-1] + max(leaf_chars, LEAF_CHARS)):
        boundaries.append(match.start())
    boundaries.append(len(text))
    token_ends = tokenizer.characters_begun.take(tokenizer.encode(text)).cumsum()
    totals = np.array([boundaries, token_ends.searchsorted(boundaries, side="right")]).T
    return totals[1:] - totals[:-1]


def count_tokens(
    df: DataFrame, tokenizer_path: str | None = None, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` and the ``token_tree`` column required by ``apply_edits``.

    Null or empty text has 0 tokens. A tree is about a tenth of the size of its text. Rows are
    processed independently without a shuffle, so duplicate rows get identical results and empty
    input gives empty output.
    """
    tokenizer = broadcast_tokenizer(df.sparkSession, tokenizer_path)

    def build_trees(texts: Sequence[str | None]) -> Columns:
        return _trees_to_columns(
            [
                TokenTree.over(compute_leaf_counts(t or "", tokenizer.value))
                for t in texts
            ]
        )

    schema = "n_tokens bigint, token_tree binary"
    return with_struct_fields(
        df, make_batch_udf(df.sparkSession, build_trees, schema)(text)
    )


def apply_edit_log(
    df: DataFrame,
    edit_log: DataFrame,
    edits_per_pass: int = 100_000,
    tokenizer_path: str | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Run ``attach_edits`` and then ``apply_edits`` on an edit log that may be skewed.

    No row holds more than ``edits_per_pass`` edits at once. Each edit depends on the previous one,
    so documents with more edits (hot keys) are processed in materialized passes that read only
    those documents. Nulls, ties, duplicates and empty input are handled as in those two functions.
    """
    if edits_per_pass < 1:
        raise ValueError("A pass must take at least one edit.")
    result_columns = ("n_tokens", "token_tree", "reencoded_chars")
    docs = pack_passthrough_columns(
        df, [text, *result_columns], key=key, text=text, token_tree="token_tree"
    )
    docs = docs.withColumn("reencoded_chars", lit(0))
    edits = edit_log.select(col(key).alias("key"), *EDIT_FIELDS)

    def apply_pass(documents: DataFrame, edit_batch: DataFrame) -> DataFrame:
        before = documents.withColumnRenamed("reencoded_chars", "spent")
        after = apply_edits(
            attach_edits(before, edit_batch, "key"), tokenizer_path=tokenizer_path
        )
        total_reencoded = "spent + reencoded_chars AS reencoded_chars"
        return after.selectExpr(
            "row", "key", "text", "n_tokens", "token_tree", total_reencoded
        )

    hot_keys = find_hot_keys(edits, "key", edits_per_pass)
    if hot_keys is None:
        edited = apply_pass(docs, edits)
    else:
        hot_docs, hot_edits = (
            join_lookup(table, hot_keys, "key", "left_semi") for table in (docs, edits)
        )
        ordered = OrderedRows.sort(hot_edits.distinct(), ["key"], EDIT_FIELDS)
        with working_tables(df.sparkSession) as store:
            numbered = store(ordered.with_running_count("number", lit(True)).rows)
            [max_edits] = numbered.agg(F.max("number")).first()
            for offset in range(0, max_edits, edits_per_pass):
                edit_batch = numbered.filter(
                    col("number").between(offset + 1, offset + edits_per_pass)
                )
                hot_docs = store(apply_pass(hot_docs, edit_batch))
            hot_result = materialize(hot_docs)
        cold_result = apply_pass(
            *[
                join_lookup(table, hot_keys, "key", "left_anti")
                for table in (docs, edits)
            ]
        )
        edited = cold_result.union(hot_result)
    return edited.select("row.*", col("text").alias(text), *result_columns)


def attach_edits(df: DataFrame, edits: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add an ``edits`` array column from a log of (key, sequence, start, end, replacement) rows.

    Log rows are deduplicated, and sequence ties are broken by position. Null keys never match.
    A document's edits must fit in one row; use ``apply_edit_log`` for logs of any length.
    """
    edit = struct(*EDIT_FIELDS)
    edits_by_key = edits.groupBy(col(key).alias("key")).agg(
        sort_array(collect_set(edit))
    )
    docs = pack_passthrough_columns(df, ["edits"], key=key)
    return join_skewed(docs, edits_by_key.toDF("key", "edits"), "key", "left").select(
        "row.*", "edits"
    )


def apply_edits(
    df: DataFrame,
    edits: ColumnOrName = "edits",
    tokenizer_path: str | None = None,
    text: str = "text",
) -> DataFrame:
    """Apply edits to the text, update ``n_tokens`` and ``token_tree``, and add ``reencoded_chars``.

    Edits are applied in order. Each replaces the range [``start``, ``end``) with ``replacement``,
    using zero-based offsets into the current text, clamped to its bounds. A null start means the
    end of the text, an end that is null or before the start deletes nothing, and a null replacement
    inserts nothing. Null text is edited as an empty string, and stays null if it has no edits.
    The tree is rebuilt if it is null or its character count does not match the text.
    """
    tokenizer = broadcast_tokenizer(df.sparkSession, tokenizer_path)

    def apply_to_batch(*columns: Sequence) -> Columns:
        rows = [_apply_text_edits(*row, tokenizer.value) for row in zip(*columns)]
        texts, trees, reencoded_chars = (
            [row[field] for row in rows] for field in range(3)
        )
        return {
            text: texts,
            "reencoded_chars": reencoded_chars,
            **_trees_to_columns(trees),
        }

    schema = (
        f"`{text}` string, n_tokens bigint, token_tree binary, reencoded_chars bigint"
    )
    result = make_batch_udf(df.sparkSession, apply_to_batch, schema)(
        text, "token_tree", edits
    )
    return with_struct_fields(df, result)


def _apply_text_edits(
    text: str | None,
    tree_bytes: bytes | None,
    edits: Sequence[Mapping] | None,
    tokenizer: Tokenizer,
) -> tuple[str | None, TokenTree, int]:
    body, reencoded_chars = text or "", 0
    tree = TokenTree.from_bytes(tree_bytes) if tree_bytes else None
    if tree is None or tree.characters != len(body):
        tree = TokenTree.over(compute_leaf_counts(body, tokenizer))
        reencoded_chars = len(body)
    for edit in filter(None, edits or ()):
        start = (
            len(body)
            if edit["start"] is None
            else min(max(edit["start"], 0), len(body))
        )
        end = min(max(edit["end"] or 0, start), len(body))
        text = body = body[:start] + (edit["replacement"] or "") + body[end:]
        reencoded_chars += tree.edit(body, start, end, tokenizer)
    return text, tree, reencoded_chars


def _trees_to_columns(trees: Sequence[TokenTree]) -> Columns:
    return {
        "n_tokens": [tree.tokens for tree in trees],
        "token_tree": [tree.sums.tobytes() for tree in trees],
    }
