"""Exact top-k maximum inner product search.

Queries and candidates are hash-partitioned into blocks by ID, so duplicate vectors do not cause
skew. Each pair of blocks is searched in one task using a cover tree for each side, and only each
query's top k matches from that pair are passed to the final merge.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from rosterline.functions import ColumnOrName
from rosterline.llm.cover_tree import NO_SCORE, CoverTree, DualTreeSearch
from rosterline.llm.prefix_sums import get_shuffle_partitions
from rosterline.llm.workers import ship_library
from rosterline.operators.joins import join_lookup
from rosterline.operators.lanes import CROWD, find_hot_keys
from rosterline.operators.ranking import top_k_per_key

_MATCH_SCHEMA = pa.schema(
    (name, pa.int64()) for name in ("query_id", "vec_id", "score")
)


def quantize(vector: ColumnOrName, scale: int) -> Column:
    """Quantize components to ``floor(scale * x)`` for exact scores. Non-finite ones become null."""

    def quantize_component(x: Column) -> Column:
        return when(F.abs(x) < float("inf"), floor(x.cast("double") * scale))

    return transform(vector, quantize_component)


def top_k_inner_products(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_rows: int = 16_384,
    key_col: str = "vec_id",
    vector_col: str = "vector",
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's top ``k`` matches, or all if fewer.

    Both inputs need an integer key and an integer vector; other columns are ignored. Ties go to the
    smaller vec_id. With ``exclude_self``, the candidate with the same key as the query is skipped.

    Rows with a null key, vector or component are dropped. Short vectors are zero-padded. Rows are
    deduplicated by key, keeping the smallest vector. If either input is empty, so is the result.
    A task holds at most roughly ``block_rows`` rows per side, regardless of key skew.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = queries_df.sparkSession
    num_query_blocks = max(ceil(queries_df.count() / block_rows), 1)
    min_candidate_blocks = ceil(
        spark.sparkContext.defaultParallelism / num_query_blocks
    )
    block_counts = {
        "query_block": num_query_blocks,
        "candidate_block": max(
            ceil(candidates_df.count() / block_rows), min_candidate_blocks
        ),
    }

    def assign_blocks(df: DataFrame, block_col: str, other_col: str) -> DataFrame:
        replicated_df = _prepare_vectors(df, key_col, vector_col).select(
            "*",
            pmod(xxhash64("id"), lit(block_counts[block_col]))
            .cast("int")
            .alias(block_col),
            explode(sequence(lit(0), lit(block_counts[other_col] - 1))).alias(
                other_col
            ),
        )
        # Set the partition count explicitly so AQE does not coalesce partitions with small inputs.
        return replicated_df.repartition(get_shuffle_partitions(df), *block_counts)

    def search_block_pair(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not queries.num_rows or not candidates.num_rows:
            return _MATCH_SCHEMA.empty_table()
        dim = max(
            pc.max(pc.list_value_length(block["vector"])).as_py()
            for block in (queries, candidates)
        )
        query_tree = _build_cover_tree(queries, dim)
        top_k = DualTreeSearch(
            query_tree, _build_cover_tree(candidates, dim), k, exclude_self
        )
        has_score = top_k.scores != NO_SCORE
        arrays = [
            query_tree.ids[has_score.nonzero()[0]],
            top_k.ids[has_score],
            top_k.scores[has_score],
        ]
        return pa.Table.from_arrays(arrays, schema=_MATCH_SCHEMA)

    ship_library(spark)
    matches_df = (
        assign_blocks(queries_df, "query_block", "candidate_block")
        .groupBy(*block_counts)
        .cogroup(
            assign_blocks(candidates_df, "candidate_block", "query_block").groupBy(
                *block_counts
            )
        )
        .applyInArrow(search_block_pair, "query_id bigint, vec_id bigint, score bigint")
    )
    top_k_df = top_k_per_key(
        matches_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(df: DataFrame, key_col: str, vector_col: str) -> DataFrame:
    """Return (id, vector) rows without nulls, deduplicating hot keys to avoid oversized blocks."""
    vectors_df = df.select(
        col(key_col).cast("long").alias("id"),
        col(vector_col).cast("array<bigint>").alias("vector"),
    )
    valid_df = vectors_df.filter(
        col("id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    hot_keys_df = find_hot_keys(vectors_df, "id", CROWD)
    if hot_keys_df is None:
        return valid_df
    deduped_df = (
        join_lookup(valid_df, hot_keys_df, "id", "left_semi")
        .groupBy("id")
        .agg(F.min("vector"))
    )
    return join_lookup(valid_df, hot_keys_df, "id", "left_anti").union(deduped_df)


def _build_cover_tree(block: pa.Table, dim: int) -> CoverTree:
    lengths = pc.list_value_length(block["vector"]).to_numpy()
    vectors = np.zeros((block.num_rows, dim), np.int64)
    has_value = np.arange(dim) < lengths[:, None]
    vectors[has_value] = pc.list_flatten(block["vector"]).to_numpy()
    ids = block["id"].to_numpy()
    if len(np.unique(ids)) < len(ids):
        # Match Spark's array ordering, where a prefix sorts before the longer vector.
        sort_order = np.lexsort([*np.where(has_value, vectors, NO_SCORE).T[::-1], ids])
        ids, first_indices = np.unique(ids[sort_order], return_index=True)
        vectors = vectors[sort_order[first_indices]]
    return CoverTree(ids, vectors)
