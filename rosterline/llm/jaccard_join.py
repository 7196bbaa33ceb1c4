"""Exact Jaccard similarity self-join on word n-grams, with multiple prefix filters.

Under any global token ordering, the prefixes of two similar sets share a token. The join applies
this prefix filter four times:

1. Plain hash order, which needs no statistics, prunes documents that share too few tokens of a
   slightly extended prefix with other documents. In most corpora this prunes nearly all of them.
2. Document frequencies are computed for the rest. A rarest-first ordering generates candidates.
3. Two more orderings break ties between equally rare tokens differently. A candidate pair must
   also pass these filters before its sets are intersected.

Documents with identical sets form one equivalence class, which is processed once. Tokens are
64-bit hashes of n-grams.

Based on Rong et al., "Efficient and scalable processing of string similarity join", 2013, with the
positional filter of Xiao et al., "Efficient similarity joins for near duplicate detection", 2008.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    arrays_overlap,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    lit,
    log2,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from rosterline.functions.logic import all_of
from rosterline.llm.columns import pack_passthrough_columns, with_struct_fields
from rosterline.llm.shingles import fingerprint, shingle_set
from rosterline.llm.workers import Columns, make_batch_udf
from rosterline.operators.graph import label_connected_components
from rosterline.operators.joins import join_skewed, join_lookup
from rosterline.operators.lanes import SaltPlan
from rosterline.operators.ranking import keep_first_per_key
from rosterline.sources.scratch import (
    Store,
    materialize,
    materialize_counting,
    working_tables,
)

RARITY_ORDERS = 3

# The screening prefix extends the standard prefix by one token per this many tokens in the set.
TOKENS_PER_PREFIX_EXTENSION = 16

_SIZE_FILTER = "size <= other.reach AND other.size <= reach"


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold of ``percent``, over shingles of ``words`` words."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and a percent from 1 to 100."
            )

    def least_overlap(self, size: str) -> str:
        """Return SQL for the minimum overlap between a set of this size and a similar set."""
        return f"(({size}) * {self.percent}L + 99) div 100"

    def reach(self, size: str, overlap: str) -> str:
        """Return SQL for the maximum size of a set similar to one of this size, given the overlap."""
        return f"({overlap}) * {100 + self.percent}L div {self.percent} - {size}"

    def screening_prefix(self, size: int) -> int:
        """Return the screening prefix length: the standard prefix length plus its extension."""
        return (
            size * (100 - self.percent) // 100 + 1 + size // TOKENS_PER_PREFIX_EXTENSION
        )


@dataclass(frozen=True)
class JaccardJoin:
    """A materialized index for finding similar pairs and their connected components.

    ``members`` has one row per document: doc_id, its input row count ``n_rows``, ``n_shingles``,
    and ``class_id``, the smallest doc_id with an identical shingle set.
    """

    similarity: Similarity
    members: DataFrame
    profiles: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        similarity: Similarity = Similarity(),
        key: str = "doc_id",
        text: str = "text",
    ) -> Self:
        """Build the index from each document's full text, ignoring other columns.

        A text that is null or has no words has an empty set and matches nothing. Rows with a null
        key are dropped. Rows that share a key count as one document; if their sets differ, the one
        with the smallest fingerprint is used. Empty input produces empty results.
        """
        texts = df.select(col(key).alias("doc_id"), col(text).alias("text"))
        texts = texts.filter("doc_id IS NOT NULL")
        with working_tables(df.sparkSession) as store:
            prefixes = store(_shingle_texts(texts, similarity, whole=False))
            members = materialize(_group_by_fingerprint(prefixes))
            candidates, counts = materialize_counting(
                _screen_candidates(prefixes, members, similarity, store),
                repeated=col("repeated"),
            )
        with working_tables(df.sparkSession) as store:
            sets = _shingle_texts(
                join_lookup(texts, candidates, "doc_id", "inner"),
                similarity,
                whole=True,
            )
            sets = store(
                sets.filter("fingerprint = wanted").drop("fingerprint", "wanted")
            )
            if counts["repeated"]:
                sets = sets.filter("NOT repeated").union(
                    store(sets.filter("repeated").distinct())
                )
            profiles = materialize(_profiles(sets, similarity))
        return cls(similarity, members.drop("fingerprint"), profiles)

    def links(self) -> DataFrame:
        """Return every pair a < b of similar classes, with its ``overlap`` and ``jaccard``.

        A near-duplicate cluster has quadratically many pairs. ``components`` avoids generating them.
        """
        postings = self._postings().withColumn("label", col("node"))
        with working_tables(postings.sparkSession) as store:
            return materialize(
                self._verified(_pairs_across_labels(postings, store), store)
            )

    def components(self) -> DataFrame:
        """Return ``members`` with ``component_id``, the smallest doc_id in the connected component.

        Each class is first compared only with the pivot of each of its prefix tokens, which
        connects a near-duplicate cluster in linear time. A second pass verifies all remaining
        candidate pairs that span two components, so no edge that affects the result is missed.
        """
        nodes = self.profiles.select("node")
        postings = self._postings()
        with working_tables(nodes.sparkSession) as store:

            def label_nodes(edges: DataFrame) -> DataFrame:
                clusters = label_connected_components(nodes, edges)
                return materialize(
                    clusters.select("node", col("cluster_id").alias("label"))
                )

            labels = label_nodes(self._verified(_pairs_with_pivots(postings), store))
            remaining_pairs = _pairs_across_labels(
                join_lookup(postings, labels, "node"), store
            )
            cross_component_edges = store(
                self._verified(remaining_pairs, store).select("a", "b")
            )
            if not cross_component_edges.isEmpty():
                labels = label_nodes(cross_component_edges.union(labels))
        joined = join_lookup(
            self.members, labels.withColumnRenamed("node", "class_id"), "class_id"
        )
        component_id = coalesce("label", "class_id").alias("component_id")
        return joined.select(*self.members.columns, component_id)

    def _postings(self) -> DataFrame:
        """Build the inverted index, with one row per class and token of its first prefix.

        ``reach`` is the maximum size of a similar set if this is their first common token.
        """
        exploded = self.profiles.selectExpr(
            "node", "size", "n_shared", "posexplode(prefix_0)"
        )
        max_match_size = self.similarity.reach("size", "n_shared - pos")
        return exploded.selectExpr(
            "col AS token", "node", "size", f"{max_match_size} AS reach"
        )

    def _verified(self, pairs: DataFrame, store: Store) -> DataFrame:
        """Return the pairs that pass the remaining prefix filters and meet the Jaccard threshold."""
        endpoints = store(
            pairs.distinct().selectExpr("a", "b", "explode(array(a, b)) AS node")
        )
        prefix_cols = [f"prefix_{order}" for order in range(1, RARITY_ORDERS)]
        profile_pairs = (
            join_lookup(self.profiles, endpoints, "node", "inner")
            .groupBy("a", "b")
            .agg(collect_list(struct("size", "shared", *prefix_cols)).alias("both"))
            .selectExpr("a", "b", "both[0] AS x", "both[1] AS y")
        )
        filters = all_of(
            arrays_overlap(f"x.{prefix}", f"y.{prefix}") for prefix in prefix_cols
        )
        overlap = F.size(array_intersect("x.shared", "y.shared")).alias("overlap")
        compared = with_struct_fields(profile_pairs.filter(filters), struct(overlap))
        return compared.filter(
            f"y.size <= {self.similarity.reach('x.size', 'overlap')}"
        ).selectExpr(
            "a", "b", "overlap", "overlap / (x.size + y.size - overlap) AS jaccard"
        )


def drop_near_duplicates(
    df: DataFrame,
    similarity: Similarity = Similarity(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest key in each connected component.

    If several rows share that key, only one is kept. Rows with a null key or no words match nothing
    and are kept. The input is read again, so ``df`` must be deterministic.
    """
    components = JaccardJoin.of(df, similarity, key, text).components()
    duplicates = components.filter("doc_id <> component_id OR n_rows > 1")
    duplicates = duplicates.selectExpr("doc_id", "doc_id = component_id AS stays")
    duplicates, counts = materialize_counting(duplicates, repeated=col("stays"))

    rows = join_lookup(
        pack_passthrough_columns(df, [], doc_id=key, digest=xxhash64(text)),
        duplicates,
        "doc_id",
    )
    deduped = rows.filter("stays IS NULL")
    if counts["repeated"]:
        deduped = deduped.union(
            keep_first_per_key(rows.filter("stays"), ["doc_id"], ["digest"])
        )
    return deduped.select("row.*")


def _shingle_texts(texts: DataFrame, similarity: Similarity, whole: bool) -> DataFrame:
    """Replace the text with its shingle set's size, fingerprint and tokens.

    Unless ``whole`` is set, the tokens are truncated to the screening prefix.
    """

    def shingle_batch(batch: Sequence[str | None]) -> Columns:
        sets = [shingle_set(text, similarity.words) for text in batch]
        tokens = (
            sets if whole else [s[: similarity.screening_prefix(len(s))] for s in sets]
        )
        return {
            "size": map(len, sets),
            "fingerprint": map(fingerprint, sets),
            "tokens": tokens,
        }

    schema = "size bigint, fingerprint binary, tokens array<bigint>"
    shingle_struct = make_batch_udf(texts.sparkSession, shingle_batch, schema)("text")
    return with_struct_fields(texts, shingle_struct).drop("text")


def _group_by_fingerprint(prefixes: DataFrame) -> DataFrame:
    documents = (
        prefixes.groupBy("doc_id")
        .agg(
            count("*").alias("n_rows"),
            F.min(struct("fingerprint", "size")).alias("own"),
        )
        .selectExpr("doc_id", "n_rows", "own.size AS n_shingles", "own.fingerprint")
    )
    representatives = documents.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first")
    )
    return join_skewed(documents, representatives, "fingerprint").selectExpr(
        *documents.columns, "if(n_shingles > 0, first, doc_id) AS class_id"
    )


def _screen_candidates(
    prefixes: DataFrame, members: DataFrame, similarity: Similarity, store: Store
) -> DataFrame:
    """Return the doc_id, ``wanted`` fingerprint and ``repeated`` flag of each candidate class.

    If the prefixes of two similar sets are each extended by e tokens, they share at least e + 1
    tokens. The other set's e is unknown, so it is bounded using that set's minimum size.
    """
    duplicate_ids = store(members.filter("doc_id <> class_id").select("doc_id"))
    tokens = join_lookup(prefixes, duplicate_ids, "doc_id", "left_anti").select(
        "doc_id", explode("tokens").alias("token")
    )
    doc_freqs = tokens.groupBy("token").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("n")
    )
    singleton_counts = (
        doc_freqs.filter("n = 1").groupBy("doc_id").agg(count("*").alias("alone"))
    )

    min_overlap = similarity.least_overlap("n_shingles")
    prefix_len = f"least(n_shingles, n_shingles - {min_overlap} + 1 + n_shingles div {TOKENS_PER_PREFIX_EXTENSION})"
    return (
        members.filter("doc_id = class_id")
        .join(singleton_counts, "doc_id", "left")
        .filter(
            f"{prefix_len} - coalesce(alone, 0) > {min_overlap} div {TOKENS_PER_PREFIX_EXTENSION} OR n_rows > 1"
        )
        .selectExpr("doc_id", "fingerprint AS wanted", "n_rows > 1 AS repeated")
    )


def _profiles(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return shared tokens and per-ordering prefixes for classes with enough shared tokens to match.

    Tokens unique to one class sort first in every ordering, so they are only counted. The rest are
    sorted by log2 frequency bucket, then by a hash seeded separately for each ordering.
    """
    tokens = sets.selectExpr("doc_id AS node", "explode(tokens) AS token")
    freq_buckets = tokens.groupBy("token").count().filter("count > 1")
    freq_buckets = freq_buckets.select(
        "token", log2("count").cast("tinyint").alias("level")
    )
    ranked = (
        join_skewed(tokens, freq_buckets, "token")
        .repartition("node")
        .groupBy("node", "level")
        .agg(collect_list("token").alias("tokens"))
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("level", "tokens")))["tokens"].alias(
                "levels"
            )
        )
        .join(sets.selectExpr("doc_id AS node", "size"), "node")
        .withColumn("shared", flatten("levels"))
        .withColumn("n_shared", F.size("shared"))
    )
    prefix_len = expr(f"n_shared - {similarity.least_overlap('size')} + 1").cast("int")

    def build_prefix(order: int) -> Column:
        def sort_by_hash(bucket: Column) -> Column:
            hashes = transform(bucket, lambda token: xxhash64(lit(order), token))
            return sort_array(arrays_zip(hashes.alias("lot"), bucket.alias("token")))[
                "token"
            ]

        def extend_prefix(acc: Column, bucket: Column) -> Column:
            extended = F.slice(concat(acc, sort_by_hash(bucket)), 1, prefix_len)
            return when(F.size(acc) < prefix_len, extended).otherwise(acc)

        return aggregate("levels", array().cast("array<bigint>"), extend_prefix)

    prefixes = [
        build_prefix(order).alias(f"prefix_{order}") for order in range(RARITY_ORDERS)
    ]
    return ranked.filter(prefix_len > 0).select(
        "node", "size", "n_shared", "shared", *prefixes
    )


def _pivot_posting(*fields: str) -> Column:
    """Select a token's pivot: the posting with the highest ratio of ``reach`` to ``size``."""
    return F.max(struct((col("reach") / col("size")).alias("slack"), *fields))


def _filter_candidate_pairs(joined: DataFrame) -> DataFrame:
    """Return the (posting, ``other``) node pairs that pass the length and positional filters."""
    candidates = joined.filter(f"node <> other.node AND {_SIZE_FILTER}")
    return candidates.selectExpr(
        "least(node, other.node) AS a", "greatest(node, other.node) AS b"
    )


def _pairs_with_pivots(postings: DataFrame) -> DataFrame:
    pivots = postings.groupBy("token").agg(
        _pivot_posting("node", "size", "reach").alias("other")
    )
    return _filter_candidate_pairs(join_skewed(postings, pivots, "token"))


def _pairs_across_labels(postings: DataFrame, store: Store) -> DataFrame:
    """Return all candidate pairs whose labels differ.

    A token's main label is that of its pivot. Only postings with a different label probe for
    matches, so members of a large component are never paired with each other. Probes only target
    (token, size) buckets that pass the size filter, and skewed buckets are salted across tasks.
    """
    token_stats = postings.groupBy("token").agg(
        _pivot_posting("label")["label"].alias("main"),
        (F.min("label") != F.max("label")).alias("mixed"),
        F.min("size").alias("smallest"),
    )
    candidates = join_skewed(postings, token_stats.filter("mixed"), "token").filter(
        "smallest <= reach"
    )
    bucket_key = struct("token", "size").alias("cell")
    candidates = store(candidates.select(*postings.columns, "main")).select(
        "*", bucket_key
    )

    buckets = candidates.groupBy("token", "size").agg(F.max("reach").alias("reach"))
    probe_postings = candidates.filter("label <> main").select(
        "token", struct("node", "size", "reach", "label").alias("other")
    )
    probes = store(
        join_skewed(probe_postings, buckets, "token")
        .filter(_SIZE_FILTER)
        .select(bucket_key, "other")
    )
    joined = SaltPlan.of(candidates, "cell", probes).join(
        candidates, probes, how="inner"
    )
    return _filter_candidate_pairs(joined.filter("label = main OR label < other.label"))
