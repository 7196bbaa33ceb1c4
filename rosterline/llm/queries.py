"""Queries that run each operator with production settings on a full table in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    greatest,
    lit,
    octet_length,
    size,
)

from rosterline.llm import recipes
from rosterline.llm.corpus import is_held_out, read_table
from rosterline.llm.jaccard_join import JaccardJoin, Similarity
from rosterline.llm.quality import score_quality, add_text_metrics
from rosterline.llm.search import quantize, top_k_inner_products
from rosterline.llm.sharding import assign_shards, build_uniform_layout, place
from rosterline.llm.toxicity import fit_toxicity_model, score_toxicity
from rosterline.sources.scratch import materialize

SHARDS = 40
SHARD_TREE = {"regions": 3, "racks": 4, "shards": 4}
RECORD_OVERHEAD_BYTES = 16

NEAR_DUPLICATE_SIMILARITY = Similarity(words=4, percent=85)
TOXICITY_THRESHOLD = 0.3

VECTOR_SCALE = 256
QUERY_STRIDE = 50
NEIGHBOURS = 5


def document_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's shard and slot with 40 shards, and its shard after scaling to 41."""
    text = coalesce("text", lit(""))
    documents = read_table(spark, corpus_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    new_placement = place("doc_id", build_uniform_layout(SHARDS + 1, **SHARD_TREE))
    return assign_shards(documents, build_uniform_layout(SHARDS, **SHARD_TREE)).select(
        *documents.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        new_placement["shard"].alias("grown_shard"),
        "region",
        "rack",
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's predicted language and number of language switches."""
    predictions_df = recipes.with_languages(read_table(spark, corpus_dir, "documents"))
    switch_count = greatest(size("spans") - 1, lit(0)).alias("n_switches")
    held_out = is_held_out().alias("held_out")
    return predictions_df.select("doc_id", held_out, "lang_pred", "score", switch_count)


def similar_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's connected component in the near-duplicate graph.

    Documents are linked if their four-word shingles have a Jaccard similarity of at least 85%.
    """
    components_df = JaccardJoin.of(
        read_table(spark, corpus_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    ).components()
    return components_df.select("doc_id", "n_shingles", "component_id")


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix of 150% of the corpus."""
    documents = read_table(spark, corpus_dir, "documents").select(
        "doc_id", "source", "text"
    )
    metrics_df = materialize(recipes.with_size_and_quality(documents).drop("text"))
    mixed_df = recipes.mix_corpus(metrics_df, recipes.assign_source_weights(metrics_df))
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text metrics, quality probability and filter result."""
    documents = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored_df = score_quality(add_text_metrics(documents).drop("text"))
    return scored_df.select("doc_id", *metric_cols, "base_failed", "kept", "quality")


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document piece's sequence and offset after packing into 2,048-token sequences."""
    return recipes.packing_layout(read_table(spark, corpus_dir, "documents"))


def document_toxicity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity score, using a lexicon learned from the labels."""
    documents = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    model = fit_toxicity_model(
        documents, read_table(spark, corpus_dir, "labels").filter(~is_held_out())
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("hits").alias("n_hits"),
    )


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top five other vectors by quantized inner product for every 50th vector."""
    vectors_df = read_table(spark, corpus_dir, "embeddings").select(
        "vec_id", quantize("embedding", VECTOR_SCALE).alias("vector")
    )
    queries_df = vectors_df.filter(col("vec_id") % QUERY_STRIDE == 0)
    return top_k_inner_products(queries_df, vectors_df, NEIGHBOURS)
