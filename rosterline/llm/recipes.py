"""Operators configured with production settings, shared by the built-in queries and pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    crc32,
    lit,
    size,
    struct,
    try_divide,
)

from rosterline.llm.columns import evaluate_once, with_struct_fields, extract_words
from rosterline.llm.corpus import is_held_out
from rosterline.llm.language import fit_language_model, identify_languages
from rosterline.llm.mixing import mix_sources
from rosterline.llm.packing import split_into_pieces, pack_pieces
from rosterline.operators.sequences import OrderedRows

# Weights are assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MIX_MAX_EPOCHS = 2


def with_languages(documents: DataFrame) -> DataFrame:
    """Identify languages with a model trained on the documents that are not held out."""
    return identify_languages(
        documents, fit_language_model(documents.filter(~is_held_out()))
    )


def with_size_and_quality(documents: DataFrame) -> DataFrame:
    """Add ``size`` (word count) and ``quality`` (ratio of distinct words to total words)."""

    def build_metrics(words: Column) -> Column:
        word_count = size(words).cast("long")
        distinct_ratio = try_divide(size(array_distinct(words)), word_count)
        return struct(word_count.alias("size"), distinct_ratio.alias("quality"))

    return with_struct_fields(
        documents, evaluate_once(extract_words("text"), build_metrics)
    )


def assign_source_weights(documents: DataFrame) -> DataFrame:
    """Return one (source, weight) row per source, assigned in code point order with nulls last."""
    sources_df = documents.select("source").distinct()
    numbered_df = OrderedRows.sort(
        sources_df, [], [col("source").asc_nulls_last()]
    ).rows
    weight_index = col("_position") % len(SOURCE_WEIGHTS)
    return numbered_df.select(
        "source", lit(list(SOURCE_WEIGHTS))[weight_index].alias("weight")
    )


def mix_corpus(metrics_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Build a mix of 1.5 times the corpus size, sampling each document at most twice."""
    return mix_sources(metrics_df, weights_df, MIX_SHARE, MIX_MAX_EPOCHS)


def packing_layout(documents: DataFrame) -> DataFrame:
    """Return each document piece's packed position, replacing its token IDs with a checksum."""
    pieces_df = split_into_pieces(documents.select("doc_id", "text"))
    return pack_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))
