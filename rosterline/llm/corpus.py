"""Corpus table schemas and the train/evaluation split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}

FOLDS = 4
HELD_OUT_FOLD = 2


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{corpus_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the held-out fold, which is excluded from all training."""
    return crc32(col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
