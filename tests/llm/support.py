"""Helpers for small test corpora. All texts are synthetic, and some are deliberately malformed."""

import re
from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rosterline.llm.corpus import SCHEMAS
from tests.support import create_df

# Syllables for two synthetic languages.
SYLLABLES = {
    "xa": "ka ki ku ma mi na ni ta".split(),
    "xo": "ol or os el er ürg öst ed".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "12 34 !?",
    "É 𝔘ñï x\x00y 漢字\r\n\x0b",
    "x" * 70_000,
]

# Names that operators use for internal or output columns, plus two that need quoting.
CONFLICTING_COLUMNS = "row key Size rank count source_size _block _value draw slot Score node a.b `".split()


def generate_text(rng: Random, num_words: int, language: str = "xa") -> str:
    """Generate random text with one sentence of up to ten words per line."""
    generated_words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(generated_words[i : i + 10]).capitalize() + "."
        for i in range(0, num_words, 10)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    existing_columns = {name.lower() for name in df.columns}
    return df.select(
        "*",
        *[
            lit("mine").alias(n)
            for n in CONFLICTING_COLUMNS
            if n.lower() not in existing_columns
        ],
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    """Assert that conflicting columns are preserved unless an input or output uses their name."""
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    assert {name.lower() for name in CONFLICTING_COLUMNS} <= {
        name.lower() for name in df.columns
    }
    row = df.first()
    assert {row[name] for name in ("row", "key", "_block", "a.b", "`")} == {"mine"}


def read_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{table_name}.parquet")).to_pylist()


def run_corpus_sql(sql: str, folder: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.execute(sql).fetchall()
