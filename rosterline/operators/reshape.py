"""Helpers to union, explode, unpivot and aggregate rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from rosterline.functions.logic import any_of


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator column that emits ``rows`` of columns or literals for each input row."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in row.items()]) for row in rows
    ]
    return inline(array(*structs))


def constant_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame of literal rows, such as report lines shown even when they are 0."""
    return spark.range(0, 1, 1, 1).select(explode_rows(rows))


def explode_variants(
    df: DataFrame,
    variants: Sequence[Mapping[str, object]],
    conditions: Sequence[Column] | None = None,
) -> DataFrame:
    """Emit each row once per variant, adding that variant's columns, with one scan and no join.

    With ``conditions``, a row is emitted only for the variants whose condition it matches. Rows
    that match none are filtered out first to allow predicate pushdown.
    """
    if conditions is not None:
        df = df.filter(any_of(conditions))
    if len(variants) == 1:
        return df.withColumns({name: lit(value) for name, value in variants[0].items()})
    if conditions is None:
        return df.select("*", explode_rows(variants))
    flagged = [
        {**variant, "_wanted": condition}
        for variant, condition in zip(variants, conditions)
    ]
    return df.select("*", explode_rows(flagged)).filter("_wanted").drop("_wanted")


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], **labels: object
) -> DataFrame:
    """Unpivot columns of the same type into (labels..., column_name, value) rows, keeping nulls."""
    labelled = df.select(
        *[lit(value).alias(name) for name, value in labels.items()], *columns
    )
    return labelled.unpivot(list(labels), list(columns), "column_name", "value")


def max_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key with the maximum of each non-key column, ignoring nulls."""
    value_cols = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*[F.max(name).alias(name) for name in value_cols])


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that appear in more than one row, with their ``count``."""
    return df.groupBy(*keys).count().filter(col("count") > 1)


def count_table_rows(
    tables: Mapping[str, DataFrame], name_col: str, count_col: str
) -> DataFrame:
    """Return one row per table with its name and row count, including empty tables."""
    return union_all(
        table.agg(lit(name).alias(name_col), count("*").alias(count_col))
        for name, table in tables.items()
    )


def align_versions(
    old: DataFrame, new: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Align two versions of a table by key, using null-safe equality.

    Each key gets ``before`` and ``after`` structs of ``columns``, null where the key is absent.
    """
    row = struct(*columns)
    sides = [
        old.select(*keys, row.alias("before")),
        new.select(*keys, row.alias("after")),
    ]
    return max_per_key(union_all(sides), keys)
