"""Top-k selection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from rosterline.functions import ColumnOrName
from rosterline.functions.text import map_codes


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Keep the first ``k`` rows per key, numbered from 1 in ``rank_col``.

    Spark plans a row number with a constant bound as a window group limit on both sides of the
    shuffle. Each map task therefore emits at most ``k`` rows per key, regardless of skew.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= k)


def keep_first_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key, with the same map-side limit as ``top_k_per_key``.

    Null is treated as a regular key value. Nulls sort first ascending and last descending.
    """
    return top_k_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def deduplicate_by_preference(
    df: DataFrame, keys: Sequence[str], column: str, preference: Sequence[str]
) -> DataFrame:
    """Keep the row with the most preferred value per key. Unlisted values rank last, lexically."""
    ranks = {value: rank for rank, value in enumerate(preference)}
    return keep_first_per_key(
        df, keys, [map_codes(column, ranks, default=len(ranks)), column]
    )


def limit_rows(
    df: DataFrame, row_limit: int, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Apply a deterministic row limit for trial runs. A limit of zero or less keeps all rows."""
    return df.orderBy(*order_by).limit(row_limit) if row_limit > 0 else df
