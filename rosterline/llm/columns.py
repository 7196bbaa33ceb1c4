"""Helpers for passing input columns through an operator without name collisions."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from rosterline.functions import ColumnOrName, as_column

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def extract_words(text: ColumnOrName, pattern: str = WORD_PATTERN) -> Column:
    """Split text into an ordered array of words. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda in ``func`` uses it."""
    return transform(array(value), lambda x: func(x))[0]


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns except ``names``. Matching is case-insensitive, as in Spark."""
    excluded = {name.lower() for name in names}
    remaining = [name for name in df.columns if name.lower() not in excluded]
    return [col("`{}`".format(name.replace("`", "``"))) for name in remaining]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns.

    Using a generator makes Spark evaluate the struct once instead of inlining its expression into
    downstream filters or projections.
    """
    return explode_structs(df, array(struct))


def explode_structs(df: DataFrame, structs: Column) -> DataFrame:
    """Explode an array of structs into one row per struct, adding its fields as columns."""
    fields = inline(structs)
    return df.select(*columns_except(df, df.select(fields).columns), fields)


def pack_passthrough_columns(
    df: DataFrame, output_names: Iterable[str], **inputs: ColumnOrName
) -> DataFrame:
    """Select the aliased ``inputs`` and a ``row`` struct of all columns not in ``output_names``.

    An operator can then add intermediate columns without collisions and unpack ``row.*`` last.
    """
    input_columns = [as_column(column).alias(name) for name, column in inputs.items()]
    return df.select(
        F.struct(*columns_except(df, output_names)).alias("row"), *input_columns
    )


def hash_uniform(*keys: ColumnOrName) -> Column:
    """Hash the keys to a deterministic uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(1 << 52)
