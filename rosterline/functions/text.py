"""Text cleaning. Only U+0020 counts as a space, and lengths are in code points."""

from collections.abc import Collection, Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    size,
    split,
    translate,
    trim,
    try_element_at,
    when,
)

from rosterline.codes import OUTBOUND_PHONE_WIDTH
from rosterline.functions import ColumnOrName, as_column

# The fields of a delimited insurer name, "carrier_code_scope", with their widths.
CARRIER_PARTS = {"carrier_name": 107, "carrier_code": 4, "coverage_scope_code": 4}
MAX_CARRIER_PIECES = 4


def clean_text(column: ColumnOrName, placeholders: Collection[str] = ()) -> Column:
    """Trim surrounding spaces, then convert empty strings and placeholders to null."""
    trimmed = trim(column)
    return when(
        ~trimmed.isin("", *placeholders) if placeholders else trimmed != "", trimmed
    )


def truncate_text(column: ColumnOrName, width: int) -> Column:
    """Truncate text to fit a fixed-width field, without trimming it."""
    return as_column(column).substr(1, width)


def null_unless_length(column: ColumnOrName, length: int) -> Column:
    """Return the trimmed text if it has exactly this length, else null."""
    trimmed = trim(column)
    return when(F.length(trimmed) == length, trimmed)


def with_default(*columns: ColumnOrName, default: object) -> Column:
    """Coalesce the columns, falling back to a literal default."""
    return coalesce(*columns, lit(default))


def map_codes(
    column: ColumnOrName, mapping: Mapping[str, object], default: object = None
) -> Column:
    """Map codes to values, using the default for null or unmapped codes."""
    mapped = lit(default)
    for code, value in reversed(list(mapping.items())):
        mapped = when(as_column(column) == code, value).otherwise(mapped)
    return mapped


def fold_ascii_case(column: ColumnOrName) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged."""
    return translate(column, ascii_uppercase, ascii_lowercase)


def text_is_true(column: ColumnOrName) -> Column:
    """Check whether the text equals TRUE, ignoring case. Never returns null."""
    return as_column(column).rlike(r"(?i)\Atrue\z").eqNullSafe(True)


def is_listed(column: ColumnOrName, values: Collection[str]) -> Column:
    """Check for an exact match in ``values``. Never null, and supports predicate pushdown."""
    column = as_column(column)
    return column.isNotNull() & column.isin(*values) if values else lit(False)


def split_list(column: ColumnOrName) -> Column:
    """Split a comma-separated list after removing all spaces. Empty items are kept."""
    return split(translate(column, " ", ""), ",")


def format_phone(area_code: ColumnOrName, number: ColumnOrName) -> Column:
    """Build the outbound phone number; null if either part is null."""
    return truncate_text(concat(area_code, number), OUTBOUND_PHONE_WIDTH)


def carrier_pieces(column: ColumnOrName) -> Column:
    """Split a delimited insurer name into tokens on both underscores and dots."""
    return split(column, "[_.]")


def split_carrier(column: ColumnOrName) -> list[Column]:
    """Parse a delimited insurer name into the columns named in ``CARRIER_PARTS``.

    Tokens are indexed from the right. A missing or empty token becomes null. If there are too
    many tokens, every column is null, because the mapping of tokens to fields is ambiguous.
    """
    tokens = carrier_pieces(column)
    is_parseable = size(tokens) <= MAX_CARRIER_PIECES
    fields = []
    for position, (name, width) in enumerate(
        CARRIER_PARTS.items(), start=-len(CARRIER_PARTS)
    ):
        token = try_element_at(tokens, lit(position))
        fields.append(
            when(is_parseable & (token != ""), truncate_text(token, width)).alias(name)
        )
    return fields
