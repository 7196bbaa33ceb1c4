"""Number parsing, totals and exact ratios."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, trim, try_divide, try_mod, when

from rosterline.functions import ColumnOrName, as_column


def parse_integer(column: ColumnOrName, integer_type: str = "int") -> Column:
    """Parse a signed integer. Blank text becomes 0; invalid or out-of-range text becomes null."""
    text = trim(column)
    return (
        when(text == "", "0")
        .when(text.rlike(r"\A[+-]?[0-9]+\z"), text)
        .try_cast(integer_type)
    )


def total(column: ColumnOrName, name: str | None = None) -> Column:
    """Sum a column, returning 0 instead of null. The alias defaults to the column name."""
    return coalesce(F.sum(column), lit(0)).alias(name or column)


def widen_integer(column: ColumnOrName) -> Column:
    """Cast to a decimal wide enough to add and scale 64-bit counts without overflow."""
    return as_column(column).cast("decimal(24,0)")


def safe_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, precision: int, scale: int
) -> Column:
    """Divide two integers to produce a decimal, rounding half away from zero.

    The result is null if the denominator is 0 or null, or on overflow. The quotient is truncated
    exactly one digit past the scale to avoid double rounding.
    """
    scale_factor = 10 ** (scale + 1)
    scaled = widen_integer(numerator) * scale_factor
    divisor = widen_integer(denominator)
    quotient = try_divide(scaled - try_mod(scaled, divisor), divisor).cast(
        "decimal(31,0)"
    )
    return (quotient * lit(1 / Decimal(scale_factor))).try_cast(
        f"decimal({precision},{scale})"
    )
