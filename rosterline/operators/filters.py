"""Row filters for versioned source tables with soft deletes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, trim

from rosterline.functions.logic import all_of, any_of


def is_deleted() -> Column:
    """Return whether the row is soft-deleted. A null flag counts as not deleted."""
    return col("deleted_flag").eqNullSafe("Y")


def is_unexpired(as_of: date) -> Column:
    """Return whether the version has no expiry or expires after the start of ``as_of``."""
    expiry = col("version_exp_date")
    return expiry.isNull() | (expiry > as_of)


def is_effective(as_of: date) -> Column:
    """Return whether the version is effective at the start of ``as_of``. Null bounds are open."""
    start = col("version_eff_date")
    return (start.isNull() | (start <= as_of)) & is_unexpired(as_of)


def drop_soft_deleted(df: DataFrame) -> DataFrame:
    """Keep the rows that are not flagged as deleted."""
    return df.filter(~is_deleted())


def version_as_of(df: DataFrame, as_of: date) -> DataFrame:
    """Keep the non-deleted versions that are effective on ``as_of``."""
    return df.filter(~is_deleted() & is_effective(as_of))


def filter_current_rows(df: DataFrame, flag_col: str) -> DataFrame:
    """Keep the rows whose current-record flag is exactly 'Y'."""
    return df.filter(col(flag_col) == "Y")


def filter_required_values(
    df: DataFrame,
    not_null: Sequence[str] = (),
    not_blank: Sequence[str] = (),
    one_not_blank: Sequence[str] = (),
) -> DataFrame:
    """Keep the rows whose required columns are populated."""
    conditions = [col(name).isNotNull() for name in not_null]
    conditions += [trim(name) != "" for name in not_blank]
    if one_not_blank:
        conditions.append(any_of(trim(name) != "" for name in one_not_blank))
    return df.filter(all_of(conditions))


def filter_valid_spans(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Drop spans that end before they start. Open-ended and zero-length spans are kept."""
    return df.filter(col(end_col).isNull() | (col(end_col) >= col(start_col)))
