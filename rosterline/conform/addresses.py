"""Clean postal addresses and classify member addresses by type."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from rosterline.codes import HOME_ADDRESS, MAILING_ADDRESS, UNKNOWN_PLACEHOLDER
from rosterline.functions.text import clean_text, null_unless_length

POSTAL_COLUMNS = (
    "address_line_1_text",
    "address_line_2_text",
    "city_name",
    "state_code",
    "zip_code",
)


def clean_postal_columns() -> list[Column]:
    """Return the cleaned ``POSTAL_COLUMNS`` for a member or practice source address."""
    cleaned_cols = (
        clean_text("address_line"),
        clean_text("address_line_2"),
        clean_text("city_name"),
        null_unless_length("state_code", 2),
        clean_text("zip_code", [UNKNOWN_PLACEHOLDER]),
    )
    return [
        expr.alias(name)
        for name, expr in zip(POSTAL_COLUMNS, cleaned_cols, strict=True)
    ]


def is_home_address() -> Column:
    """Check whether a conformed address is the member's residential street address."""
    return _is_street_address(HOME_ADDRESS)


def is_mailing_address() -> Column:
    """Check whether a conformed address is the member's mailing street address."""
    return _is_street_address(MAILING_ADDRESS)


def _is_street_address(type_name: str) -> Column:
    return (col("address_type_name") == type_name) & (col("address_type") == "")
