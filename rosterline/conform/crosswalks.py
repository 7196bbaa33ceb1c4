"""Map source language codes to descriptions, and descriptions to outbound codes."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trim

from rosterline.functions.dates import timestamp_ntz_literal
from rosterline.operators.filters import filter_required_values


def is_current_entry(now: datetime) -> Column:
    """Check whether a crosswalk row ends after ``now``. Rows with a null end are not current."""
    return col("end_date").isNotNull() & (col("end_date") > timestamp_ntz_literal(now))


def language_descriptions(language_crosswalk: DataFrame, now: datetime) -> DataFrame:
    """Return current (language_domain_code, lang_description) pairs, possibly several per code."""
    return (
        language_crosswalk.filter(is_current_entry(now))
        .select(trim("lang_hrp_code").alias("language_domain_code"), "lang_description")
        .distinct()
    )


def outbound_language_codes(language_crosswalk: DataFrame, now: datetime) -> DataFrame:
    """Return the smallest current ``outbound_code`` for each ``description``."""
    valid_df = filter_required_values(language_crosswalk, not_blank=["lang_x12_code"])
    return (
        valid_df.filter(is_current_entry(now))
        .groupBy(trim("lang_description").alias("description"))
        .agg(trim(F.min("lang_x12_code")).alias("outbound_code"))
    )
