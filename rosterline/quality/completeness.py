"""Check outbound records for missing fields that are likely to cause recipient rejections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, lit, trim

from rosterline.codes import MEMBER
from rosterline.functions.dates import is_plausible
from rosterline.functions.logic import any_of
from rosterline.functions.text import is_listed
from rosterline.operators.reshape import explode_rows

HOME_FIELDS = ("address_line_1_text", "city_name", "state_code", "zip_code")


def _missing_field_conditions() -> dict[str, Column]:
    def any_null(*fields: str) -> Column:
        return any_of(col(field).isNull() for field in fields)

    return {
        "name": any_null("first_name", "last_name"),
        "birth_date": any_null("birth_date") | ~is_plausible("birth_date"),
        "gender": ~is_listed("gender_code", ("F", "M", "U")),
        "client_number": any_null("cin_identifier")
        | (trim("cin_identifier", lit("0")) == ""),
        "home_address": any_null(*HOME_FIELDS),
        "county_plan_code": any_null("hcp_number"),
        "coverage_dates": col("has_bad_dates"),
    }


def count_missing_fields(population_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Count members with a missing or placeholder value, per feed and required field.

    The 'any' row counts members with at least one such field.
    """
    start_date = col("pub_start_date")
    end_date = col("pub_end_date")
    has_bad_dates = (
        start_date.isNull() | ~is_plausible(start_date) | ~is_plausible(end_date)
    )
    members_df = population_df.groupBy(MEMBER, "feed_code").agg(
        bool_or(has_bad_dates).alias("has_bad_dates")
    )
    conditions = _missing_field_conditions()
    conditions["any"] = any_of(conditions.values())
    count_exprs = [
        count_if(is_missing).alias(field) for field, is_missing in conditions.items()
    ]
    unpivot_expr = explode_rows(
        {"field": field, "members_lacking": col(field)} for field in conditions
    )
    return (
        members_df.join(profiles_df, MEMBER)
        .groupBy("feed_code")
        .agg(count("*").alias("members"), *count_exprs)
        .select("feed_code", unpivot_expr, "members")
    )
