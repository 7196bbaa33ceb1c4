"""Training examples for predicting which covered members will lose coverage."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    datediff,
    floor,
    lit,
    log1p,
    max_by,
    months_between,
    struct,
    when,
    year,
)

from rosterline.codes import MEMBER, PLAN
from rosterline.coverage.periods import get_valid_spans
from rosterline.functions.dates import interval_contains_day, is_plausible


def disenrollment_examples(
    spans: DataFrame, members: DataFrame, cutoff: date, horizon: date
) -> DataFrame:
    """Return one row per member covered on the cutoff, labelled 1 if not covered on the horizon.

    To avoid leakage, features use only what was known on the cutoff: which spans had started, and
    which of those had ended. Later end dates and later spans affect only ``label``.
    """
    start, end = col("start"), col("end")
    has_started = start <= cutoff
    has_ended = end <= cutoff
    is_active = interval_contains_day(start, end, cutoff)

    def log_days_since(day: Column) -> Column:
        return log1p(datediff(lit(cutoff), day))

    history = (
        get_valid_spans(spans)
        .groupBy(MEMBER)
        .agg(
            (~bool_or(interval_contains_day(start, end, horizon)))
            .cast("int")
            .alias("label"),
            max_by(PLAN, when(is_active, struct(start, PLAN))).alias("current_plan"),
            log_days_since(F.max(when(is_active, start))).alias("time_on_plan"),
            log_days_since(F.min(when(has_started, start))).alias("time_since_joining"),
            log1p(count_if(has_ended)).alias("spans_ended"),
            (count_if(is_active) > 1).alias("has_second_plan"),
        )
        .filter(col("current_plan").isNotNull())
    )
    birth_date = col("birth_date")
    age_band = floor(months_between(lit(cutoff), birth_date) / 60)
    demographics = members.select(
        MEMBER,
        "gender_code",
        floor(year(birth_date) / 10).cast("string").alias("birth_decade"),
        when(is_plausible(birth_date), age_band).cast("string").alias("age_band"),
    )
    return history.join(demographics, MEMBER)
