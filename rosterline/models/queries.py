"""Predefined scoring jobs. Each saves its model and holdout metrics to a new shared directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterline.conform.model import build_source_model
from rosterline.defaults import REPORT_DAY
from rosterline.functions.dates import year_before
from rosterline.models.disenrollment import disenrollment_examples
from rosterline.models.duplicates import duplicate_examples
from rosterline.models.training import train_and_score
from rosterline.sources.scratch import new_folder


def disenrollment_risk(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Predict the probability that each member covered a year earlier is not on ``as_of``."""
    model = build_source_model(spark, sf_dir, as_of)
    examples = disenrollment_examples(
        model.span, model.roster, year_before(as_of), as_of
    )
    return train_and_score(examples, new_folder(spark, "disenrollment-model"))


def duplicate_record_model(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Predict the probability that a clerk would flag each member record as a duplicate."""
    examples = duplicate_examples(
        build_source_model(spark, sf_dir, as_of).with_shared("roster")
    )
    return train_and_score(examples, new_folder(spark, "duplicate-model"))
