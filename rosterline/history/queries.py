"""Predefined queries over the member history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterline.codes import MEMBER
from rosterline.conform.model import build_source_model
from rosterline.defaults import REPORT_DAY
from rosterline.functions.dates import month_start
from rosterline.history import point_in_time, timeline
from rosterline.history.incremental import merge_members
from rosterline.sources.extract import Extract
from rosterline.sources.merged_table import UpsertedTable
from rosterline.sources.scratch import new_folder


def version_window_defects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gaps and overlaps between each member's consecutive versions."""
    return timeline.window_defects(Extract(spark, sf_dir).table("member_history"))


def member_status_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each member's periods of unchanged status and county plan code."""
    return timeline.status_periods(Extract(spark, sf_dir).table("member_history"))


def member_census_by_month(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY, months: int = 24
) -> DataFrame:
    """Count members by county plan code and status at each month start up to ``as_of``."""
    model = build_source_model(spark, sf_dir, as_of)
    history = model.extract.table("member_history")
    first_month = month_start(as_of, 1 - months)
    return point_in_time.monthly_census(history, model.hcp, first_month, months)


def member_at_span_start(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return each coverage span with the member version effective on its start date."""
    return point_in_time.version_at_span_start(build_source_model(spark, sf_dir, as_of))


def member_incremental_merge(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Load last month's members, merge in this month's, and return each member's merge action."""
    table = UpsertedTable(spark, new_folder(spark, "members"), [MEMBER])
    table.merge(build_source_model(spark, sf_dir, month_start(as_of, -1)).member)
    return merge_members(table, build_source_model(spark, sf_dir, as_of).member)
