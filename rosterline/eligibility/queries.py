"""Predefined eligibility queries over all active feeds for a given as-of date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterline.conform.model import build_source_model
from rosterline.defaults import REPORT_DAY
from rosterline.eligibility import explain
from rosterline.eligibility.feeds import active_feeds
from rosterline.eligibility.impact import find_members_without_feed, rule_impact
from rosterline.eligibility.population import select_active_population


def member_eligibility(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return the results of the eight member rules for each member and feed."""
    model = build_source_model(spark, sf_dir, as_of).with_shared("roster")
    return explain.explain_members(model, active_feeds(model.extract))


def span_eligibility(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return the results of the six date and plan rules for each span and feed."""
    model = build_source_model(spark, sf_dir, as_of)
    return explain.explain_spans(model.span, active_feeds(model.extract), as_of)


def provider_eligibility(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return the results of the three provider rules for each member's assignments in each feed."""
    model = build_source_model(spark, sf_dir, as_of).with_shared("assignment")
    return explain.explain_providers(
        model.roster, model.assignment, active_feeds(model.extract)
    )


def feed_population(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return the spans that each feed publishes after applying its rules and span policy."""
    return select_active_population(
        build_source_model(spark, sf_dir, as_of).with_shared("roster"), as_of
    )


def eligibility_rule_impact(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Count the spans each rule excludes from each feed, and those excluded by that rule alone."""
    model = build_source_model(spark, sf_dir, as_of).with_shared("roster")
    return rule_impact(model, active_feeds(model.extract), as_of)


def unpublished_members(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return covered members excluded from all active feeds, with facts that may explain why."""
    return find_members_without_feed(
        build_source_model(spark, sf_dir, as_of).with_shared("roster"), as_of
    )
