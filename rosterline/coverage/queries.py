"""Entry points for coverage reports, computed directly from the source files as of a date."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from rosterline.conform.model import build_source_model
from rosterline.coverage import care, overpayments, periods, retroactive, trends
from rosterline.defaults import EXTRACT_TIME, FIRST_PUBLISHED_MONTH, REPORT_DAY
from rosterline.functions.dates import year_before
from rosterline.identity.clusters import cluster_by_client_number


def continuous_coverage(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return each member's continuous coverage periods and the gaps between them."""
    return periods.summarize_periods(build_source_model(spark, sf_dir, as_of).span)


def continuous_enrollment_measure(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Flag continuous enrollment in the prior calendar year, allowing one gap of up to 45 days."""
    return periods.continuous_enrollment(
        build_source_model(spark, sf_dir, as_of).span, as_of.year - 1
    )


def overlapping_spans(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Find pairs of overlapping spans for the same member."""
    return periods.find_span_overlaps(build_source_model(spark, sf_dir, as_of).span)


def plan_transitions(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Count members' plan-to-plan transitions and how many involve a coverage gap."""
    return periods.count_plan_transitions(build_source_model(spark, sf_dir, as_of).span)


def member_months(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Count covered members and days by month, county plan code and plan for this year and last."""
    model = build_source_model(spark, sf_dir, as_of)
    first_month = date(as_of.year - 1, 1, 1)
    return trends.monthly_coverage(model.span, model.member, first_month, as_of)


def daily_enrollment_churn(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Count covered, new, returning and disenrolling members per day and county plan code.

    The report covers the year leading up to ``as_of``.
    """
    model = build_source_model(spark, sf_dir, as_of)
    return trends.daily_churn(model.span, model.member, year_before(as_of), as_of)


def cohort_retention(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Compute retention over two years for each monthly cohort of newly covered members."""
    return trends.retention_by_cohort(
        build_source_model(spark, sf_dir, as_of).span, as_of
    )


def pcp_panel_sizes(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Count covered members per primary care supplier and rank within each network."""
    model = build_source_model(spark, sf_dir, as_of)
    return care.compute_panel_sizes(model.assignment, model.span, as_of)


def days_without_pcp(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Find intervals in the past year when a covered member had no PCP or only a placeholder."""
    model = build_source_model(spark, sf_dir, as_of)
    return care.find_primary_care_gaps(
        model.assignment, model.span, year_before(as_of), as_of
    )


def other_insurance_overlap(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Count the days on which a member had both plan coverage and an other-insurance policy."""
    model = build_source_model(spark, sf_dir, as_of)
    return care.compute_dual_coverage(model.other_insurance, model.span, as_of)


def coverage_after_death(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Find members covered after their death date and count the affected days."""
    model = build_source_model(spark, sf_dir, as_of)
    return overpayments.find_coverage_after_death(model.span, model.roster, as_of)


def duplicate_coverage_days(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Count days of duplicate coverage among member records that share a client number."""
    model = build_source_model(spark, sf_dir, as_of)
    return overpayments.find_duplicate_coverage(
        model.span, cluster_by_client_number(model), as_of
    )


def retroactive_coverage_changes(
    spark: SparkSession,
    sf_dir: str,
    as_of: date = REPORT_DAY,
    now: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Find published months where late-arriving plan selections added or removed coverage."""
    model = build_source_model(spark, sf_dir, as_of)
    return retroactive.find_retroactive_changes(
        model, FIRST_PUBLISHED_MONTH, now.date()
    )
