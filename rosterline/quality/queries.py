"""Predefined data quality reports, computed directly from the sources as of a given date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterline.conform.model import build_source_model
from rosterline.defaults import EXTRACT_DAY, REPORT_DAY, REPORT_FEED
from rosterline.eligibility.population import select_active_population
from rosterline.functions.dates import PLAUSIBLE_DATE_BOUNDS, Bounds
from rosterline.plans.publication import build_draft_snapshot
from rosterline.plans.refresh import create_report_refresh
from rosterline.publish.members import outbound_profiles
from rosterline.quality import (
    code_usage,
    completeness,
    conflicts,
    dates,
    integrity,
    rejects,
    text,
)
from rosterline.sources.extract import Extract
from rosterline.sources.scratch import new_folder
from rosterline.sources.tables import CONFORMED_TABLES

MAIN_SOURCES = ("member_history", "plan_selection", "postal_address", "member_detail")

# Tighter bounds that also treat the first and last plausible dates as sentinels.
STRICT_BOUNDS = (date(1900, 1, 2), date(2099, 12, 31))


def probe_date_sentinels(
    spark: SparkSession,
    sf_dir: str,
    as_of: date = REPORT_DAY,
    bounds: Bounds = PLAUSIBLE_DATE_BOUNDS,
) -> DataFrame:
    """Report the sentinels in sixteen source date columns, for rows in scope for the loads."""
    return dates.sentinel_values(build_source_model(spark, sf_dir, as_of), bounds)


def probe_date_profile(
    spark: SparkSession,
    sf_dir: str,
    as_of: date = REPORT_DAY,
    bounds: Bounds = PLAUSIBLE_DATE_BOUNDS,
) -> DataFrame:
    """Count valid, null and sentinel values in the plan end and member termination dates."""
    return dates.date_profile(build_source_model(spark, sf_dir, as_of), bounds)


def probe_date_drift(
    spark: SparkSession,
    sf_dir: str,
    as_of: date = EXTRACT_DAY,
    since: date = REPORT_DAY,
    bounds: Bounds = STRICT_BOUNDS,
) -> DataFrame:
    """Report which sentinel dates appeared, disappeared or changed count between two as-of dates."""
    old_audit, new_audit = (
        dates.audit_dates(
            Extract(spark, sf_dir), new_folder(spark, f"probe-{day}"), day, bounds
        )
        for day in (since, as_of)
    )
    return dates.sentinel_drift(old_audit.placeholders, new_audit.placeholders)


def sentinel_leaks(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Report sentinel dates that remain in the conformed tables after cleaning."""
    return dates.find_leaked_sentinels(build_source_model(spark, sf_dir, as_of))


def source_text_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile nulls, blanks, padding, length and cardinality of the main sources' string columns."""
    extract = Extract(spark, sf_dir)
    return text.text_profile({source: extract.table(source) for source in MAIN_SOURCES})


def outbound_truncation_audit(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Count rows truncated by the outbound field widths and the resulting value collisions."""
    return text.truncation_losses(
        build_source_model(spark, sf_dir, as_of).with_shared("roster")
    )


def load_reject_ledger(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Count the core load's input rows by outcome and write invalid rows to quarantine."""
    model = build_source_model(spark, sf_dir, as_of)
    rejects.quarantine_rejects(model, new_folder(spark, "quarantine"))
    return rejects.summarize_rejects(model)


def competing_member_versions(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Report members with multiple effective versions and whether those versions conflict."""
    return conflicts.conflicting_versions(
        Extract(spark, sf_dir).table("member_history"), as_of
    )


def span_collapse_conflicts(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Report spans with conflicting end dates and whether the latest version was overridden."""
    model = build_source_model(spark, sf_dir, as_of)
    return conflicts.conflicting_span_ends(
        model.extract.table("plan_selection"), model.roster
    )


def child_link_audit(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Count child rows by member version reference: current, historical, orphaned or mismatched."""
    return integrity.count_child_links(build_source_model(spark, sf_dir, as_of))


def constraint_violations(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY, feed: str = REPORT_FEED
) -> DataFrame:
    """Count key, referential and date range violations in the conformed tables and span records."""
    draft = build_draft_snapshot(create_report_refresh(spark, sf_dir, as_of, feed))
    tables = {entity: draft.model.table(entity) for entity in CONFORMED_TABLES}
    return integrity.count_violations(tables | {"published_span": draft.spans()})


def crosswalk_misses(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Report county and language codes in use that the crosswalks cannot resolve."""
    return code_usage.unresolved_codes(build_source_model(spark, sf_dir, as_of))


def feed_settings_check(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Count the members matching each item in each feed's list settings to find unused codes."""
    model = build_source_model(spark, sf_dir, as_of).with_shared("roster")
    return code_usage.count_setting_matches(
        model.extract.table("publication_feed"), model
    )


def provider_directory_misses(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Report assigned suppliers and locations that would be published without a name or address."""
    return code_usage.unresolved_providers(build_source_model(spark, sf_dir, as_of))


def outbound_completeness(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Count the members of each active feed who are missing a field that recipients require."""
    model = build_source_model(spark, sf_dir, as_of).with_shared("roster")
    return completeness.count_missing_fields(
        select_active_population(model, as_of), outbound_profiles(model)
    )
