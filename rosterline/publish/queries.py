"""Predefined publication queries that read directly from the sources for one feed and date.

Queries that publish a single table write its snapshot to a new warehouse in a logged run and
return the stored rows.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterline.codes import BATCH_ID
from rosterline.conform.model import build_source_model
from rosterline.defaults import REPORT_DAY, REPORT_FEED
from rosterline.eligibility.population import select_active_population
from rosterline.functions.dates import month_start
from rosterline.plans.cycle import load_and_publish_all
from rosterline.plans.publication import Release, build_draft_snapshot
from rosterline.plans.refresh import Refresh, create_report_refresh
from rosterline.publish.changes import population_changes, write_change_sets
from rosterline.publish.members import outbound_profiles
from rosterline.publish.reconcile import expected_span_histogram, record_count_waterfall
from rosterline.publish.records import OutboundTables
from rosterline.publish.rosters import reconcile_rosters
from rosterline.publish.sampling import draw_audit_sample
from rosterline.sources.scratch import new_folder


def _publish(
    refresh: Refresh, entity: str, build_table: Callable[[OutboundTables], DataFrame]
) -> DataFrame:
    draft = build_draft_snapshot(refresh)
    file_type = draft.editions[0].feed.file_type if draft.editions else None
    with refresh.batch([entity]) as batch:
        release = Release(refresh.warehouse, batch, {refresh.snapshot: file_type})
        stored_df = release.store(entity, build_table(draft))
        release.go_live()
    return stored_df.drop(BATCH_ID)


def member_outbound_profile(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return each member's outbound demographics, client number, addresses and preferred phone."""
    return outbound_profiles(
        build_source_model(spark, sf_dir, as_of).with_shared("roster")
    )


def publish_spans(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY, feed: str = REPORT_FEED
) -> DataFrame:
    """Publish the denormalized outbound records for every span in the feed's population."""
    refresh = create_report_refresh(spark, sf_dir, as_of, feed)
    return _publish(refresh, "published_span", OutboundTables.spans)


def publish_languages(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY, feed: str = REPORT_FEED
) -> DataFrame:
    """Publish the member's primary spoken and written languages for every span record."""
    refresh = create_report_refresh(spark, sf_dir, as_of, feed)
    return _publish(refresh, "published_language", OutboundTables.languages)


def publish_other_insurance(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY, feed: str = REPORT_FEED
) -> DataFrame:
    """Publish up to five of the member's other-insurance policies for every span record."""
    refresh = create_report_refresh(spark, sf_dir, as_of, feed)
    return _publish(
        refresh, "published_other_insurance", OutboundTables.other_insurance
    )


def spans_per_member(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY, feed: str = REPORT_FEED
) -> DataFrame:
    """Return a histogram of the feed's span records per member."""
    draft = build_draft_snapshot(create_report_refresh(spark, sf_dir, as_of, feed))
    return expected_span_histogram(draft.population, draft.model)


def feed_record_bridge(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Break down each active feed's member-to-record fan-out by spans, ethnicities and PCPs."""
    model = build_source_model(spark, sf_dir, as_of).with_shared("roster")
    return record_count_waterfall(select_active_population(model, as_of), model)


def feed_change_set(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Write and return each active feed's adds, drops and changes from this month to the next."""
    old_df, new_df = (
        select_active_population(
            build_source_model(spark, sf_dir, day).with_shared("roster"), day
        )
        for day in (as_of, month_start(as_of, 1))
    )
    path = f"{new_folder(spark, 'changes')}/change_sets"
    return write_change_sets(population_changes(old_df, new_df), path)


def feed_audit_sample(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return a deterministic sample of 25 members per active feed and county plan code."""
    model = build_source_model(spark, sf_dir, as_of).with_shared("roster")
    return draw_audit_sample(select_active_population(model, as_of), model.member)


def recipient_roster_reconcile(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Publish every active feed and reconcile its members against the recipient's roster."""
    refresh = create_report_refresh(spark, sf_dir, as_of)
    snapshots = load_and_publish_all(refresh)
    rosters = refresh.extract.table("recipient_roster")
    return reconcile_rosters(refresh.warehouse, snapshots, rosters).drop(
        "reference_date"
    )
