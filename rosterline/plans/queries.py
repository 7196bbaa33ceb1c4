"""Predefined jobs for one feed and date. Each populates a new warehouse in shared storage."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterline.audit.reports import PREVIOUS_ROWS, ROWS_LOADED
from rosterline.codes import MEMBER, VERSION_KEY
from rosterline.conform.core import conform_members
from rosterline.defaults import EXTRACT_DAY, REPORT_DAY, REPORT_FEED
from rosterline.functions.dates import month_start, month_starts
from rosterline.operators.joins import attach_child_count
from rosterline.operators.reshape import count_table_rows
from rosterline.plans.cycle import load_and_publish_all, run_full_cycle, run_loads
from rosterline.plans.loads import run_core_load, run_satellite_load
from rosterline.plans.publication import publish_missing_dates, run_publication
from rosterline.plans.refresh import create_report_refresh
from rosterline.publish.reconcile import member_turnover, snapshot_sizes
from rosterline.sources.tables import CORE_TABLES
from rosterline.sources.warehouse import SnapshotId

TRIAL_ROWS = 1000
RELOADED_FEED = "007"


def core_load(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY, feed: str = REPORT_FEED
) -> DataFrame:
    """Load the HCP, member and span tables and return row counts and data quality metrics."""
    return run_core_load(create_report_refresh(spark, sf_dir, as_of, feed)).totals


def core_reload_report(
    spark: SparkSession,
    sf_dir: str,
    as_of: date = EXTRACT_DAY,
    feed: str = RELOADED_FEED,
    initial_as_of: date = REPORT_DAY,
) -> DataFrame:
    """Load the core tables, reload them for a later date, and report only the reload's runs."""
    initial = create_report_refresh(spark, sf_dir, initial_as_of)
    run_core_load(initial)
    reload = replace(
        initial, feed_code=feed, reference_date=month_start(as_of), as_of=as_of
    )
    runs = run_core_load(reload).runs.select(
        "entity_name",
        "reference_date",
        "status_code",
        ROWS_LOADED,
        PREVIOUS_ROWS,
        "pct_change",
    )
    tables = {entity: reload.warehouse.read(entity) for entity in CORE_TABLES}
    return runs.join(
        count_table_rows(tables, "entity_name", "rows_found"), "entity_name"
    )


def core_trial_load(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY, feed: str = REPORT_FEED
) -> DataFrame:
    """Run the core load on the first 1,000 member rows and return each member's span count."""
    refresh = create_report_refresh(spark, sf_dir, as_of, feed)
    run_core_load(refresh, row_limit=TRIAL_ROWS)
    members = refresh.warehouse.read("member").select(MEMBER, VERSION_KEY)
    return attach_child_count(members, refresh.warehouse.read("span"), "span_count")


def satellite_load(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY, feed: str = REPORT_FEED
) -> DataFrame:
    """Load the members and their nine satellite tables and return counts per satellite table."""
    refresh = create_report_refresh(spark, sf_dir, as_of, feed)
    model = refresh.model()
    with refresh.batch(["hcp", "member"]) as batch:
        hcp = refresh.store(batch, "hcp", model.hcp)
        refresh.store(batch, "member", conform_members(model.roster, hcp))
    return run_satellite_load(refresh)


def publish_feed(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY, feed: str = REPORT_FEED
) -> DataFrame:
    """Publish one snapshot from stored conformed tables and return counts per table."""
    return run_publication(run_loads(create_report_refresh(spark, sf_dir, as_of, feed)))


def publish_active_feeds(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Publish every active feed from one set of conformed tables and return counts per feed."""
    refresh = create_report_refresh(spark, sf_dir, as_of)
    return snapshot_sizes(refresh.warehouse, load_and_publish_all(refresh)).drop(
        "reference_date"
    )


def full_cycle_reconcile(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY, feed: str = REPORT_FEED
) -> DataFrame:
    """Run a full refresh and return the snapshot's control totals."""
    return run_full_cycle(
        create_report_refresh(spark, sf_dir, as_of, feed)
    ).reconciliation


def publish_month_range(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY, feed: str = REPORT_FEED
) -> DataFrame:
    """Publish last month through two months ahead in two batches; report counts and turnover."""
    refresh = run_loads(create_report_refresh(spark, sf_dir, as_of, feed))
    dates = month_starts(month_start(as_of, -1), 4)
    publish_missing_dates(refresh, dates, stop_after=2)
    publish_missing_dates(refresh, dates)

    snapshots = [SnapshotId(day, refresh.feed_code) for day in dates]
    counts = snapshot_sizes(refresh.warehouse, snapshots)
    report = counts.join(
        member_turnover(refresh.warehouse, snapshots), "reference_date", "left"
    )
    return report.drop("feed_code", "earliest_start", "latest_end")
