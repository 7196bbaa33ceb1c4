"""End-to-end refresh, from raw sources to a reconciled snapshot."""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from rosterline.audit.reports import summarize_runs, is_recent
from rosterline.eligibility.feeds import active_feeds
from rosterline.plans.loads import run_core_load, run_satellite_load
from rosterline.plans.publication import publish_all_feeds, run_publication
from rosterline.plans.refresh import Refresh
from rosterline.publish.reconcile import reconcile_feed, span_histogram
from rosterline.sources.files import Location
from rosterline.sources.scratch import store_table
from rosterline.sources.tables import CORE_TABLES
from rosterline.sources.warehouse import SnapshotId


class CycleReport(NamedTuple):
    """Reports generated at the end of a cycle."""

    recent_runs: DataFrame
    reconciliation: DataFrame
    spans_per_member: DataFrame


def run_loads(refresh: Refresh, resume: bool = False) -> Refresh:
    """Rebuild all twelve conformed tables and return the refresh, ready for publication.

    With ``resume``, tables completed by an earlier attempt for the same extract and as-of date are
    reused. This assumes the extract files have not changed since that attempt.
    """
    if not (resume and all(map(refresh.has_loaded, CORE_TABLES))):
        run_core_load(refresh)
    run_satellite_load(refresh, resume)
    return refresh


def load_and_publish_all(refresh: Refresh) -> list[SnapshotId]:
    """Run both loads once and publish every active feed, ignoring ``refresh.feed_code``."""
    feeds = active_feeds(refresh.extract)
    if not feeds:
        return []
    return publish_all_feeds(run_loads(replace(refresh, feed_code=feeds[0].feed_code)))


def run_full_cycle(refresh: Refresh, resume: bool = False) -> CycleReport:
    """Run both loads and the publication, then write and return the end-of-cycle reports.

    An exception in any stage aborts the cycle. Rerunning after a failure or kill produces the same
    warehouse state as an uninterrupted cycle; ``resume`` skips loads that already completed.
    """
    run_loads(refresh, resume)
    run_publication(refresh)

    warehouse = refresh.warehouse
    snapshot = refresh.snapshot
    runs = refresh.log.runs()
    reports = CycleReport(
        summarize_runs(runs.filter(is_recent(runs))),
        reconcile_feed(warehouse, snapshot),
        span_histogram(warehouse.read_snapshots("published_span", [snapshot])),
    )._asdict()
    reports_dir = Location(
        warehouse.spark, f"{warehouse.root}/reports/{snapshot.folder}"
    )
    path = reports_dir.new_folder(f"{refresh.clock():%Y%m%dT%H%M%S}").path
    return CycleReport(
        *[store_table(df, f"{path}/{name}") for name, df in reports.items()]
    )
