"""Publish snapshots from the stored conformed tables."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame

from rosterline.audit.run_log import Batch, Run
from rosterline.eligibility.feeds import FeedEdition, Feed, active_feeds
from rosterline.eligibility.population import admit_spans, select_population
from rosterline.errors import JobRefused, RejectionReason
from rosterline.operators.passes import SETTINGS_PER_PASS
from rosterline.plans.preflight import check_inputs
from rosterline.plans.refresh import Refresh
from rosterline.plans.summaries import entity_sizes
from rosterline.publish.records import MemberDimensions, OutboundTables
from rosterline.session import run_in_parallel
from rosterline.sources.scratch import materialize, working_tables
from rosterline.sources.tables import SNAPSHOT_TABLES
from rosterline.sources.warehouse import SnapshotId, Warehouse


def require_active_feed(refresh: Refresh) -> Feed:
    """Return the refresh's feed configuration, raising if the feed is missing or inactive."""
    feed = refresh.feed()
    if feed is None or not feed.is_active:
        raise JobRefused(RejectionReason.INACTIVE_FEED)
    return feed


def build_draft_snapshot(refresh: Refresh) -> OutboundTables:
    """Build the refresh's snapshot directly from the source tables, bypassing the warehouse.

    A missing or inactive feed produces an empty population.
    """
    feed = refresh.feed()
    editions = (
        [FeedEdition(feed, refresh.reference_date)] if feed and feed.is_active else []
    )
    model = refresh.model().with_shared("roster").with_shared("assignment", "ethnicity")
    population = materialize(select_population(model, editions))
    return OutboundTables(MemberDimensions(model), population, editions)


class Release:
    """Staged snapshot data that replaces the live data only after all tables are written."""

    def __init__(
        self,
        warehouse: Warehouse,
        batch: Batch,
        file_types: Mapping[SnapshotId, str | None],
    ):
        self._warehouse = warehouse
        self._batch = batch
        self._file_types = file_types
        self._sizes: dict[SnapshotId, dict[Run, int]] = {
            snapshot: {} for snapshot in file_types
        }

    def store(self, entity: str, df: DataFrame) -> DataFrame:
        """Write one table with a separate run per snapshot and return the stored rows."""
        runs = dict(zip(self._sizes, self._batch.open_each(entity, list(self._sizes))))
        run_ids = {snapshot: run.identifier for snapshot, run in runs.items()}
        for snapshot, row_count in self._warehouse.write_runs(
            entity, df, run_ids
        ).items():
            self._sizes[snapshot][runs[snapshot]] = row_count
        return self._warehouse.read_runs(entity, run_ids)

    def go_live(self) -> None:
        """Atomically replace each snapshot's tables, then mark its runs as successful."""
        for snapshot, row_counts in self._sizes.items():
            run_ids = {run.entity: run.identifier for run in row_counts}
            self._warehouse.make_live(
                snapshot, run_ids, {"file_type": self._file_types[snapshot]}
            )
            self._batch.succeed(row_counts)


@contextmanager
def shared_parts(refresh: Refresh) -> Iterator[MemberDimensions]:
    """Yield dimensions to reuse across ``publish_editions`` calls, valid until the next load."""
    with working_tables(refresh.warehouse.spark) as store:
        yield MemberDimensions(refresh.model().with_stored(refresh.warehouse), store)


def publish_editions(
    refresh: Refresh,
    editions: Sequence[FeedEdition],
    per_pass: int = SETTINGS_PER_PASS,
    parts: MemberDimensions | None = None,
) -> None:
    """Overwrite only the given editions' snapshots. An empty population gives an empty snapshot.

    Editions in the same pass share scans and joins and are committed when the pass ends. With
    multiple editions, feed-independent data is materialized first. This computes it once and keeps
    it out of the query plans containing every edition's rules, which Spark replans after each
    stage. Pass ``parts`` from ``shared_parts`` to reuse that data across calls.
    """
    warehouse = refresh.warehouse
    if len({edition.snapshot for edition in editions}) < len(editions):
        raise ValueError("Two editions name the same feed and reference date.")
    dates = {edition.reference_date for edition in editions}
    check_inputs(
        "publish_feed",
        {
            RejectionReason.INACTIVE_FEED: lambda: not all(
                feed.is_active for feed, _ in editions
            ),
            RejectionReason.NO_SPANS_LOADED: lambda: warehouse.read("span").isEmpty(),
            RejectionReason.NO_PROVIDERS_LOADED: lambda: warehouse.read(
                "provider"
            ).isEmpty(),
            RejectionReason.DATE_OUT_OF_RANGE: lambda: not all(
                map(refresh.accepts, dates)
            ),
        },
    )
    model = parts.model if parts else refresh.model().with_stored(warehouse)
    with refresh.batch(SNAPSHOT_TABLES) as batch, working_tables(
        warehouse.spark
    ) as store:
        if parts is None:
            is_single_edition = len(editions) <= 1
            parts = (
                MemberDimensions(model, keep_counts=store)
                if is_single_edition
                else MemberDimensions(model, store)
            )
        for pass_editions in batched(editions, per_pass):
            file_types = {
                edition.snapshot: edition.feed.file_type for edition in pass_editions
            }
            release = Release(warehouse, batch, file_types)
            population = admit_spans(pass_editions, parts.candidates, model.assignment)
            tables = OutboundTables(
                parts, release.store("population", population), pass_editions
            )
            _store_records(release, tables)
            release.go_live()


def _store_records(release: Release, tables: OutboundTables) -> None:
    """Write the tables sequentially, since each starts many scans that use driver memory."""
    outputs = {
        "published_span": tables.spans(),
        "published_language": tables.languages(),
        "published_other_insurance": tables.other_insurance(),
    }
    spark = tables.population.sparkSession
    run_in_parallel(
        spark, lambda item: release.store(*item), outputs.items(), at_once=1
    )


def run_publication(refresh: Refresh) -> DataFrame:
    """Publish the refresh's feed for its reference date and return counts per table."""
    publish_editions(
        refresh, [FeedEdition(require_active_feed(refresh), refresh.reference_date)]
    )
    read = refresh.warehouse.read_snapshots
    return entity_sizes(
        {entity: read(entity, [refresh.snapshot]) for entity in SNAPSHOT_TABLES}
    )


def publish_all_feeds(refresh: Refresh) -> list[SnapshotId]:
    """Publish every active feed for the refresh's reference date and return the snapshot IDs."""
    editions = [
        FeedEdition(feed, refresh.reference_date)
        for feed in active_feeds(refresh.extract)
    ]
    publish_editions(refresh, editions)
    return [edition.snapshot for edition in editions]


def publish_missing_dates(
    refresh: Refresh, reference_dates: Sequence[date], stop_after: int | None = None
) -> list[date]:
    """Backfill the refresh's feed for the given dates that have no complete snapshot.

    A rerun resumes where the previous call stopped. ``stop_after`` limits the number of dates
    processed per call. Returns the published dates.
    """
    feed = require_active_feed(refresh)
    editions = [FeedEdition(feed, day) for day in reference_dates]
    missing = [ed for ed in editions if not refresh.warehouse.is_complete(ed.snapshot)]
    if to_publish := missing[:stop_after]:
        publish_editions(refresh, to_publish)
    return [edition.reference_date for edition in to_publish]
