"""Context shared by all stages of a refresh."""

from collections.abc import Iterable
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from rosterline.audit.run_log import Batch, Clock, RunLog, utc_now
from rosterline.audit.states import STALE_HOURS
from rosterline.conform.model import ConformedModel
from rosterline.defaults import REPORT_DAY, REPORT_FEED
from rosterline.eligibility.feeds import Feed, find_feed
from rosterline.functions.dates import midnight, month_start
from rosterline.sources.extract import Extract
from rosterline.sources.warehouse import SnapshotId, Warehouse

# Inclusive range of reference dates that can be loaded and published.
PUBLICATION_WINDOW = (date(2026, 8, 1), date(2027, 12, 31))


@dataclass(frozen=True)
class Refresh:
    """The source extract, target warehouse, feed and dates for a refresh.

    Attributes:
        reference_date: Snapshot date. Defaults to the first day of the current month.
        as_of: Date on which source versions must be effective. Defaults to today.
        now: Timestamp used to filter out expired crosswalk rows.
        stale_hours: Hours a run can stay open before it is considered abandoned.
        window: Inclusive range of valid reference dates.
        clock: Timestamp provider for the run log.
    """

    extract: Extract
    warehouse: Warehouse
    feed_code: str
    reference_date: date = field(default_factory=lambda: month_start(date.today()))
    as_of: date = field(default_factory=date.today)
    now: datetime = field(default_factory=datetime.now)
    stale_hours: float = STALE_HOURS
    window: tuple[date, date] = PUBLICATION_WINDOW
    clock: Clock = utc_now

    @property
    def snapshot(self) -> SnapshotId:
        return SnapshotId(self.reference_date, self.feed_code)

    @property
    def log(self) -> RunLog:
        return RunLog(
            self.warehouse.spark, f"{self.warehouse.root}/run_log", self.clock
        )

    def feed(self) -> Feed | None:
        """Return the feed configuration, or None if it is not in the extract."""
        return find_feed(self.extract, self.feed_code)

    def model(self) -> ConformedModel:
        """Return the conformed tables as lazy DataFrames over the extract."""
        return ConformedModel(self.extract, self.as_of, self.now)

    def accepts(self, reference_date: date) -> bool:
        return self.window[0] <= reference_date <= self.window[1]

    def batch(self, entities: Iterable[str]) -> AbstractContextManager[Batch]:
        """Start a batch in the warehouse's run log."""
        return self.log.batch(list(entities), self.stale_hours)

    @property
    def origin(self) -> str:
        return f"{self.extract.root} as of {self.as_of}"

    def has_loaded(self, entity: str) -> bool:
        """Return whether the live table was fully loaded from this extract and as-of date."""
        return self.warehouse.origin(entity) == self.origin

    def store(self, batch: Batch, entity: str, df: DataFrame) -> DataFrame:
        """Overwrite a conformed table in a separate run and return the stored table."""
        run = batch.open(entity, self.reference_date)
        row_count = self.warehouse.write(entity, df, run.identifier)
        self.warehouse.make_live(
            entity, {entity: run.identifier}, {"origin": self.origin}
        )
        batch.succeed({run: row_count})
        return self.warehouse.read(entity)


def create_report_refresh(
    spark: SparkSession, sf_dir: str, as_of: date = REPORT_DAY, feed: str = REPORT_FEED
) -> Refresh:
    """Create a refresh with a new warehouse in shared storage and ``as_of`` as reference date."""
    return Refresh(
        Extract(spark, sf_dir), Warehouse(spark), feed, as_of, as_of, midnight(as_of)
    )
