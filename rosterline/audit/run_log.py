"""The job run log, stored as an append-only Parquet table of events."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal
from threading import Lock
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, max_by, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterline.audit import states
from rosterline.audit.reports import PREVIOUS_ROWS, ROWS_LOADED
from rosterline.audit.states import RUN_ID, RUNNING, STALE_HOURS, SUCCEEDED, has_status
from rosterline.errors import JobRefused, RejectionReason
from rosterline.sources.files import Location
from rosterline.sources.schemas import SOURCE_SCHEMAS

EVENT_SCHEMA = (
    f"{SOURCE_SCHEMAS['load_run']}, {PREVIOUS_ROWS} bigint, pct_change decimal(18,4)"
)

type Clock = Callable[[], datetime]


def utc_now() -> datetime:
    """Return the current time as naive UTC, so DST changes cannot affect a run's age."""
    return datetime.now(UTC).replace(tzinfo=None)


def percent_change(row_count: int, previous_count: int | None) -> Decimal | None:
    """Return the percent change to four decimals, or None if undefined or too large to store."""
    if not previous_count:
        return None
    pct_change = (
        Decimal(100 * (row_count - previous_count)) / previous_count
    ).quantize(Decimal("1e-4"), ROUND_HALF_UP)
    return pct_change if abs(pct_change) < 10**14 else None


class Run(NamedTuple):
    identifier: int
    entity: str


class RunLog:
    """Append-only log of run start and end events, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str, clock: Clock = utc_now):
        self.spark = spark
        self.clock = clock
        self._folder = Location(spark, path)
        self._schema = StructType.fromDDL(EVENT_SCHEMA)

    def runs(self) -> DataFrame:
        """Return the current state of every run."""
        paths = [self._folder.path] if self._folder.exists() else []
        return states.fold_run_events(
            self.spark.read.schema(self._schema).parquet(*paths)
        )

    @contextmanager
    def batch(
        self, entities: Sequence[str], stale_hours: float = STALE_HOURS
    ) -> Iterator["Batch"]:
        """Start a batch that logs a job's runs for the given entities.

        Runs left open for ``stale_hours`` by a killed session are marked abandoned first; a more
        recent open run raises ``JobRefused``. An exception inside the block marks the job's
        open runs as failed.
        """
        batch = (
            self._resume(entities, stale_hours)
            if self._folder.exists()
            else Batch(self, 1, {})
        )
        try:
            yield batch
        except (Exception, KeyboardInterrupt) as error:
            batch.fail_open_runs(str(error) or type(error).__name__)
            raise

    def record(self, events: Sequence[dict[str, object]]) -> None:
        """Append events as one file, written on the driver to avoid queuing behind Spark tasks."""
        if events:
            buffer = pa.BufferOutputStream()
            pq.write_table(
                pa.Table.from_pylist(events, to_arrow_schema(self._schema)), buffer
            )
            file_name = f"run-{events[0][RUN_ID]}-{events[0]['status_code']}.parquet"
            (self._folder / file_name).create(buffer.getvalue().to_pybytes())

    def _resume(self, entities: Sequence[str], stale_hours: float) -> "Batch":
        runs = self.runs().withColumn("was_open", has_status(RUNNING))
        updated_df = states.mark_stale_runs(runs, self.clock(), stale_hours)
        is_stale = col("was_open") & ~has_status(RUNNING)
        last_counts = [
            max_by(
                ROWS_LOADED,
                when(
                    has_status(SUCCEEDED) & (updated_df.entity_name == name),
                    updated_df[RUN_ID],
                ),
            )
            for name in entities
        ]
        summary = updated_df.agg(
            F.max(RUN_ID).alias("last_run"),
            count_if(is_stale).alias("stale"),
            count_if(has_status(RUNNING)).alias("open"),
            array(*last_counts).alias("last_counts"),
        ).first()
        if summary.stale:
            updated_df.where(is_stale).drop("was_open").write.mode("append").parquet(
                self._folder.path
            )
        if summary.open:
            raise JobRefused(RejectionReason.ANOTHER_JOB_RUNNING)
        return Batch(
            self, (summary.last_run or 0) + 1, dict(zip(entities, summary.last_counts))
        )


class Batch:
    """Tracks the runs of one job. Opening and closing runs is thread-safe."""

    def __init__(self, log: RunLog, first_run: int, last_counts: dict[str, int | None]):
        self.first_run = first_run
        self._log = log
        self._next_run = first_run
        self._last_counts = last_counts
        self._open: set[Run] = set()
        self._lock = Lock()

    def open(self, entity: str, reference_date: date) -> Run:
        """Log the start of a run for a conformed table."""
        [run] = self.open_each(entity, [(reference_date, None)])
        return run

    def open_each(
        self, entity: str, snapshot_keys: Sequence[tuple[date, str | None]]
    ) -> list[Run]:
        """Log the start of one run per (reference date, feed code) pair for an entity."""
        with self._lock:
            runs = [
                Run(self._next_run + offset, entity)
                for offset in range(len(snapshot_keys))
            ]
            now = self._log.clock()
            common_fields = {
                "entity_name": entity,
                "started_at": now,
                "status_code": RUNNING,
            }
            events = [
                common_fields
                | {
                    RUN_ID: run.identifier,
                    "reference_date": reference_date,
                    "feed_code": feed_code,
                }
                for run, (reference_date, feed_code) in zip(runs, snapshot_keys)
            ]
            try:
                self._log.record(events)
            except FileExistsError as error:
                raise JobRefused(RejectionReason.ANOTHER_JOB_RUNNING) from error
            self._next_run += len(runs)
            self._open.update(runs)
            return runs

    def succeed(self, row_counts: Mapping[Run, int]) -> None:
        """Mark runs as succeeded, logging each row count and its change since the last success."""
        with self._lock:
            fields_by_run = {}
            for run, row_count in sorted(row_counts.items()):
                previous_count, self._last_counts[run.entity] = (
                    self._last_counts.get(run.entity),
                    row_count,
                )
                pct_change = percent_change(row_count, previous_count)
                fields_by_run[run] = {
                    ROWS_LOADED: row_count,
                    PREVIOUS_ROWS: previous_count,
                    "pct_change": pct_change,
                }
            self._close(SUCCEEDED, fields_by_run)

    def fail_open_runs(self, reason: str) -> None:
        """Mark all of this job's open runs as failed."""
        with self._lock:
            failure_fields = {"halt_reason": reason[: states.MAX_REASON_LENGTH]}
            self._close(
                states.FAILED, dict.fromkeys(sorted(self._open), failure_fields)
            )

    def _close(
        self, status: str, fields_by_run: Mapping[Run, dict[str, object]]
    ) -> None:
        common_fields = {"status_code": status, "finished_at": self._log.clock()}
        self._log.record(
            [
                {RUN_ID: run.identifier, **common_fields, **fields}
                for run, fields in fields_by_run.items()
            ]
        )
        self._open -= fields_by_run.keys()
