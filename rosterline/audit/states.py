"""Run state transitions: from running to succeeded, failed or abandoned."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from rosterline.functions.dates import timestamp_ntz_literal
from rosterline.sources.merged_table import MergedTable

RUN_ID = "run_identifier"
RUNNING = "RUNNING"
SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
ABANDONED = "ABANDONED"

STALE_HOURS = 4
MAX_REASON_LENGTH = 400
ABANDONED_REASON = "No completion recorded. Session terminated."

# Columns set by a run's start event. All other non-key columns come from its end event.
START_EVENT_COLUMNS = ("entity_name", "reference_date", "feed_code", "started_at")


def has_status(status: str) -> Column:
    """Check whether a run's status equals ``status``."""
    return col("status_code") == status


def fold_run_events(events: DataFrame) -> DataFrame:
    """Reduce start and end events to one row per run, tolerating duplicates and any ordering.

    A start event never reopens a closed run, and the latest end event takes precedence. Each output
    row is itself a valid event, so stored rows can be merged incrementally with new events.
    """
    end_event_cols = [
        name for name in events.columns if name not in (RUN_ID, *START_EVENT_COLUMNS)
    ]
    precedence = [
        (~has_status(RUNNING)).alias("closed"),
        col("finished_at").alias("closed_at"),
    ]
    aggregated_df = events.groupBy(RUN_ID).agg(
        *[F.max(name).alias(name) for name in START_EVENT_COLUMNS],
        F.max(struct(*precedence, *end_event_cols)).alias("last"),
    )
    return aggregated_df.select(
        RUN_ID, *START_EVENT_COLUMNS, *[f"last.{name}" for name in end_event_cols]
    )


def merge_run_events(events: DataFrame, path: str) -> DataFrame:
    """Merge a batch of events into the run table at ``path`` and return the updated table."""
    table = MergedTable(events.sparkSession, path, fold_run_events)
    table.merge(events)
    return table.read()


def mark_failed_runs(
    runs: DataFrame, min_run_id: int | Column, reason: str, now: datetime
) -> DataFrame:
    """Mark open runs with an ID of at least ``min_run_id`` as failed."""
    return _close(runs, col(RUN_ID) >= min_run_id, FAILED, reason, now)


def mark_stale_runs(
    runs: DataFrame, now: datetime, stale_hours: float = STALE_HOURS
) -> DataFrame:
    """Mark runs that have been open for at least ``stale_hours`` as abandoned."""
    cutoff = timestamp_ntz_literal(now - timedelta(hours=stale_hours))
    return _close(runs, col("started_at") <= cutoff, ABANDONED, ABANDONED_REASON, now)


def _close(
    runs: DataFrame, condition: Column, status: str, reason: str, now: datetime
) -> DataFrame:
    updates = {
        "status_code": lit(status),
        "finished_at": timestamp_ntz_literal(now),
        "halt_reason": lit(reason[:MAX_REASON_LENGTH]),
    }
    should_close = has_status(RUNNING) & condition
    return runs.withColumns(
        {
            name: when(should_close, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )
