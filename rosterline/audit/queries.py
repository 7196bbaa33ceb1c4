"""Built-in queries over the extract's historical run log."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rosterline.audit import reports, states
from rosterline.audit.states import RUN_ID
from rosterline.defaults import EXTRACT_TIME, REPORT_DAY
from rosterline.sources.extract import Extract
from rosterline.sources.scratch import new_folder, store_table


def _log(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Extract(spark, sf_dir).table("load_run")


def _store_runs(runs: DataFrame) -> DataFrame:
    return store_table(runs, f"{new_folder(runs.sparkSession, 'log')}/load_run")


def run_row_count_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each successful run's row count with its entity's previous successful run."""
    changes = reports.row_count_change(
        _log(spark, sf_dir).select(
            RUN_ID, "entity_name", reports.ROWS_LOADED, "status_code"
        )
    )
    return changes.drop("status_code")


def run_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each run's duration, row counts, percent change and status, flagging recent runs."""
    runs = _log(spark, sf_dir)
    is_recent = reports.is_recent(runs).alias("is_recent")
    return reports.summarize_runs(reports.with_row_count_change(runs), is_recent)


def load_volume_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find successful loads whose row count is over 20% off the median of the previous five."""
    return reports.detect_volume_anomalies(_log(spark, sf_dir))


def refresh_cycle_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each past refresh cycle's duration, outcome and the entity at which it stopped."""
    return reports.summarize_refresh_cycles(_log(spark, sf_dir))


def fail_open_runs(
    spark: SparkSession,
    sf_dir: str,
    as_of: date = REPORT_DAY,
    reason: str = "Source connection lost.",
    now: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Mark open runs from the ``as_of`` batch onward as failed, then write and return the log."""
    runs = _log(spark, sf_dir)
    first_run_id = runs.filter(col("started_at") >= as_of).agg(F.min(RUN_ID)).scalar()
    return _store_runs(states.mark_failed_runs(runs, first_run_id, reason, now))


def abandon_stale_runs(
    spark: SparkSession, sf_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Mark stale runs as abandoned, write the log and flag open runs that still block a load."""
    runs = _store_runs(states.mark_stale_runs(_log(spark, sf_dir), now))
    return runs.withColumn("blocks_new_load", states.has_status(states.RUNNING))
