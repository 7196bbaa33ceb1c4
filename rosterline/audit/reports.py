"""Reports over a run log.

A log has only a handful of entities, so every entity is a hot key. Comparisons with previous
runs therefore use ``OrderedRows`` instead of a window partitioned by entity.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    min_by,
    size,
    sort_array,
    when,
)

from rosterline.audit.states import (
    ABANDONED,
    FAILED,
    RUN_ID,
    RUNNING,
    SUCCEEDED,
    has_status,
)
from rosterline.functions.dates import elapsed_seconds
from rosterline.functions.numbers import safe_ratio, widen_integer
from rosterline.operators.reshape import union_all
from rosterline.operators.sequences import OrderedRows
from rosterline.sources.tables import TABLES

ROWS_LOADED = "rows_loaded_count"
PREVIOUS_ROWS = "rows_previous_run_count"

# A publication logs four runs, so the last four cover the final step of a cycle.
RECENT_RUNS = 4


def row_count_change(runs: DataFrame) -> DataFrame:
    """Return successful runs with the row count change since their entity's previous success."""
    successful_runs = OrderedRows.sort(
        runs.filter(has_status(SUCCEEDED)), ["entity_name"], [RUN_ID]
    )
    scaled_delta = (widen_integer(ROWS_LOADED) - widen_integer(PREVIOUS_ROWS)) * 100
    return successful_runs.with_previous(PREVIOUS_ROWS, ROWS_LOADED).rows.select(
        *runs.columns,
        PREVIOUS_ROWS,
        safe_ratio(scaled_delta, PREVIOUS_ROWS, 18, 4).alias("pct_change"),
    )


def with_row_count_change(runs: DataFrame) -> DataFrame:
    """Return all runs, with the ``row_count_change`` columns populated for successful ones."""
    return union_all([row_count_change(runs), runs.filter(~has_status(SUCCEEDED))])


def is_recent(runs: DataFrame, last_n: int = RECENT_RUNS) -> Column:
    """Check whether a run's ID is greater than the maximum ID in ``runs`` minus ``last_n``."""
    return runs.agg(widen_integer(F.max(RUN_ID)) - last_n).scalar() < col(RUN_ID)


def summarize_runs(runs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return each run's duration, row counts, percent change and status, ordered by run ID.

    ``runs`` must already include the row count change columns.
    """
    return runs.select(
        RUN_ID,
        "entity_name",
        "started_at",
        "finished_at",
        elapsed_seconds("started_at", "finished_at").alias("seconds"),
        ROWS_LOADED,
        PREVIOUS_ROWS,
        "pct_change",
        "status_code",
        "halt_reason",
        *extra_cols,
    ).orderBy(RUN_ID)


def detect_volume_anomalies(
    runs: DataFrame, lookback: int = 5, tolerance_pct: int = 20
) -> DataFrame:
    """Find successful runs whose row count is over ``tolerance_pct`` off the trailing median.

    The median covers the previous ``lookback`` successful runs of the same entity and feed. Runs
    with insufficient history are never flagged.
    """
    series_keys = ["entity_name", "feed_code"]
    run_counts = runs.filter(
        has_status(SUCCEEDED) & col(ROWS_LOADED).isNotNull()
    ).select(RUN_ID, *series_keys, ROWS_LOADED)
    history = (
        OrderedRows.sort(run_counts, series_keys, [RUN_ID])
        .with_trailing("earlier", ROWS_LOADED, lookback)
        .rows
    )
    scaled_count = widen_integer(ROWS_LOADED) * 100
    median_count = widen_integer("usual_count")
    direction = when(scaled_count < median_count * (100 - tolerance_pct), "DROP").when(
        scaled_count > median_count * (100 + tolerance_pct), "SPIKE"
    )
    return (
        history.filter(col("earlier")[lookback - 1].isNotNull())
        .select(
            *run_counts.columns,
            sort_array("earlier")[lookback // 2].alias("usual_count"),
        )
        .withColumn("direction", direction)
        .filter(col("direction").isNotNull())
    )


def summarize_refresh_cycles(runs: DataFrame) -> DataFrame:
    """Summarize the log by refresh cycle. Each run of the first entity starts a new cycle.

    The outcome is the worst status in the cycle or, if all runs succeeded, COMPLETE when they cover
    every entity and PARTIAL otherwise. Runs before the first cycle form cycle 0.
    """
    entity_col = col("entity_name")
    entities = list(TABLES)
    ordered_runs = OrderedRows.sort(runs, [], [RUN_ID])
    runs_with_cycle = ordered_runs.with_running_count(
        "cycle_number", entity_col == entities[0]
    ).rows
    loaded_count = size(
        collect_set(when(has_status(SUCCEEDED) & entity_col.isin(entities), entity_col))
    )
    outcome = coalesce(
        *[
            when(bool_or(has_status(status)), status)
            for status in (FAILED, ABANDONED, RUNNING)
        ],
        when(loaded_count == len(entities), "COMPLETE").otherwise("PARTIAL"),
    )
    return runs_with_cycle.groupBy("cycle_number").agg(
        F.min(RUN_ID).alias("first_run_identifier"),
        F.min("started_at").alias("started_at"),
        elapsed_seconds(F.min("started_at"), F.max("finished_at")).alias("seconds"),
        count("*").alias("runs"),
        loaded_count.alias("entities_loaded"),
        outcome.alias("outcome"),
        min_by(entity_col, when(~has_status(SUCCEEDED), col(RUN_ID))).alias(
            "stopped_at"
        ),
    )
