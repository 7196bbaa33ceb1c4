"""Row counts and status summaries for the tables written by jobs."""

from collections.abc import Mapping
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, max_by

from rosterline.audit.states import ABANDONED, RUN_ID, has_status
from rosterline.codes import MEMBER
from rosterline.functions.text import with_default
from rosterline.operators.reshape import constant_rows, count_table_rows, union_all
from rosterline.plans.refresh import Refresh
from rosterline.sources.tables import CONFORMED_TABLES, SNAPSHOT_TABLES

# Each count runs a separate scan and stage, which allocate buffers on the driver heap.
MAX_CONCURRENT_COUNTS = 4


def entity_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and distinct member count for each table, including empty tables."""
    spark = next(iter(tables.values())).sparkSession
    tagged_dfs = [
        table.select(lit(name).alias("entity_name"), MEMBER, lit(1).alias("rows"))
        for name, table in tables.items()
    ]
    zero_counts = constant_rows(
        spark, [{"entity_name": name, "rows": 0} for name in tables]
    )
    return (
        union_all([*tagged_dfs, zero_counts])
        .groupBy("entity_name")
        .agg(
            F.sum("rows").alias("rows_loaded"), count_distinct(MEMBER).alias("members")
        )
    )


def live_tables(refresh: Refresh) -> dict[str, DataFrame]:
    """Read the live versions of the 12 conformed tables and the refresh's four snapshot tables."""
    warehouse = refresh.warehouse
    snapshots = [refresh.snapshot]
    conformed = {entity: warehouse.read(entity) for entity in CONFORMED_TABLES}
    return conformed | {
        name: warehouse.read_snapshots(name, snapshots) for name in SNAPSHOT_TABLES
    }


def _count_live_rows(refresh: Refresh) -> DataFrame:
    """Return each live table's row count as ``rows_found``, counting tables in small batches."""
    row_counts = [
        {"entity_name": name, "rows_found": lit(row_count).cast("long")}
        for chunk in batched(live_tables(refresh).items(), MAX_CONCURRENT_COUNTS)
        for name, row_count in count_table_rows(
            dict(chunk), "entity_name", "rows_found"
        ).collect()
    ]
    return constant_rows(refresh.warehouse.spark, row_counts)


def warehouse_status(refresh: Refresh) -> DataFrame:
    """Return each entity's live row count, latest run status and abandoned run count."""
    run_stats = (
        refresh.log.runs()
        .filter(col("feed_code").isNull() | refresh.snapshot.matches())
        .groupBy("entity_name")
        .agg(
            max_by("status_code", RUN_ID).alias("last_status"),
            count_if(has_status(ABANDONED)).alias("abandoned_runs"),
        )
    )
    status = _count_live_rows(refresh).join(run_stats, "entity_name", "left")
    return status.withColumn(
        "abandoned_runs", with_default("abandoned_runs", default=0)
    )
