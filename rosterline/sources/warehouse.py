"""Storage layer for the conformed tables and published snapshots."""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, when

from rosterline.codes import BATCH_ID, SNAPSHOT_KEY
from rosterline.memory import release_memory
from rosterline.sources.files import Location
from rosterline.sources.scratch import new_folder
from rosterline.sources.tables import CONFORMED_TABLES, SNAPSHOT_TABLES, TABLES


class UnfinishedTableError(RuntimeError):
    """Raised when a required table or snapshot has not been fully written."""


class SnapshotId(NamedTuple):
    """Identifies the snapshot for one recipient feed and reference date."""

    reference_date: date
    feed_code: str

    @property
    def folder(self) -> str:
        """The snapshot's relative path, with the feed code URL-encoded to make it path-safe."""
        return f"{self.reference_date}/feed-{quote(self.feed_code, safe='')}"

    def matches(self) -> Column:
        """Return a predicate that matches this snapshot's rows."""
        same_date = col("reference_date") == self.reference_date
        return same_date & (col("feed_code") == self.feed_code)


def snapshot_table(
    spark: SparkSession, snapshots: Sequence[SnapshotId], **columns: Sequence
) -> DataFrame:
    """Build a DataFrame with one row per snapshot, containing its key and any extra ``columns``."""
    key_columns = {
        "reference_date": pa.array([s.reference_date for s in snapshots], pa.date32()),
        "feed_code": pa.array([s.feed_code for s in snapshots], pa.string()),
    }
    return spark.createDataFrame(pa.table(key_columns | columns))


class Warehouse:
    """Parquet tables under one root, partitioned by the run that wrote each row.

        conformed/<entity>/insert_batch_id=<run>
        published/<entity>/reference_date=<date>/feed_code=<feed>/insert_batch_id=<run>

    A small file under ``state`` records the live run for each table and snapshot. To replace one,
    a job writes a new partition and then commits it by updating that file. Readers never see
    partial writes, and a failed job leaves the last committed version in place. Nothing is deleted;
    ``superseded`` lists the partitions that a retention policy may remove.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the warehouse at ``root``, or create one in a new directory in shared storage."""
        self.spark = spark
        self.root = str(root or new_folder(spark, "warehouse"))

    def path(self, entity: str) -> str:
        """Return a table's base path, which contains the partitions of all its runs."""
        layer = "conformed" if entity in CONFORMED_TABLES else "published"
        return f"{self.root}/{layer}/{entity}"

    def live_runs(self, dataset: str | SnapshotId) -> dict[str, int]:
        """Return the live run ID per entity for a conformed table or snapshot."""
        return self._state(dataset)["runs"]

    def origin(self, entity: str) -> str | None:
        """Return the source of a conformed table's live rows, if the load recorded one."""
        return self._state(entity).get("origin")

    def file_type(self, snapshot: SnapshotId) -> str | None:
        """Return the feed's file type at the time the live snapshot was published."""
        return self._state(snapshot).get("file_type")

    def make_live(
        self,
        dataset: str | SnapshotId,
        runs: Mapping[str, int],
        metadata: Mapping[str, str | None] | None = None,
    ) -> None:
        """Atomically commit ``runs`` as live for a conformed table or all tables of a snapshot.

        ``metadata`` is stored with the commit: a table's origin, or a snapshot's file_type.
        """
        self._state_file(dataset).write_json({"runs": runs, **(metadata or {})})

    def clear(self, dataset: str | SnapshotId) -> None:
        """Clear the live runs of a conformed table or snapshot so that it reads as empty."""
        if self.live_runs(dataset):
            self.make_live(dataset, {})

    def is_complete(self, dataset: str | SnapshotId) -> bool:
        """Return whether a conformed table or snapshot was fully written and not cleared since."""
        entities = (
            SNAPSHOT_TABLES.keys() if isinstance(dataset, SnapshotId) else {dataset}
        )
        return self.live_runs(dataset).keys() == entities

    def require_complete(self, *datasets: str | SnapshotId) -> None:
        """Raise UnfinishedTableError if any given conformed table or snapshot is incomplete."""
        incomplete = [dataset for dataset in datasets if not self.is_complete(dataset)]
        if incomplete:
            raise UnfinishedTableError(f"Not complete in {self.root}: {incomplete}")

    def read(self, entity: str, run: int | None = None) -> DataFrame:
        """Read one run of a conformed table. Defaults to the live run; empty if there is none."""
        runs = self.live_runs(entity).values() if run is None else [run]
        return self._scan(entity, [f"{BATCH_ID}={run_id}" for run_id in runs])

    def write(self, entity: str, rows: DataFrame, run: int) -> int:
        """Write a run's partition of a conformed table, uncommitted, and return its row count."""
        observation = Observation()
        projected_df = rows.selectExpr(*CONFORMED_TABLES[entity].columns)
        observed_df = projected_df.observe(observation, count("*").alias("rows"))
        observed_df.write.parquet(f"{self.path(entity)}/{BATCH_ID}={run}")
        release_memory(self.spark)
        return observation.get["rows"]

    def read_snapshots(self, entity: str, snapshots: Sequence[SnapshotId]) -> DataFrame:
        """Read the live rows of the given snapshots from a published table."""
        runs = {
            snapshot: self.live_runs(snapshot).get(entity) for snapshot in snapshots
        }
        return self.read_runs(
            entity, {s: run for s, run in runs.items() if run is not None}
        )

    def read_runs(self, entity: str, runs: Mapping[SnapshotId, int]) -> DataFrame:
        """Read the rows the given runs wrote to a published table, whether or not they are live."""
        table_dir = Location(self.spark, self.path(entity))
        date_partitions = sorted(
            {f"reference_date={snapshot.reference_date}" for snapshot in runs}
        )
        df = self._scan(
            entity, [name for name in date_partitions if (table_dir / name).exists()]
        )
        # Spark reads an empty partition value back as null.
        return df.filter(col(BATCH_ID).isin([*runs.values()])).fillna({"feed_code": ""})

    def write_runs(
        self, entity: str, rows: DataFrame, runs: Mapping[SnapshotId, int]
    ) -> dict[SnapshotId, int]:
        """Append multiple snapshots to a published table in one write, without committing them.

        ``runs`` maps each snapshot to the run ID for its rows. Returns the row count per snapshot.
        """
        batch_id = coalesce(
            *[when(snapshot.matches(), run) for snapshot, run in runs.items()]
        )
        count_exprs = [
            count_if(col(BATCH_ID) == run).alias(str(run)) for run in runs.values()
        ]
        observation = Observation()
        (
            rows.selectExpr(*SNAPSHOT_TABLES[entity].columns)
            .withColumn(BATCH_ID, batch_id.cast("long"))
            .observe(observation, *count_exprs)
            .write.mode("append")
            .partitionBy(*SNAPSHOT_KEY, BATCH_ID)
            .parquet(self.path(entity))
        )
        release_memory(self.spark)
        counts_by_run = observation.get
        return {snapshot: counts_by_run[str(run)] for snapshot, run in runs.items()}

    def superseded(self) -> list[str]:
        """List the partition directories that are not live. Call only while no job is running."""
        root = Location(self.spark, self.root)
        state_files = [
            Location(self.spark, path) for path in root.find("state/{*.json,*/*.json}")
        ]
        live_run_ids = {
            run for file in state_files for run in file.read_json()["runs"].values()
        }
        partition_dirs = root.find(f"{{conformed/*,published/*/*/*}}/{BATCH_ID}=*")
        return [
            path
            for path in partition_dirs
            if int(path.rpartition("=")[2]) not in live_run_ids
        ]

    def _scan(self, entity: str, partitions: Sequence[str]) -> DataFrame:
        table = TABLES[entity].stamped
        path = self.path(entity)
        if not partitions:
            return table.empty(self.spark)
        reader = self.spark.read.schema(table.ddl).option("basePath", path)
        return reader.parquet(*[f"{path}/{name}" for name in partitions]).selectExpr(
            *table.columns
        )

    def _state(self, dataset: str | SnapshotId) -> dict:
        return self._state_file(dataset).read_json() or {"runs": {}}

    def _state_file(self, dataset: str | SnapshotId) -> Location:
        name = dataset.folder if isinstance(dataset, SnapshotId) else dataset
        return Location(self.spark, f"{self.root}/state/{name}.json")
