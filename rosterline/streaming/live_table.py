"""Tables maintained by Structured Streaming queries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rosterline.session import changed_settings
from rosterline.sources.merged_table import MergedTable, UpsertedTable
from rosterline.sources.schemas import SOURCE_SCHEMAS

# State holds every row ID ever seen, so store it off-heap unless the session overrides this.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Approximate size limit for a micro-batch when no file limit is set.
BATCH_BYTES = 8 * 1024**3

type Step = Callable[[DataFrame], DataFrame]


def read_source_stream(
    spark: SparkSession, source: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a source's Parquet files recursively from ``path``, using its declared schema."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[source]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES).parquet(path)


@dataclass(frozen=True)
class LiveTable:
    """A configured stream writer and a ``read`` function for its output table.

    Data is stored in ``<folder>/table`` and the checkpoint in ``<folder>/progress``. A query
    restarted on the same folder resumes from the checkpoint without losing or duplicating rows.
    """

    spark: SparkSession
    writer: DataStreamWriter
    folder: str
    read: Callable[[], DataFrame]

    def start(
        self, state_partitions: int | None = None, **trigger: object
    ) -> StreamingQuery:
        """Start the query with a trigger such as ``processingTime="1 minute"``.

        The first run fixes ``state_partitions`` in the checkpoint. Each partition adds overhead to
        every micro-batch, so the default is one per core rather than the session's shuffle setting.
        """
        query_settings = {
            "spark.sql.shuffle.partitions": (
                state_partitions or self.spark.sparkContext.defaultParallelism
            ),
            **{
                name: self.spark.conf.get(name, value)
                for name, value in STATE_STORE_SETTINGS.items()
            },
        }
        writer = self.writer.option("checkpointLocation", f"{self.folder}/progress")
        # The query copies the session config at startup, so a temporary override is enough.
        with changed_settings(self.spark, query_settings):
            return writer.trigger(**trigger).start()

    def catch_up(self, state_partitions: int | None = None) -> DataFrame:
        """Process all available data, stop the query, and return the table."""
        self.start(state_partitions, availableNow=True).awaitTermination()
        return self.read()


def _build_merge_sink(
    stream_df: DataFrame,
    folder: str,
    table: MergedTable,
    batch_filter: Step | None = None,
) -> LiveTable:
    def merge_batch(input_df: DataFrame, _batch_id: int) -> None:
        batch_df = (batch_filter(input_df) if batch_filter else input_df).persist()
        try:
            table.merge(batch_df)
        finally:
            batch_df.unpersist()

    def read() -> DataFrame:
        """Read the table, or return an empty Parquet scan if no batch has been merged yet."""
        return (
            table.read()
            if table.merges()
            else table.spark.read.schema(stream_df.schema).parquet()
        )

    writer = stream_df.writeStream.outputMode("update").foreachBatch(merge_batch)
    return LiveTable(table.spark, writer, folder, read)


def merge_into_table(
    stream_df: DataFrame, folder: str, reduce: Step, batch_filter: Step | None = None
) -> LiveTable:
    """Merge each micro-batch into a stored table, which serves as the only state.

    A batch may be replayed after a failure, so duplicate rows must not affect ``reduce``.
    ``batch_filter`` runs before the merge and may use any batch operations that keep the columns.
    """
    table = MergedTable(stream_df.sparkSession, f"{folder}/table", reduce)
    return _build_merge_sink(stream_df, folder, table, batch_filter)


def upsert_into_table(
    aggregated_df: DataFrame, folder: str, key_columns: Sequence[str]
) -> LiveTable:
    """Upsert the updated rows of a streaming aggregation into a stored table."""
    return _build_merge_sink(
        aggregated_df,
        folder,
        UpsertedTable(aggregated_df.sparkSession, f"{folder}/table", key_columns),
    )


def append_to_table(stream_df: DataFrame, folder: str) -> LiveTable:
    """Append each row exactly once to a Parquet table."""
    path = f"{folder}/table"
    writer = stream_df.writeStream.format("parquet").option("path", path)
    reader = stream_df.sparkSession.read.schema(stream_df.schema)
    return LiveTable(
        stream_df.sparkSession, writer, folder, lambda: reader.parquet(path)
    )
