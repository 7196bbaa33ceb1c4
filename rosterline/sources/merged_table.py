"""Incrementally merge batches into a Parquet table without a full rewrite per batch."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, desc, lit
from pyspark.sql.types import StructType

from rosterline.operators.ranking import keep_first_per_key
from rosterline.operators.reshape import union_all
from rosterline.sources.files import Location, NewFolder

# A merge compacts layers, newest first, while each has at most this many times the rows so far.
LAYER_GROWTH_FACTOR = 4


class Layer(NamedTuple):
    folder: str
    rows: int


class MergedTable:
    """A merge-on-read table with one row per key, using ``reduce`` to merge in new rows.

    ``reduce`` must return one row per key. If it is insensitive to row order and duplicates, as a
    maximum is, then merges are order-independent and idempotent.

    A merge compacts its batch with the newest layers that are not much larger than it, and leaves
    larger, older layers untouched. This keeps the cost in line with the batch size and the number
    of layers small. If there are multiple layers, ``reduce`` is applied again on read.

    A state file lists the layers and is committed last, so a failed merge can be retried. Only one
    writer may run at a time. The writer deletes its own obsolete directories, and a DataFrame
    returned by ``read`` stays valid for one more merge.
    """

    def __init__(
        self, spark: SparkSession, path: str, reduce: Callable[[DataFrame], DataFrame]
    ):
        self.spark = spark
        self._reduce = reduce
        self._root = Location(spark, path)
        self._state_file = self._root / "state.json"
        self._own_folders: list[NewFolder] = []

    def merges(self) -> int:
        """Return the number of committed merges."""
        return self._state()["merges"]

    def layers(self) -> list[Layer]:
        """Return the table's layers, oldest and largest first."""
        return self._state()["layers"]

    def read(self) -> DataFrame:
        """Read the table as of its latest merge."""
        state = self._state()
        if not state["layers"]:
            raise FileNotFoundError(
                f"Nothing has been merged into {self._root.path} yet."
            )
        df = self._scan(state["layers"], StructType.fromJson(state["schema"]))
        return df if len(state["layers"]) == 1 else self._reduce(df)

    def merge(self, df: DataFrame) -> None:
        """Merge a batch into the table. The batch is read twice, so materialize or cache it."""
        state = self._state()
        previous_layers = state["layers"]
        retained_layers = list(previous_layers)
        row_count = df.count() if previous_layers else 0
        if previous_layers and not row_count:
            return
        while (
            retained_layers
            and retained_layers[-1].rows <= LAYER_GROWTH_FACTOR * row_count
        ):
            row_count += retained_layers.pop().rows
        if layers_to_compact := previous_layers[len(retained_layers) :]:
            df = df.unionByName(self._scan(layers_to_compact, df.schema))
        merged_df = self._reduce(df) if retained_layers else self._reduce_whole(df)

        layer_dir = self._root.new_folder("layer")
        observation = Observation()
        self._own_folders.append(layer_dir)
        observed_df = merged_df.observe(observation, count("*").alias("rows"))
        observed_df.write.mode("append").parquet(layer_dir.path)
        layers = [*retained_layers, Layer(layer_dir.name, observation.get["rows"])]
        self._state_file.write_json(
            {
                "merges": state["merges"] + 1,
                "layers": layers,
                "schema": merged_df.schema.jsonValue(),
            }
        )

        in_use = {layer.folder for layer in (*previous_layers, *layers)}
        for stale_dir in [
            folder for folder in self._own_folders if folder.name not in in_use
        ]:
            stale_dir.remove()
            self._own_folders.remove(stale_dir)

    def _reduce_whole(self, df: DataFrame) -> DataFrame:
        """Reduce rows in a full compaction, when no older layer remains."""
        return self._reduce(df)

    def _state(self) -> dict:
        state = self._state_file.read_json() or {"merges": 0, "layers": []}
        return state | {"layers": [Layer(*layer) for layer in state["layers"]]}

    def _scan(self, layers: Sequence[Layer], schema: StructType) -> DataFrame:
        paths = [f"{self._root.path}/{layer.folder}" for layer in layers]
        return self.spark.read.schema(schema).parquet(*paths)


class UpsertedTable(MergedTable):
    """A merged table with last-write-wins upserts and deletes by key."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        super().__init__(
            spark, path, lambda df: keep_first_per_key(df, key, [desc("_merge")])
        )
        self._key = key

    def read(self) -> DataFrame:
        return super().read().filter(~col("_deleted")).drop("_merge", "_deleted")

    def merge(self, df: DataFrame, deletions: DataFrame | None = None) -> None:
        """Upsert ``df`` and delete the keys in ``deletions``. Keys must be unique across both."""
        changes = [df.withColumn("_deleted", lit(False))]
        if deletions is not None:
            changes.append(deletions.select(*self._key, lit(True).alias("_deleted")))
        super().merge(union_all(changes).withColumn("_merge", lit(self.merges())))

    def _reduce_whole(self, df: DataFrame) -> DataFrame:
        return self._reduce(df).filter(~col("_deleted"))
