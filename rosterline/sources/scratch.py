"""Scratch directories and intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from rosterline.sources.files import Location

type Store = Callable[[DataFrame], DataFrame]


def get_scratch_root(spark: SparkSession) -> Location:
    """The folder named in ``spark.checkpoint.dir``, which every executor can reach.

    Where that is unset, the context's checkpoint folder serves. Only a local session, whose
    executors share its disk, falls back on a temporary folder, which goes when the session does.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        temp_dir = Location(spark, f"file://{tempfile.gettempdir()}").new_folder(
            "rosterline"
        )
        temp_dir.remove_at_exit()
        sc.setCheckpointDir(temp_dir.path)
        root = sc.getCheckpointDir()
    return Location(spark, root)


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory in shared storage and return its path."""
    return get_scratch_root(spark).new_folder(f"rosterline-{purpose}").path


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory in shared storage, deleted on exit, and return its path."""
    scratch_dir = get_scratch_root(spark).new_folder("rosterline-step")
    scratch_dir.remove_at_exit()
    return scratch_dir.path


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The path must not already exist."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to shared storage.

    Unlike a cache, the copy survives executor loss. Downstream reads get column pruning and
    accurate size statistics. The files are deleted when the application exits.
    """
    return store_table(df, f"{create_scratch_dir(df.sparkSession)}/rows")


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialize`` whose output is deleted when the context exits."""
    scratch_dir = get_scratch_root(spark).new_folder("rosterline-work")
    try:
        yield lambda df: store_table(df, f"{scratch_dir.path}/{uuid4().hex}")
    finally:
        scratch_dir.remove()


def materialize_counting(
    df: DataFrame, store: Store = materialize, /, **conditions: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize a DataFrame and count the rows matching each named condition in the same pass."""
    observation = Observation()
    count_exprs = [
        count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return store(df.observe(observation, *count_exprs)), observation.get
