"""Run this package's batch functions in the executors' Python workers."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from io import BytesIO
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import rosterline
from rosterline.sources.scratch import get_scratch_root

# Target bytes of text per batch function call. A single longer text is passed whole.
SLICE_BYTES = 2_000_000

# Default Arrow batches are far larger, and both the JVM and Python hold them and results off-heap.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * SLICE_BYTES

type Columns = Mapping[str, Sequence | np.ndarray | pa.Array]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on all current and future executors via shared storage.

    Skipped if the library was imported from an archive, since ``--py-files`` already shipped it.
    """
    root = Path(rosterline.__file__).parent
    if spark.sparkContext in _shipped_contexts or not root.is_dir():
        return
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for path in root.rglob("*.py"):
            archive.writestr(
                path.relative_to(root.parent).as_posix(), path.read_bytes()
            )
    folder = get_scratch_root(spark).new_folder("rosterline-code")
    folder.remove_at_exit()
    target = folder / f"{folder.name}.zip"
    target.create(buffer.getvalue())
    spark.sparkContext.addPyFile(target.path)
    _shipped_contexts.add(spark.sparkContext)


def slice_batch(texts: pa.Array) -> Iterator[slice]:
    """Split a string or binary array into row slices of about ``SLICE_BYTES`` each."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    boundaries = (np.flatnonzero(np.diff(cumulative_bytes // SLICE_BYTES)) + 1).tolist()
    return map(slice, [0, *boundaries], [*boundaries, len(texts)])


def make_batch_udf(
    spark: SparkSession, batch_fn: Callable[..., Columns], schema: str
) -> Callable[..., Column]:
    """Wrap a function that maps lists of values to named result columns as a struct-valued UDF.

    Its first argument is the text column, whose byte size determines the number of rows per call.
    Also sets a small Arrow batch size on the session if none is configured.
    """
    ship_library(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    spark_type = DataType.fromDDL(schema)
    fields = list(to_arrow_type(spark_type))

    def process_slice(columns: Sequence[pa.Array], rows: slice) -> pa.Array:
        results = batch_fn(*[column[rows].to_pylist() for column in columns])
        arrays = [pa.array(results[field.name], field.type) for field in fields]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [process_slice(columns, rows) for rows in slice_batch(columns[0])]
        )

    return arrow_udf(process_batch, spark_type)
