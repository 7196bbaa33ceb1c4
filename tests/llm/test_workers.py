"""Test the size limits on batches passed to the executors' Python workers."""

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, repeat

from rosterline.llm import workers


def test_batch_byte_size_is_bounded_for_long_texts(spark):
    texts_df = spark.range(0, 60, 1, 1).select(repeat(lit("x"), 500_000).alias("text"))
    count_slice_rows = workers.make_batch_udf(
        spark, lambda texts: {"rows": [len(texts)] * len(texts)}, "rows int"
    )

    @arrow_udf("long")
    def count_batch_rows(batch: pa.Array) -> pa.Array:
        return pa.repeat(len(batch), len(batch))

    max_slice_rows, max_batch_rows = texts_df.agg(
        F.max(count_slice_rows("text")["rows"]), F.max(count_batch_rows("text"))
    ).first()
    assert max_slice_rows * 500_000 <= workers.SLICE_BYTES
    assert (max_batch_rows - 1) * 500_000 <= workers.BATCH_BYTES
