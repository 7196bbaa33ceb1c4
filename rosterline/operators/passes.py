"""Apply any number of settings to the same inputs in batches, to limit query plan size."""

from collections.abc import Callable, Sequence
from itertools import batched

from pyspark.sql import DataFrame

from rosterline.session import run_in_parallel
from rosterline.sources.scratch import create_scratch_dir, store_table, working_tables

# Settings are inlined as literals, and plans get increasingly slow to compile beyond this many.
SETTINGS_PER_PASS = 16

MAX_CONCURRENT_PASSES = 4


def build_in_passes(
    build: Callable[..., DataFrame], settings: Sequence, *inputs: DataFrame
) -> DataFrame:
    """Compute ``build(settings, *inputs)`` in batches. Each setting must produce independent rows.

    With multiple batches, the inputs are computed once and each batch's output is materialized.
    """
    if len(settings) <= SETTINGS_PER_PASS:
        return build(settings, *inputs)
    spark = inputs[0].sparkSession
    batches = list(batched(settings, SETTINGS_PER_PASS))
    output_dir = create_scratch_dir(spark)
    with working_tables(spark) as store:
        materialized = run_in_parallel(spark, store, inputs)

        def run_batch(index: int) -> DataFrame:
            return store_table(
                build(batches[index], *materialized), f"{output_dir}/pass-{index}"
            )

        first, *_ = run_in_parallel(
            spark, run_batch, range(len(batches)), MAX_CONCURRENT_PASSES
        )
    return (
        spark.read.schema(first.schema)
        .option("recursiveFileLookup", True)
        .parquet(output_dir)
    )
