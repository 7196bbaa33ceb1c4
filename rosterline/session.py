"""Configure the Spark session for the library's jobs and run actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when all partitions of one side fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A refresh has many wide plans, so reduce plan construction, explain and codegen overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.dataFrameQueryContext.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings as defaults.

    Cluster and ``spark-submit`` configuration overrides the defaults; ``settings`` overrides both.
    """
    builder = SparkSession.builder.config(map=settings or {})
    if master:
        builder = builder.master(master)
    # Launcher config is only readable once the JVM is up, and memory settings must apply at startup.
    SparkContext._ensure_initialized(
        conf=SparkConf().setAll(list((settings or {}).items()))
    )
    overrides = dict(SparkConf().getAll()) | (settings or {})
    defaults = {
        key: value
        for key, value in RECOMMENDED_SETTINGS.items()
        if key not in overrides
    }
    return builder.config(map=defaults).getOrCreate()


@contextmanager
def changed_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_in_parallel[T, R](
    spark: SparkSession,
    action: Callable[[T], R],
    items: Iterable[T],
    at_once: int | None = None,
) -> list[R]:
    """Run one Spark action per item concurrently, so straggler tasks do not idle the cluster.

    All actions finish before the first error, if any, is raised.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=at_once or max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
