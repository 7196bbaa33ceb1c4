"""Simulate executor loss in a local Spark session."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from threading import Event, Thread

from pyspark.sql import SparkSession


@contextmanager
def losing_shuffle_output(spark: SparkSession, folder: Path) -> Iterator[None]:
    """Repeatedly unregister all shuffle output until a stage fails with FetchFailed.

    The failure is detected from the Spark event log written to `folder`. Raises AssertionError
    on exit if no fetch failure occurred.
    """
    sc, jvm = spark._jsc.sc(), spark._jvm
    conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "losses", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.addSparkListener(listener)
    spark_env, stop_event = sc.env(), Event()

    def has_fetch_failure() -> bool:
        return any(b"FetchFailed" in log.read_bytes() for log in folder.glob("losses*"))

    def drop_shuffle_output() -> None:
        while not stop_event.wait(0.1) and not has_fetch_failure():
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    fault_injector = Thread(target=drop_shuffle_output)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    assert has_fetch_failure(), "no stage had to be run again, so nothing was shown"
