"""Keep driver JVM memory from growing with every table that a job writes.

Query planning and stage submission allocate memory in bursts: heap buffers, and native memory for
the JIT compiler. Little of it stays in use, but the JVM does not return it to the OS.
"""

from contextlib import suppress

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

# A full GC is only worthwhile once the committed heap exceeds this fraction of the maximum.
HEAP_GROWTH_THRESHOLD = 0.4


def release_memory(spark: SparkSession) -> None:
    """Release the driver's unused heap and native memory to the OS.

    No-op in local mode, where tasks run in the same JVM and would reallocate the memory.
    """
    if _is_local_mode(spark):
        return
    runtime = spark._jvm.java.lang.Runtime.getRuntime()
    if runtime.totalMemory() > HEAP_GROWTH_THRESHOLD * runtime.maxMemory():
        runtime.gc()
    # Not every JVM and OS supports native heap trimming.
    with suppress(Py4JError):
        _trim_native_heap(spark)


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _trim_native_heap(spark: SparkSession) -> None:
    """Run ``jcmd System.trim_native_heap``. Py4J can only invoke it via the public interface."""
    jvm = spark._jvm
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    arguments = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    invoke_method.invoke(
        jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(), arguments
    )
