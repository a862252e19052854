"""Helpers that keep the resident memory of a long-running application close to its actual usage."""

from __future__ import annotations

import gc
import logging
from functools import cache

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql.functions import java_method, lit


def release_freed_memory(spark: SparkSession) -> bool:
    """Release the driver JVM's freed native memory to the OS. Return False if the JVM does not support this.

    Planning many queries keeps the JIT compiler busy, and the C allocator retains the memory that it frees. This
    can reach hundreds of megabytes, which count against a container's limit. The call is equivalent to
    ``jcmd System.trim_native_heap`` and affects neither the Java heap nor any result.
    """
    jvm = spark._jvm
    arguments = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    # The MBean server's implementation class is private to its module, so it can only be called through its interface.
    methods = jvm.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    try:
        invoke_method.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            arguments,
        )
    except Py4JJavaError as error:
        logging.getLogger(__name__).debug(
            "This JVM cannot trim its native heap: %s", error
        )
        return False
    return True


def shrink_executor_heaps(spark: SparkSession) -> None:
    """Trigger garbage collection on the executors so that they release heap allocated for completed work.

    A heap rarely shrinks without a full GC, and Python workers need memory alongside it. Tasks are assigned to idle
    executors round-robin, so one task per executor should reach them all; a missed executor just keeps its heap size.
    """
    # The count includes the driver, which is the only JVM in local mode.
    n_executors = max(spark._jsc.sc().getExecutorMemoryStatus().size() - 1, 1)
    gc_call = java_method(lit("java.lang.System"), lit("gc"))
    spark.range(n_executors, numPartitions=n_executors).select(gc_call).write.format(
        "noop"
    ).mode("append").save()


@cache
def freeze_loaded_modules() -> None:
    """Exclude the objects a Python worker has loaded so far from garbage collection. Call inside a task; runs once.

    Workers run GC after every task, and traversing NumPy, pandas and Arrow objects can take longer than a short task.
    Frozen objects are still freed by reference counting.
    """
    gc.collect()
    gc.freeze()
