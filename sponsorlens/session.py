"""Helpers for creating Spark sessions and running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings only affect performance. Every job returns the same rows without them.
SETTINGS = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that adds a shuffle for a downstream aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM never JIT-compiles larger methods, so falling back from whole-stage codegen is faster.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Reports share most of their generated code; the default cache of 100 classes evicts it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for each column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Local mode runs everything in one JVM, and batch jobs need throughput rather than short GC pauses.
LOCAL_SETTINGS = {"spark.driver.extraJavaOptions": "-XX:+UseParallelGC"}

MAX_CONCURRENT_ACTIONS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. Under spark-submit, leave `master` unset."""
    local_settings = LOCAL_SETTINGS if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName("sponsorlens").config(
        map={**SETTINGS, **local_settings, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_child_session(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session that inherits the caller's SQL settings but isolates its temp views and config changes."""
    child = spark.newSession()
    changed_settings = spark.conf.getAll.items() - child.conf.getAll.items()
    inherited_settings = {
        name: value for name, value in changed_settings if spark.conf.isModifiable(name)
    }
    for name, value in {**inherited_settings, **(settings or {})}.items():
        child.conf.set(name, value)
    return child


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run `action` for each item concurrently, so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
