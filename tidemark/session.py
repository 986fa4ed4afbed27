"""Spark session tuning for this library's jobs. The settings are optional and don't affect results."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 6
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One build or micro-batch generates more classes than the default cache of 100 can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site costs several JVM round trips for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # TableStore reads explicit paths; listing a few hundred on the driver is faster than a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tidemark",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the recommended settings; ``settings`` adds to or overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so small jobs don't leave the cluster idle.

    Waits for all actions, then returns their results or raises the first error in argument order.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
    return [future.result() for future in futures]
