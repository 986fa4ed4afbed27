"""Look up queries and streaming jobs by name for the CLI."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark import plans
from tidemark.plans.staging.models import POOLS
from tidemark.sources.bronze import stream_bronze
from tidemark.sources.tables import read_tables, stream_tables
from tidemark.streaming import flows, landing, owners, pools
from tidemark.streaming.job import StreamJob

Query = Callable[[SparkSession, str], DataFrame]

# Job name -> (factory function, streaming source tables, static lookup tables).
STREAM_JOBS = {
    "landing": (landing.landing_job, ["api_responses"], ["ingest_runs", "endpoints"]),
    "daily_close": (pools.daily_close_job, ["bronze_files"], []),
    "hourly_candles": (pools.hourly_candle_job, ["pool_snapshots"], []),
    "absorption": (pools.absorption_job, ["pool_snapshots", "flow_records"], []),
    "latest_table": (
        pools.latest_table_job,
        ["pool_snapshots", "subnet_snapshots"],
        [],
    ),
    "flow_totals": (flows.daily_totals_job, ["flow_records"], []),
    "flow_alerts": (flows.flow_alert_job, ["flow_records"], []),
    "owner_sell": (
        owners.owner_sell_job,
        ["transfers"],
        ["exchange_wallets", "subnet_snapshots"],
    ),
}


def named_queries() -> dict[str, Query]:
    """Return the public functions of all ``queries`` modules, keyed by name."""
    packages = [
        f"tidemark.plans.{module_info.name}"
        for module_info in pkgutil.iter_modules(plans.__path__)
    ]
    queries_by_name = {}
    for package in [*packages, "tidemark.streaming"]:
        module = importlib.import_module(f"{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries_by_name[name] = function
    return dict(sorted(queries_by_name.items()))


def stream_job(
    spark: SparkSession,
    name: str,
    data_dir: str,
    bronze_root: str,
    json_dir: str | None = None,
) -> StreamJob:
    """Build a streaming job over the tables in ``data_dir``. Only ``landing`` writes to bronze.

    If ``json_dir`` is set, ``landing`` writes there instead and ``daily_close`` streams from it.
    """
    job_factory, source_names, lookup_names = STREAM_JOBS[name]
    if json_dir and name == "daily_close":
        return job_factory(stream_bronze(spark, json_dir, POOLS.endpoint_name))
    tables = [
        *stream_tables(spark, data_dir, *source_names),
        *read_tables(spark, data_dir, *lookup_names),
    ]
    return (
        job_factory(*tables, json_dir or bronze_root)
        if name == "landing"
        else job_factory(*tables)
    )
