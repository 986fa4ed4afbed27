"""Entry points that run the scheduled pipelines on the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from tidemark.plans.daily.run import run_daily_pipeline, summarize_subnets
from tidemark.sources.bronze import read_bronze_table
from tidemark.sources.scratch import new_workspace_path
from tidemark.sources.tables import CALL_LOG_TABLES, read_tables


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest, transform, alerts and dashboard export, and return one row per subnet."""
    report = run_daily_pipeline(
        *read_tables(spark, data_dir, *CALL_LOG_TABLES),
        new_workspace_path(spark, "lake"),
        earlier_bronze=read_bronze_table(spark, data_dir),
    )
    return summarize_subnets(report.gold)
