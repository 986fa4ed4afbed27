"""Ingest jobs and audits over the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.ingest import audits, limits
from tidemark.sources.scratch import materialize, new_workspace_path
from tidemark.sources.tables import CALL_LOG_TABLES, read_table, read_tables


def api_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run's calls against the API's per-minute rate limit."""
    return limits.audit_rate_limit(read_table(spark, data_dir, "api_responses"))


def api_retry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each retry was allowed by the retry policy and respected its backoff."""
    return limits.audit_retries(read_table(spark, data_dir, "api_responses"))


def api_quota_usage(
    spark: SparkSession, data_dir: str, quota: int = limits.CALLS_PER_MONTH
) -> DataFrame:
    """Track daily calls against the monthly quota and flag projected overruns."""
    return limits.compute_quota_usage(
        read_table(spark, data_dir, "api_responses"), quota
    )
