"""Maintenance queries for the bronze files in ``data_dir``."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.bronze import profile, validation
from tidemark.plans.bronze.compaction import DAY_COUNTS, compact_bronze
from tidemark.sources.bronze import read_bronze_table
from tidemark.sources.scratch import new_workspace_path

CUTOFF_MONTH = dt.date(2026, 6, 1)


def bronze_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of every bronze file and quarantine the invalid ones."""
    bronze = read_bronze_table(spark, data_dir)
    return validation.quarantine_files(bronze, new_workspace_path(spark, "quarantine"))


def bronze_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that staging drops, and return their locations and rejection reasons."""
    bronze = read_bronze_table(spark, data_dir)
    return validation.quarantine_records(
        bronze, new_workspace_path(spark, "quarantine")
    ).drop("record")


def bronze_repeated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files with duplicate data, which cause flows to be double-counted."""
    return validation.find_duplicate_files(read_bronze_table(spark, data_dir))


def bronze_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each endpoint's field names and JSON types, with first-seen and last-seen dates."""
    return profile.profile_schema_drift(read_bronze_table(spark, data_dir))


def bronze_first_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record's field names per endpoint and day."""
    return profile.profile_first_records(read_bronze_table(spark, data_dir))


def bronze_compaction(
    spark: SparkSession, data_dir: str, cutoff_month: dt.date = CUTOFF_MONTH
) -> DataFrame:
    """Archive the months before ``cutoff_month`` as Parquet, and count files and records by day."""
    bronze = read_bronze_table(spark, data_dir)
    archive = compact_bronze(bronze, new_workspace_path(spark, "archive"), cutoff_month)
    return archive.read(DAY_COUNTS).select(
        "endpoint_name",
        "dt",
        F.trunc("dt", "month").alias("month"),
        "files",
        "unusable_files",
        "empty_files",
        "records",
        "object_records",
    )
