"""Checks for issues staging silently ignores: invalid files, invalid records, duplicate files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.casts import read_integer
from tidemark.functions.json_values import (
    canonical_json,
    to_lossless_json,
    is_object,
    json_integer,
)
from tidemark.operators.joins import join_summary
from tidemark.plans.staging.models import GOLD_MODELS
from tidemark.plans.staging.stage import matches_model_endpoints
from tidemark.sources.envelopes import (
    with_envelope,
    preserve_number_precision,
    explode_records,
)
from tidemark.sources.scratch import materialize
from tidemark.sources.store import Table, TableStore

QUARANTINED_FILES = Table("quarantined_files")
REJECTED_RECORDS = Table("rejected_records")


def reconcile_row_counts(bronze: DataFrame) -> DataFrame:
    """Compare each file's ``declared`` and actual (``found``) row counts and assign a status.

    The status is the first match among ``unreadable``, ``no_array``, ``no_count``, ``mismatch``
    and ``ok``. Only invalid files retain their ``body``.
    """
    declared_count = F.col("declared")
    actual_count = F.col("found")
    status = (
        F.when(F.col("envelope").isNull(), "unreadable")
        .when(actual_count.isNull(), "no_array")
        .when(declared_count.isNull(), "no_count")
        .when(declared_count != actual_count, "mismatch")
        .otherwise("ok")
    )
    return (
        with_envelope(bronze)
        .withColumn("declared", json_integer(F.col("envelope.row_count")))
        .withColumn("found", F.array_size("envelope.data").cast("bigint"))
        .withColumn("status", status)
        .withColumn("body", F.when(F.col("status") != "ok", F.col("body")))
        .select(
            "object_key",
            "endpoint_name",
            "dt",
            declared_count,
            actual_count,
            "status",
            "body",
        )
    )


def quarantine_files(bronze: DataFrame, quarantine_root: str) -> DataFrame:
    """Quarantine invalid files with their body and status, and return every file's status."""
    file_statuses = materialize(reconcile_row_counts(bronze))
    store = TableStore(bronze.sparkSession, quarantine_root)
    store.publish(QUARANTINED_FILES, file_statuses.where(F.col("status") != "ok"))
    return file_statuses.drop("body")


def rejected_records(bronze: DataFrame) -> DataFrame:
    """Return the records that staging drops for a missing or invalid netuid, with the reason."""
    files = preserve_number_precision(
        bronze.where(matches_model_endpoints(GOLD_MODELS))
    )
    # Staging parses numbers without precision escaping, so re-parse the netuid the same way.
    netuid_json = to_lossless_json(F.try_variant_get("record", "$.netuid", "variant"))
    netuid_text = F.col("netuid_text")
    reason = (
        F.when(~is_object(F.col("record")), "not_object")
        .when(netuid_text.isNull(), "no_netuid")
        .otherwise("bad_netuid")
    )
    return (
        explode_records(files, "variant")
        .withColumn("netuid_text", F.try_parse_json(netuid_json).cast("string"))
        .where(F.col("position").isNotNull() & read_integer(netuid_text).isNull())
        .select(
            "object_key",
            "position",
            "endpoint_name",
            reason.alias("reason"),
            to_lossless_json(F.col("record")).alias("record"),
        )
    )


def quarantine_records(bronze: DataFrame, quarantine_root: str) -> DataFrame:
    """Publish the rejected records with their JSON, and return the published table."""
    store = TableStore(bronze.sparkSession, quarantine_root)
    return store.publish(REJECTED_RECORDS, rejected_records(bronze))


def find_duplicate_files(bronze: DataFrame) -> DataFrame:
    """Find files whose records duplicate an earlier file from the same endpoint.

    Files are grouped by the SHA-256 of their canonicalized data, which avoids shuffling bodies and
    pairwise comparisons. Each duplicate references its group's earliest file as ``original_key``.
    """
    data = F.col("envelope.data")
    fingerprints = materialize(
        with_envelope(preserve_number_precision(bronze)).select(
            "object_key",
            "endpoint_name",
            "landed_at",
            F.array_size(data).cast("bigint").alias("records"),
            F.unhex(F.sha2(canonical_json(data), 256)).alias("fingerprint"),
        )
    ).where(F.col("records") > 0)

    dedup_keys = ["endpoint_name", "fingerprint"]
    duplicate_groups = (
        fingerprints.groupBy(*dedup_keys)
        .agg(
            F.min_by("object_key", F.struct("landed_at", "object_key")).alias(
                "original_key"
            ),
            F.count("*").alias("copies"),
        )
        .where(F.col("copies") > 1)
    )
    return (
        join_summary(fingerprints, duplicate_groups, dedup_keys)
        .where(F.col("object_key") != F.col("original_key"))
        .select("object_key", "endpoint_name", "original_key", "records", "copies")
    )
