"""Tests for reading, validating and compacting the bronze layer. All input files are synthetic."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from tests.support.rows import bronze_file, day, envelope, table, write_bronze
from tidemark.plans.bronze import compaction, profile, validation
from tidemark.plans.bronze.compaction import ARCHIVE, compact_bronze, stage_with_archive
from tidemark.plans.staging.models import POOLS, SUBNETS
from tidemark.plans.staging.stage import stage, stage_as_view
from tidemark.sources.bronze import read_bronze, upsert_bronze_files
from tidemark.sources.store import TableStore

MAY = dt.date(2026, 5, 1)
ELEMENTS = [
    {"netuid": 1, "price": "0.5", "extra": [{}]},
    None,
    '{"netuid": 2}',
    {"netuid": "x"},
]
FILES = [
    bronze_file("pools", "march", envelope(ELEMENTS)),
    bronze_file("pools", "cut", envelope(ELEMENTS)[:-5]),
    bronze_file("pools", "empty", ""),
    bronze_file(
        "pools", "a b+c%20d", json.dumps({"data": [{"netuid": 3}]}, indent=2), 35
    ),
    bronze_file("pools", "may", envelope([{"netuid": 4}]), 70),
]


def test_reading_directory_matches_bronze_table(spark, tmp_path):
    directory_df = read_bronze(spark, write_bronze(tmp_path, FILES))
    table_df = table(spark, "bronze_files", FILES)
    assert directory_df.dtypes == table_df.dtypes
    assert_same_rows(directory_df.drop("landed_at"), table_df.drop("landed_at"))


def test_endpoint_and_date_filters_prune_partitions(spark, tmp_path):
    bronze_df = read_bronze(spark, write_bronze(tmp_path, FILES))
    partition_counts = {
        condition: bronze_df.where(condition).rdd.getNumPartitions()
        for condition in ("true", "dt >= '2026-05-01'", "endpoint_name = 'subnets'")
    }
    assert list(partition_counts.values()) == sorted(
        set(partition_counts.values()), reverse=True
    )


def test_upsert_replaces_file_with_same_object_key(spark, tmp_path):
    landed_files = [FILES[0] | {"body": "{}"}, bronze_file("pools", "june", "[]", 100)]
    bronze_df = upsert_bronze_files(
        table(spark, "bronze_files", FILES), write_bronze(tmp_path, landed_files)
    )
    expected_df = table(spark, "bronze_files", landed_files + FILES[1:])
    assert_same_rows(bronze_df.drop("landed_at"), expected_df.drop("landed_at"))


def test_staged_records_are_queryable_as_sql_view(spark):
    stage_as_view(table(spark, "bronze_files", FILES), POOLS)
    staged_df = spark.sql("SELECT netuid, alpha_price_tao FROM staged_pool_snapshots")
    assert_same_rows(staged_df, [(1, 0.5), (3, None), (4, None)])


def test_single_day_read_lists_only_that_partition(spark, tmp_path):
    root = write_bronze(tmp_path, [*FILES, bronze_file("subnets", "may", "{}", 70)])
    bronze_df = read_bronze(spark, root, ["pools"], first=day(70), last=day(70))
    assert [path.rpartition("/bronze/")[2] for path in bronze_df.inputFiles()] == [
        f"pools/dt={day(70)}/may.json"
    ]
    assert bronze_df.count() == 1


def test_new_session_keeps_last_duplicate_json_key_and_rejects_trailing_data(spark):
    record = '{"netuid": 1, "netuid": 2}'
    bodies = {
        "alone": f'{{"row_count": 1, "data": [{record}]}}',
        "beside": f'{{"row_count": 2, "data": [{record}, 0]}}',
        "junk": '{"row_count":0,"data":[]},null]} junk',
        "object": f'{{"data": {record}, "row_count": 1}}',
    }
    rows = [bronze_file("pools", *item) for item in bodies.items()]
    bronze_df = table(spark.newSession(), "bronze_files", rows)
    assert_same_rows(stage(bronze_df, POOLS).select("netuid"), [(2,), (2,)])
    reconciled_df = (
        validation.reconcile_row_counts(bronze_df)
        .orderBy("object_key")
        .select("status", "declared")
    )
    assert reconciled_df.collect() == [
        ("ok", 1),
        ("ok", 2),
        ("unreadable", None),
        ("no_array", 1),
    ]


def test_staged_record_is_unaffected_by_invalid_siblings_or_archiving(spark, tmp_path):
    record = """{"netuid": 9007199254740993.0, "registration_block": 2.49999999999999999999,
        "subnet_emission_enabled": 1, "name": {"b": 1e2, "a": 2}, "emission": 1e400}"""
    bodies = {
        "alone": f'{{"data": [{record}]}}',
        "beside": f'{{"data": [{record}, 5]}}',
    }
    bronze_df = table(
        spark,
        "bronze_files",
        [bronze_file("subnets", *item) for item in bodies.items()],
    )
    compact_bronze(bronze_df, str(tmp_path), MAY)
    from_archive_df = stage_with_archive(bronze_df, str(tmp_path)).records(SUBNETS)

    rows = stage(bronze_df, SUBNETS).union(from_archive_df).drop("object_key").collect()
    assert len(rows) == 4 and len(set(rows)) == 1
    assert (rows[0].netuid, rows[0].registration_block) == (2**53 + 1, 2)
    assert (rows[0].emission_enabled, rows[0].emission_share) == (True, None)


def test_archive_and_quarantine_preserve_numeric_precision(spark, tmp_path):
    literals = [
        "1e400",
        "-1.2345678901234567891e19",
        str(10**41 + 1),
        '"1e400"',
        '{"a":[2E-400]}',
    ]
    body = f'{{"run_id": 1e3, "data": [{" , ".join(literals)}, {{"netuid": 1e1}}]}}'
    bronze_df = table(spark, "bronze_files", [bronze_file("pools", "numbers", body)])
    archived_rows = (
        compact_bronze(bronze_df, str(tmp_path), MAY)
        .read(ARCHIVE)
        .orderBy("position")
        .collect()
    )
    assert [row.record for row in archived_rows] == [*literals, '{"netuid":1e1}']
    assert archived_rows[0].run_id == "1e3"
    rejected_rows = validation.rejected_records(bronze_df).orderBy("position").collect()
    assert [row.record for row in rejected_rows] == literals


def test_file_exceeding_variant_size_limit_is_read_in_full(spark):
    record = F.lit(json.dumps({"netuid": 1, "note": "x" * 10_000}) + ",")
    records = F.repeat(record, (F.col("id") + 14_000).cast("int"))
    body = F.concat(F.lit('{"row_count": 14001, "data": ['), records, F.lit("5]}"))
    columns = {name: F.lit(value) for name, value in FILES[0].items()} | {"body": body}
    bronze_df = spark.range(1, numPartitions=1).withColumns(columns).drop("id")

    assert validation.reconcile_row_counts(bronze_df).select(
        "found", "status"
    ).collect() == [(14_001, "ok")]
    assert stage(bronze_df, POOLS).count() == 14_000
    assert profile.profile_first_records(bronze_df).first().field_names == "netuid,note"
    duplicated_df = bronze_df.union(
        bronze_df.withColumn("object_key", F.lit("copy"))
    ).coalesce(1)
    assert validation.find_duplicate_files(duplicated_df).select(
        "records", "copies"
    ).collect() == [(14_001, 2)]


def test_quarantine_stores_invalid_files_and_records_intact(spark, tmp_path):
    bronze_df = table(spark, "bronze_files", FILES)
    validation.quarantine_files(bronze_df, str(tmp_path))
    validation.quarantine_records(bronze_df, str(tmp_path))

    quarantine = TableStore(spark, str(tmp_path))
    assert_same_rows(
        quarantine.read(validation.QUARANTINED_FILES).select("status", "body"),
        zip(
            ["unreadable", "unreadable", "no_count"],
            [file["body"] for file in FILES[1:4]],
        ),
    )
    rejected_rows = (
        quarantine.read(validation.REJECTED_RECORDS).orderBy("position").collect()
    )
    assert [json.loads(row.record) for row in rejected_rows] == ELEMENTS[1:]


def test_compaction_is_lossless_and_idempotent(spark, tmp_path):
    bronze_df = table(spark, "bronze_files", FILES)
    archive = compact_bronze(bronze_df, str(tmp_path), MAY)

    archived_rows = archive.read(ARCHIVE).orderBy("dt", "position").collect()
    assert [json.loads(row.record) for row in archived_rows] == [
        *ELEMENTS,
        {"netuid": 3},
    ]
    unusable_df = archive.read(compaction.UNUSABLE_FILES)
    assert_same_rows(unusable_df, table(spark, "bronze_files", FILES[1:3]))
    assert compact_bronze(bronze_df, str(tmp_path), MAY).version == archive.version


def test_compaction_rerun_reprocesses_only_month_that_failed_validation(
    spark, tmp_path, monkeypatch
):
    bronze_df = table(spark, "bronze_files", FILES)
    original_archive_rows = compaction._archive_rows
    with monkeypatch.context() as patch, pytest.raises(compaction.CompactionError):
        patch.setattr(
            compaction,
            "_archive_rows",
            lambda df: original_archive_rows(df).where("month(dt) = 3"),
        )
        compact_bronze(bronze_df, str(tmp_path), MAY)
    (march_path,) = TableStore(spark, str(tmp_path)).paths(ARCHIVE)

    archive = compact_bronze(bronze_df, str(tmp_path), MAY)
    assert march_path in archive.paths(ARCHIVE)
    assert archive.read(ARCHIVE).count() == 5


def test_staging_skips_archived_files_unless_month_has_late_arrivals(spark, tmp_path):
    root = write_bronze(tmp_path, FILES)
    archive_root = str(tmp_path / "archive")
    compact_bronze(read_bronze(spark, root), archive_root, MAY)
    late_file = bronze_file("pools", "late", envelope([{"netuid": 5}]), 36)
    write_bronze(tmp_path, [late_file, FILES[0] | {"body": "must not be read again"}])

    staged = stage_with_archive(read_bronze(spark, root), archive_root)
    expected_df = stage(table(spark, "bronze_files", [*FILES, late_file]), POOLS)
    assert_same_rows(staged.records(POOLS), expected_df)
    assert staged.unreadable_files().count() == 2
