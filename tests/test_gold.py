"""Tests for gold metrics and the jobs that build, update and version the gold tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.rows import (
    at,
    bronze_file,
    day,
    append_rows,
    envelope,
    flow,
    history,
    pool,
    record,
    table,
    write_bronze,
)
from tidemark.plans.gold import backfill, build, incremental, publication, queries, sql
from tidemark.plans.gold.build import DAILY, LATEST
from tidemark.plans.gold.fact import (
    build_daily_fact,
    get_latest_rows,
    build_ranked_latest,
    with_dereg_rank,
)
from tidemark.plans.staging.models import GOLD_MODELS
from tidemark.plans.staging.stage import UNREADABLE_FILES
from tidemark.settings import MetricSettings
from tidemark.sources.store import TableStore
from tidemark.sources.tables import read_history


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed mid-run."""


def stop(*_args, **_kwargs):
    raise SimulatedJobFailure


def rising_prices(spark, factor=1.0):
    return history(
        spark, [pool(n, at(d), factor * (d + n)) for n in (1, 2) for d in range(30)]
    )


def test_metrics_match_hand_computed_values(spark):
    days = [0, 1, 2, 3, 4, 5, 6, 20]
    pools = [pool(1, at(d, 12), 0.5) for d in days] + [pool(1, at(20, 12), 0.25)]
    flows = [
        flow(1, at(d), net)
        for d, net in [(3, 99.0), (4, 1.0), (5, 2.0), (6, 3.0), (20, 2.5)]
    ]
    settings = MetricSettings(zscore_window=3, alpha_emission_per_day=10)
    records = history(spark, [*pools, pool(1, at(20, 1), 9.0)], [*flows, flows[-1]])

    last_row = build_daily_fact(records, settings).orderBy("as_of_date").collect()[-1]
    assert (last_row.alpha_price_tao, last_row.net_flow_tao) == (0.25, 5.0)
    assert (last_row.price_7d_pct, last_row.price_30d_pct) == (-0.5, None)
    assert (last_row.flow_zscore, last_row.absorption_ratio) == (3.0, 2.0)


def test_latest_table_respects_longer_zscore_window(spark, awkward_dir):
    records = read_history(spark, awkward_dir)
    settings = MetricSettings(zscore_window=45)
    expected = with_dereg_rank(get_latest_rows(build_daily_fact(records, settings)))
    assert_same_rows(build_ranked_latest(records, settings), expected)


def test_daily_fact_is_sorted_by_date_and_subnet(spark, tmp_path):
    gold = build.publish_gold(rising_prices(spark), str(tmp_path))
    rows = [
        row
        for path in sorted(gold.paths(DAILY))
        for row in pq.read_table(path).to_pylist()
    ]
    keys = [(row["as_of_date"], row["netuid"]) for row in rows]
    assert keys == [(day(d), netuid) for d in range(30) for netuid in (1, 2)]
    assert build.failed_tests(gold) == []


def keys_by_file(directories):
    files = [
        file for path in directories for file in sorted(Path(path).rglob("*.parquet"))
    ]
    tables = [pq.ParquetFile(file).read().to_pydict() for file in files]
    return [list(zip(columns["as_of_date"], columns["netuid"])) for columns in tables]


def test_week_partition_is_sorted_across_files(spark, tmp_path, many_partitions):
    records = history(
        spark, [pool(n, at(d), 1.0) for n in range(20) for d in range(10)]
    )
    keys = keys_by_file(build.publish_daily(records, str(tmp_path)).paths(DAILY))
    assert len(keys) >= 8
    assert sum(keys, []) == [(day(d), n) for d in range(10) for n in range(20)]


def test_fixed_paths_contain_exactly_the_current_rows(
    spark, tmp_path, many_partitions, monkeypatch
):
    root = str(tmp_path / "gold")
    publish_dir = tmp_path / "published"
    build.publish_gold(rising_prices(spark), root)
    publication.publish_at_fixed_paths(spark, root, str(publish_dir))
    gold = build.publish_gold(
        rising_prices(spark, 2.0).where(f"fetched_at < '{at(20)}'"), root
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(publication.files, "create_text", stop)
        publication.publish_at_fixed_paths(spark, root, str(publish_dir))
    assert pq.read_table(publish_dir / "daily").num_rows == 60

    publication.publish_at_fixed_paths(spark, root, str(publish_dir))
    published_paths = sorted(publish_dir.rglob("*"))
    publication.publish_at_fixed_paths(spark, root, str(publish_dir))
    assert sorted(publish_dir.rglob("*")) == published_paths
    keys = keys_by_file([publish_dir / "daily"])
    assert sum(keys, []) == [(day(d), n) for d in range(20) for n in (1, 2)]
    for gold_table in (DAILY, LATEST):
        assert_same_rows(
            spark.read.parquet(str(publish_dir / gold_table.name)),
            gold.read(gold_table),
        )


@pytest.mark.parametrize(
    ("weeks_per_task", "days_per_file"),
    [(1, [7, 7]), (0.5, [3, 3, 1] * 2), (0.2, [1] * 14)],
)
def test_publish_splits_daily_fact_into_task_sized_date_ranges(
    spark, tmp_path, monkeypatch, weeks_per_task, days_per_file
):
    root = str(tmp_path / "gold")
    publish_dir = tmp_path / "published"
    days = [d - day(0).weekday() for d in range(14)]
    records = history(spark, [pool(n, at(d), 1.0) for n in range(9) for d in days])
    gold = incremental.initialize_gold(records, root)
    week_dirs = {Path(path).parent for path in gold.paths(DAILY)}
    max_week_bytes = max(
        sum(file.stat().st_size for file in week.rglob("*.parquet"))
        for week in week_dirs
    )
    monkeypatch.setattr(
        publication,
        "MAX_PIECE_BYTES",
        int(weeks_per_task * max_week_bytes),
        raising=False,
    )
    publication.publish_at_fixed_paths(spark, root, str(publish_dir))

    keys = keys_by_file([publish_dir / "daily"])
    assert [len(file_keys) for file_keys in keys] == [
        9 * count for count in days_per_file
    ]
    assert sum(keys, []) == [(day(d), n) for d in days for n in range(9)]


@pytest.mark.parametrize("piece_bytes", [1, 1 << 20])
def test_publish_sorts_days_of_any_size_with_null_dates_last(
    spark, tmp_path, many_partitions, monkeypatch, capsys, piece_bytes
):
    root = str(tmp_path / "gold")
    publish_dir = tmp_path / "published"
    pools = [pool(n, at(d), 1.0) for n in range(20) for d in (0, 9)]
    null_date_pools = [pool(n, at(0), 1.0) | {"snapshot_at": None} for n in range(20)]
    gold = build.publish_gold(history(spark, pools + null_date_pools), root)
    monkeypatch.setattr(publication, "MAX_PIECE_BYTES", piece_bytes)
    publication.publish_at_fixed_paths(spark, root, str(publish_dir))
    publication._sort_fact(gold).explain()

    dates = [day(0), day(9), None]
    keys = keys_by_file([publish_dir / "daily"])
    assert (
        ("Exchange" in capsys.readouterr().out) == (len(keys) > 3) == (piece_bytes == 1)
    )
    assert sum(keys, []) == [(date, n) for date in dates for n in range(20)]
    totals = publication.compute_published_totals(spark, str(publish_dir)).where(
        "table_name = 'daily'"
    )
    counts = totals.select("as_of_date", "row_count", "subnets")
    assert_same_rows(counts, [(date, 20, 20) for date in dates])


@pytest.mark.parametrize("share_bytes", [100, 1 << 20])
def test_published_totals_handle_edge_cases_with_one_scan_per_table(
    spark, tmp_path, monkeypatch, capsys, share_bytes
):
    schema = """netuid bigint, as_of_date date, market_cap_tao double, net_flow_tao double,
        emission_share double, price_7d_pct double, flow_zscore double"""
    rows = [(n, day(0), 1.0, 2.0, 0.5, float(n), float(n)) for n in (1, 1, -2, 2**40)]
    rows += [
        (n, date, *[None] * 5)
        for n, date in [(None, day(0)), (None, day(1)), (1, None)]
    ]
    daily = spark.createDataFrame(rows, schema)
    latest = daily.where("netuid = 1").withColumn("dereg_risk_rank", F.lit(3))
    for name, df in {"daily": daily, "latest": latest}.items():
        df.write.parquet(str(tmp_path / "full" / name))
        df.limit(0).write.parquet(str(tmp_path / "empty" / name))
    monkeypatch.setattr(publication, "SHARE_BYTES", share_bytes, raising=False)

    totals = publication.compute_published_totals(spark, str(tmp_path / "full"))
    expected = [
        ("daily", day(0), 5, 3, 4.0, 8.0, 2.0, None, -2.0, 2.0**40),
        ("daily", day(1), 1, 0, None, None, None, None, None, None),
        ("daily", None, 1, 1, None, None, None, None, None, None),
        ("latest", day(0), 2, 1, 2.0, 4.0, 1.0, 6, 1.0, 1.0),
        ("latest", None, 1, 1, None, None, None, 3, None, None),
    ]
    assert_same_rows(totals, expected)
    assert publication.compute_published_totals(
        spark, str(tmp_path / "empty")
    ).isEmpty()
    publication.compute_published_totals(spark, str(tmp_path / "full")).explain()
    assert capsys.readouterr().out.count("FileScan") == 2


def test_merge_scans_existing_rows_once_and_writes_without_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    incremental.initialize_gold(rising_prices(spark), str(tmp_path))
    original_replace = TableStore.replace
    shuffle_modes = []

    def explain_and_replace(store, target_table, rows, partitions=None):
        if target_table.name == DAILY.name:
            shuffle_modes.append(target_table.shuffle)
            rows.explain("formatted")
        original_replace(store, target_table, rows, partitions)

    monkeypatch.setattr(TableStore, "replace", explain_and_replace)
    file = bronze_file("subnets", "new", envelope([{"netuid": 1, "emission": 0.5}]))
    gold = incremental.merge_bronze(table(spark, "bronze_files", [file]), str(tmp_path))

    scans = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("Location")
    ]
    assert (sum("/daily/" in scan for scan in scans), shuffle_modes) == (1, ["none"])
    zero_delta_rows = gold.read(DAILY).where("emission_share_7d_delta = 0")
    expected = [(1, day(d)) for d in range(7, 30)]
    assert_same_rows(zero_delta_rows.select("netuid", "as_of_date"), expected)


def test_merge_reads_each_staged_record_type_from_separate_files(
    spark, tmp_path, monkeypatch
):
    incremental.initialize_gold(rising_prices(spark), str(tmp_path))
    original_stage_once = incremental.stage_once
    file_row_counts = []

    def stage_and_count_rows(*args, **kwargs):
        staged = original_stage_once(*args, **kwargs)
        for df in (*map(staged.records, GOLD_MODELS), staged.unreadable_files()):
            (file,) = df.select(F.input_file_name()).first()
            file_row_counts.append(spark.read.parquet(file).count())
        return staged

    monkeypatch.setattr(incremental, "stage_once", stage_and_count_rows)
    # The second body is intentionally truncated.
    bodies = {"whole": envelope([{"netuid": 1}], at(30)), "cut": '{"data": ['}
    endpoints = [model.endpoint_name for model in GOLD_MODELS]
    files = [
        bronze_file(endpoint, name, body)
        for endpoint in endpoints
        for name, body in bodies.items()
    ]
    gold = incremental.merge_bronze(
        table(spark, "bronze_files", files).coalesce(1), str(tmp_path)
    )

    assert file_row_counts == [1] * 4
    quarantined = gold.read(UNREADABLE_FILES).select("endpoint_name", "body")
    assert_same_rows(quarantined, [(endpoint, bodies["cut"]) for endpoint in endpoints])


def test_merge_refreshes_latest_for_edge_cases_without_rescanning_daily_fact(
    spark, tmp_path, many_partitions, monkeypatch
):
    pools = [
        pool(n, at(d), d + (n or 0.5)) for n in (None, 1, 2, 3, 4, 5) for d in range(9)
    ]
    pools += [pools[-1], pool(6, at(0), None)]
    null_date_pool = pool(1, at(0), 1.0) | {"snapshot_at": None}
    incremental.initialize_gold(history(spark, [*pools, null_date_pool]), str(tmp_path))
    input_files = []

    def capture_inputs_and_refresh(gold, daily):
        input_files.extend(daily.inputFiles())
        build.refresh_latest(gold, daily)

    monkeypatch.setattr(incremental, "refresh_latest", capture_inputs_and_refresh)
    files = [
        bronze_file(
            "subnets", "new", envelope([{"netuid": n, "emission": 0.5} for n in (1, 2)])
        ),
        bronze_file(
            "tao_flow", "ahead", envelope([{"netuid": 2, "net_flow": 1e9}], at(20))
        ),
        bronze_file("pools", "late", envelope([{"netuid": 3, "price": 9}] * 2, at(1))),
        bronze_file(
            "pools", "first", envelope([{"netuid": 7}, {"netuid": None}], at(3))
        ),
        bronze_file("pools", "empty", envelope([])),
        bronze_file("pools", "null", None),
    ]
    gold = incremental.merge_bronze(table(spark, "bronze_files", files), str(tmp_path))

    pools += [pool(3, at(1), 9.0), pool(7, at(3), None)]
    subnet_snapshots = [record(n, at(0), emission_share=0.5) for n in (1, 2)]
    full_history = history(spark, pools, [flow(2, at(20), 1.0)], subnet_snapshots)
    assert_same_rows(gold.read(DAILY), build_daily_fact(full_history))
    assert_same_rows(gold.read(LATEST), build_ranked_latest(full_history))
    assert input_files and not any("/daily/" in file for file in input_files)


def test_is_new_lookup_reads_only_week_partitions_with_new_records(spark, tmp_path):
    pools = [pool(n, at(d), 1.0) for n in (1, None) for d in (0, 7, 14)]
    files = [
        bronze_file("pools", f"{d}", envelope([{"netuid": 1}], at(d)))
        for d in (7, 8, 21)
    ]
    files += [bronze_file("subnets", "new", envelope([{"netuid": 1, "name": "One"}]))]
    append_rows(tmp_path, "pool_snapshots", pools * 2)
    append_rows(tmp_path, "bronze_files", files * 2)
    for name in ("flow_records", "subnet_snapshots"):
        append_rows(tmp_path, name, [])
    merged = queries.gold_incremental_merge(spark, str(tmp_path))

    expected = [(1, day(d), d in (8, 21)) for d in (0, 7, 8, 14, 21)]
    expected += [(None, day(d), True) for d in (0, 7, 14)]
    assert_same_rows(merged.select("netuid", "as_of_date", "is_new"), expected)
    partitions = [f"week={day(d)}/bucket=1" for d in (0, 7, 14)]
    assert [
        sum(partition in file for file in merged.inputFiles())
        for partition in partitions
    ] == [1, 2, 1]


def test_merge_without_gold_records_only_marks_files_as_merged(spark, tmp_path):
    before = incremental.initialize_gold(rising_prices(spark), str(tmp_path))
    bronze = table(
        spark, "bronze_files", [bronze_file("other", "new", envelope([{"netuid": 1}]))]
    )
    after = incremental.merge_bronze(bronze, str(tmp_path))

    assert all(
        after.paths(gold_table) == before.paths(gold_table)
        for gold_table in (DAILY, LATEST)
    )
    assert after.read(incremental.MERGED_FILES).count() == 1


def test_build_reports_invalid_input_and_is_atomic(spark, tmp_path, monkeypatch):
    # The second file is intentionally truncated.
    files = [
        bronze_file("pools", "undated", envelope([{"netuid": 1}], fetched_at=None)),
        bronze_file("pools", "cut", '{"data": ['),
    ]
    bronze_root = write_bronze(tmp_path, files)
    gold_root = str(tmp_path / "gold")
    build.build_gold(spark, bronze_root, gold_root)

    write_bronze(tmp_path, [bronze_file("pools", "new", envelope([{"netuid": 2}]))])
    monkeypatch.setattr(build, "refresh_latest", stop)
    with pytest.raises(SimulatedJobFailure):
        build.build_gold(spark, bronze_root, gold_root)

    gold = TableStore(spark, gold_root)
    assert_same_rows(gold.read(DAILY).select("netuid", "as_of_date"), [(1, None)])
    assert build.failed_tests(gold) == ["daily.date_not_null"]
    assert gold.read(build.FAILING_ROWS).count() == 1
    assert_same_rows(gold.read(UNREADABLE_FILES).select("body"), [(files[1]["body"],)])


@pytest.mark.parametrize(("deduplicate", "net_flow"), [(False, 5.0), (True, 3.0)])
def test_revised_flow_is_double_counted_unless_deduplicated(
    spark, tmp_path, deduplicate, net_flow
):
    record = {"netuid": 1, "timestamp": str(day(0))}
    files = [
        bronze_file("pools", "run", envelope([record])),
        bronze_file(
            "tao_flow", "first", envelope([record | {"net_flow": 2e9}], at(0, 5))
        ),
        bronze_file(
            "tao_flow", "again", envelope([record | {"net_flow": 3e9}], at(0, 6))
        ),
    ]
    bronze_root = write_bronze(tmp_path, files)
    gold_root = str(tmp_path / "gold")
    gold = build.build_gold(
        spark, bronze_root, gold_root, deduplicate_flows=deduplicate
    )
    assert gold.read(DAILY).first().net_flow_tao == net_flow


def test_overlapping_merges_with_failed_commit_match_full_build(
    spark, tmp_path, awkward_dir, awkward_rows, monkeypatch
):
    root = str(tmp_path)
    files = awkward_rows["bronze_files"]
    recent = [
        file
        for file in files
        if file["dt"] > day(90) and file["endpoint_name"] != "subnets"
    ]
    older = [file for file in files if file not in recent]
    incremental.initialize_gold(read_history(spark, awkward_dir), root)
    incremental.merge_bronze(table(spark, "bronze_files", older), root)
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(TableStore, "commit", stop)
        incremental.merge_bronze(table(spark, "bronze_files", recent), root)
    gold = incremental.merge_bronze(table(spark, "bronze_files", files), root)

    expected_sql = f"SELECT * EXCLUDE (is_new) FROM ({sql.MERGED_FACT})"
    assert_matches_sql(gold.read(DAILY), expected_sql, awkward_dir)
    assert_same_rows(
        gold.read(LATEST), with_dereg_rank(get_latest_rows(gold.read(DAILY)))
    )
    assert (
        incremental.merge_bronze(table(spark, "bronze_files", files), root).version == 3
    )


def test_merge_does_not_rewrite_earlier_week_partitions(spark, tmp_path):
    before = incremental.initialize_gold(rising_prices(spark), str(tmp_path))
    file = bronze_file(
        "pools", "new", envelope([{"netuid": 2, "price": 1}], at(30)), 30
    )
    after = incremental.merge_bronze(
        table(spark, "bronze_files", [file]), str(tmp_path)
    )

    assert len(set(after.paths(DAILY)) - set(before.paths(DAILY))) == 1
    ranks = after.read(LATEST).select("netuid", "as_of_date", "dereg_risk_rank")
    assert_same_rows(ranks, [(2, day(30), 1), (1, day(29), 2)])


def test_attribute_update_rewrites_only_its_bucket_and_matches_full_build(
    spark, tmp_path
):
    pools = [pool(n, at(2 * d), d + n) for n in (1, 2, 3) for d in range(40)]
    before = incremental.initialize_gold(history(spark, pools), str(tmp_path))
    files = [
        bronze_file(
            "subnets", "new", envelope([{"netuid": 1, "name": "One", "emission": 0.5}])
        ),
        bronze_file("pools", "late", envelope([{"netuid": 2, "price": 9}], at(71))),
    ]
    after = incremental.merge_bronze(table(spark, "bronze_files", files), str(tmp_path))

    unchanged_buckets = [
        Path(path).name for path in set(before.paths(DAILY)) & set(after.paths(DAILY))
    ]
    assert sorted(unchanged_buckets) == ["bucket=2"] * 10 + ["bucket=3"] * 12
    subnet_snapshots = [record(1, at(0), subnet_name="One", emission_share=0.5)]
    full_history = history(spark, [*pools, pool(2, at(71), 9.0)], [], subnet_snapshots)
    assert_same_rows(after.read(DAILY), build_daily_fact(full_history))
    assert_same_rows(after.read(LATEST), build_ranked_latest(full_history))
    assert after.read(build.TEST_RESULTS).where("passed").count() == 5


def test_backfill_selects_only_date_range_and_per_subnet_lookback(spark):
    pools = [pool(step, at(d), 1.0) for step in (1, 5) for d in range(0, 100, step)]
    selected = backfill.select_backfill_records(
        history(spark, pools), day(50), day(55), rows=3
    )
    expected = [(1, at(d)) for d in range(47, 56)] + [
        (5, at(d)) for d in range(35, 56, 5)
    ]
    assert_same_rows(selected.pools.select("netuid", "snapshot_at"), expected)


def test_latest_falls_back_to_earlier_row_when_backfill_deletes_recent_weeks(
    spark, tmp_path
):
    corrected = rising_prices(spark).where(f"netuid = 1 OR fetched_at < '{at(14)}'")
    build.publish_gold(rising_prices(spark), str(tmp_path))
    gold = backfill.rebuild_range(corrected, str(tmp_path), day(14), day(29))
    assert_same_rows(gold.read(LATEST), build_ranked_latest(corrected))


def test_backfill_overwrites_only_requested_date_range(spark, tmp_path):
    old = rising_prices(spark)
    corrected = rising_prices(spark, factor=2.0)
    corrected = corrected.where(f"fetched_at != '{at(12)}'")
    build.publish_gold(old, str(tmp_path))
    backfill.rebuild_range(corrected, str(tmp_path), day(10), day(15))
    gold = backfill.rebuild_range(corrected, str(tmp_path), day(14), day(17))

    in_range = f"as_of_date BETWEEN '{day(10)}' AND '{day(17)}'"
    expected = (
        build_daily_fact(corrected)
        .where(in_range)
        .union(build_daily_fact(old).where(f"NOT {in_range}"))
    )
    assert_same_rows(gold.read(DAILY), expected)
    with pytest.raises(ValueError, match="after its end"):
        backfill.rebuild_range(old, str(tmp_path), day(2), day(1))


def test_stored_versions_of_latest_table_are_immutable(spark, tmp_path):
    root = str(tmp_path)
    backfill.store_latest_versions(rising_prices(spark), root, [day(5)])
    backfill.store_latest_versions(
        rising_prices(spark, factor=2.0), root, [day(5), day(10)]
    )

    def read_prices_as_of(day_number):
        latest = backfill.read_latest_as_of(spark, root, day(day_number))
        return sorted(row.alpha_price_tao for row in latest.collect())

    assert read_prices_as_of(9) == [5.0, 6.0]
    assert read_prices_as_of(10) == [20.0, 22.0]
    with pytest.raises(LookupError):
        read_prices_as_of(4)
