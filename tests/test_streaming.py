"""Test that streams match batch results regardless of arrival order, batching and restarts."""

import json
import os
from dataclasses import replace
from pathlib import Path
from statistics import median

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import rows
from tests.support.compare import assert_same_rows
from tests.support.rows import at, append_rows, flow, make_page_payload, response
from tidemark.catalog import STREAM_JOBS, stream_job
from tidemark.sources.store import TableStore
from tidemark.sources.tables import stream_tables
from tidemark.streaming import flows, landing, sql


@pytest.fixture
def catch_up(spark, tmp_path):
    """Return a helper that appends input rows, (re)starts a job and processes all available data."""

    def run_job(job_name, **rows_by_table):
        for table_name, new_rows in rows_by_table.items():
            append_rows(tmp_path, table_name, new_rows)
        job = stream_job(spark, job_name, str(tmp_path), str(tmp_path / "bronze"))
        return job.catch_up(str(tmp_path / "store"))

    return run_job


@pytest.mark.parametrize("committed", [False, True])
def test_interrupted_batch_is_applied_exactly_once(catch_up, monkeypatch, committed):
    original_commit = TableStore.commit

    def failing_commit(store, **notes):
        if committed:
            original_commit(store, **notes)
        raise OSError("stopped for the test")

    catch_up("flow_alerts", flow_records=[flow(1, at(0), 1.0)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "commit", failing_commit)
        catch_up("flow_alerts", flow_records=[flow(1, at(0), 10.0)])
    assert catch_up("flow_alerts").read(flows.NET_FLOWS).first().net_flow_tao == 11.0


def test_file_with_old_modification_time_is_processed(catch_up, tmp_path):
    catch_up("flow_totals", flow_records=[flow(1, at(0), 1.0)])
    os.utime(append_rows(tmp_path, "flow_records", [flow(1, at(0), 2.0)]), (1, 1))
    assert catch_up("flow_totals").read(flows.FLOW_TOTALS).first().net_flow_tao == 3.0


def test_mismatched_store_and_checkpoint_are_rejected(catch_up, tmp_path):
    catch_up("flow_totals", flow_records=[flow(1, at(0), 1.0)])
    (tmp_path / "store" / "checkpoint").rename(tmp_path / "lost")
    with pytest.raises(StreamingQueryException, match="checkpoint"):
        catch_up("flow_totals", flow_records=[flow(1, at(0), 2.0)])


def test_late_record_retracts_alert_in_later_week(catch_up):
    baseline = [
        flow(netuid, at(d), float(d % 2)) for netuid in (1, 2) for d in range(10)
    ]
    spikes = [flow(netuid, at(10), 9.0) for netuid in (1, 2)]
    store = catch_up("flow_alerts", flow_records=baseline + spikes)
    assert_same_rows(store.read(flows.FLOW_ALERTS).select("netuid"), [(1,), (2,)])

    store = catch_up("flow_alerts", flow_records=[flow(1, at(0), 50.0)])
    assert_same_rows(store.read(flows.FLOW_ALERTS).select("netuid"), [(2,)])


def test_envelope_is_written_after_all_pages_arrive(catch_up, tmp_path):
    append_rows(tmp_path, "ingest_runs", [rows.run("r1")])
    append_rows(tmp_path, "endpoints", [rows.endpoint("pools")])
    last_page = response("r1", "pools", 2, make_page_payload(["b"]))
    catch_up("landing", api_responses=[last_page])
    assert not list(tmp_path.glob("bronze/**/*.json"))

    catch_up(
        "landing",
        api_responses=[
            response("r1", "pools", 1, make_page_payload(["a"], 2), attempt=3)
        ],
    )
    (file,) = tmp_path.glob("bronze/**/*.json")
    written_at = file.stat().st_mtime_ns
    catch_up(
        "landing",
        api_responses=[last_page, response("r1", "pools", 1, None, status=429)],
    )
    assert file.stat().st_mtime_ns == written_at
    assert json.loads(file.read_text())["data"] == ["a", "b"]

    earlier_response = response(
        "r1", "pools", 1, make_page_payload(["earlier"], 2), attempt=2
    )
    store = catch_up("landing", api_responses=[earlier_response])
    assert json.loads(file.read_text())["data"] == ["earlier", "b"]
    assert store.read(landing.BUFFERED_CALLS).isEmpty()


def test_bronze_matches_landed_fetches_after_retraction(catch_up, tmp_path):
    append_rows(tmp_path, "ingest_runs", [rows.run("r1"), rows.run("r2")])
    append_rows(tmp_path, "endpoints", [rows.endpoint("pools")])
    retries = [
        response(run_id, "pools", 1, "[1]", attempt=2) for run_id in ("r1", "r2")
    ]
    catch_up("landing", api_responses=retries)
    # The response to the first attempt is a synthetic error page.
    store = catch_up("landing", api_responses=[response("r1", "pools", 1, "<html>")])

    (landed_fetch,) = landing.read_landed_fetches(store).collect()
    assert landed_fetch.run_id == "r2"
    assert list(tmp_path.glob("bronze/**/*.json")) == [
        tmp_path / landed_fetch.object_key
    ]
    assert len(list(tmp_path.glob("bronze/_withdrawn/**/*_r1.json.*"))) == 1


def write_small_pool_files(lake_dir, num_files):
    bodies = [
        rows.envelope([{"netuid": 1, "price": price}]) for price in range(num_files)
    ]
    files = [
        rows.bronze_file("pools", f"{n:06d}", body) for n, body in enumerate(bodies)
    ]
    return rows.write_bronze(lake_dir, files)


def test_stream_without_input_publishes_empty_tables_and_resumes(spark, tmp_path):
    (tmp_path / "flow_records.parquet").mkdir()
    (stream_df,) = stream_tables(
        spark, str(tmp_path), "flow_records", files_per_batch=1
    )
    job = flows.daily_totals_job(stream_df)
    root = str(tmp_path / "store")
    assert job.catch_up(root).read(flows.FLOW_TOTALS).isEmpty()

    for net_flow in (1.0, 2.0):
        append_rows(tmp_path, "flow_records", [flow(1, at(0), net_flow)])
    store = job.catch_up(root)
    assert (store.version, store.read(flows.FLOW_TOTALS).first().net_flow_tao) == (
        3,
        3.0,
    )


def test_record_older_than_retained_dates_is_scored_against_its_baseline(catch_up):
    catch_up(
        "flow_alerts", flow_records=[flow(1, at(d), float(d % 2)) for d in range(130)]
    )
    store = catch_up(
        "flow_alerts", flow_records=[flow(1, at(20), 50.0), flow(1, at(130), 50.0)]
    )
    alert_dates_df = store.read(flows.FLOW_ALERTS).select("flow_date")
    assert_same_rows(alert_dates_df, [(rows.day(20),), (rows.day(130),)])
