"""End-to-end tests that run the jobs the way a scheduler would."""

import shlex

import pytest

from tests.support import rows
from tests.support.compare import assert_same_rows
from tidemark import cli
from tidemark.plans.alerts.outbox import ALERTS, DIGEST
from tidemark.plans.bronze.compaction import compact_bronze
from tidemark.plans.daily import run
from tidemark.plans.dashboard.export import KPIS
from tidemark.plans.forecasts.scoring import FORECASTS
from tidemark.plans.gold.build import DAILY, LATEST
from tidemark.sources.bronze import read_bronze
from tidemark.sources.store import TableStore
from tidemark.sources.tables import CALL_LOG_TABLES, read_tables
from tidemark.streaming.flows import FLOW_TOTALS

BACKFILL = "backfill --data DATA --gold LAKE/gold --first 2026-03-01 --last 2026-03-02"


@pytest.fixture
def data_dir(tmp_path):
    pools = [{"netuid": 1, "price": "0.5"}, {"netuid": 2, "price": 0.25}]
    tables = {
        "ingest_runs": [rows.run("r1")],
        "endpoints": [rows.endpoint(name) for name in ("pools", "tao_flow", "subnets")],
        "api_responses": [
            rows.response("r1", "pools", 1, rows.make_page_payload(pools)),
            rows.response("r1", "tao_flow", 1, '[{"netuid": 1, "net_flow": 3e9}]'),
        ],
        "pool_snapshots": [rows.pool(3, rows.at(-1), 1.0)],
        "flow_records": [rows.flow(3, rows.at(-1), 2.0)],
        "subnet_snapshots": [],
    }
    for name, table_rows in tables.items():
        rows.append_rows(tmp_path / "data", name, table_rows)
    return str(tmp_path / "data")


@pytest.fixture
def command(spark, data_dir, tmp_path):
    """Provide a CLI runner that expands DATA and LAKE to directories and returns the exit code."""
    return lambda command_line: cli.main(
        shlex.split(
            command_line.replace("DATA", data_dir).replace("LAKE", str(tmp_path))
        )
    )


def test_daily_pipeline_tolerates_alert_failure_and_can_be_rerun(
    spark, data_dir, tmp_path, monkeypatch
):
    call_log = read_tables(spark, data_dir, *CALL_LOG_TABLES)
    with monkeypatch.context() as patch:
        patch.setattr(run, "raise_alerts", lambda *_: 1 / 0)
        first_run = run.run_daily_pipeline(*call_log, str(tmp_path))
    assert (first_run.failed_fetches, first_run.alert_error) == (1, "division by zero")
    assert (
        TableStore(spark, f"{tmp_path}/dashboard").read(KPIS).first().net_flow_today
        == 3.0
    )

    bronze_df = read_bronze(spark, f"{tmp_path}/bronze")
    archive = compact_bronze(bronze_df, f"{tmp_path}/archive", rows.day(31))
    second_run = run.run_daily_pipeline(
        *call_log, str(tmp_path), archive_root=archive.root
    )
    assert second_run.alert_error is None
    assert_same_rows(
        run.summarize_subnets(second_run.gold), run.summarize_subnets(first_run.gold)
    )
    assert TableStore(spark, f"{tmp_path}/outbox").read(DIGEST).first().line_count == 2


def test_cli_runs_stages_individually(spark, command, tmp_path):
    assert command("sweep --data DATA --bronze LAKE/bronze --only pools") == 0
    assert command("sweep --data DATA --bronze LAKE/bronze") == 1
    assert (
        command("compact --bronze LAKE/bronze --archive LAKE/old --before 2026-04-01")
        == 0
    )
    build_command = "build --bronze LAKE/bronze --gold LAKE/gold --use-archive LAKE/old --alpha-emission 3"
    assert command(build_command) == 0
    assert command("alerts --gold LAKE/gold --output LAKE/outbox --dereg-within 1") == 0
    assert (
        command("dashboard --gold LAKE/gold --output LAKE/pages --today 2026-03-02")
        == 0
    )
    assert command("forecast --gold LAKE/gold --output LAKE/model") == 0
    statement = "SELECT sum(net_flow_tao) AS net FROM subnet_latest"
    assert command(f"sql '{statement}' --gold LAKE/gold --output LAKE/answer") == 0

    assert spark.read.parquet(f"{tmp_path}/answer").first().net == 3.0
    assert TableStore(spark, f"{tmp_path}/pages").read(KPIS).first().absorbing == 1
    assert_same_rows(
        TableStore(spark, f"{tmp_path}/outbox").read(ALERTS).select("netuid"), [(2,)]
    )
    assert TableStore(spark, f"{tmp_path}/model").read(FORECASTS).count() == 2


def test_cli_runs_gold_maintenance_commands(spark, command, tmp_path, capsys):
    command("sweep --data DATA --bronze LAKE/bronze")
    assert command("merge --data DATA --bronze LAKE/bronze --gold LAKE/gold") == 0
    with pytest.raises(ValueError, match="undo a backfill"):
        command(BACKFILL)
    assert command("publish --gold LAKE/gold --output LAKE/open") == 0
    assert spark.read.parquet(f"{tmp_path}/open/latest").count() == 3
    assert command("obsolete --store LAKE/gold --keep 1") == 0

    gold = TableStore(spark, f"{tmp_path}/gold")
    ranks_df = gold.read(LATEST).select("netuid", "dereg_risk_rank")
    assert_same_rows(ranks_df, [(2, 1), (1, 2), (3, 3)])
    obsolete_paths = tuple(capsys.readouterr().out.splitlines())
    assert obsolete_paths
    assert not any(
        path.startswith(obsolete_paths)
        for path in gold.paths(DAILY) + gold.paths(LATEST)
    )


def test_loaded_gold_allows_backfill_but_rejects_merge(spark, command, tmp_path):
    assert command("load --data DATA --gold LAKE/gold") == 0
    rows.append_rows(
        tmp_path / "data", "pool_snapshots", [rows.pool(3, rows.at(0), 4.0)]
    )
    assert command(BACKFILL) == 0
    assert (
        TableStore(spark, f"{tmp_path}/gold").read(LATEST).first().alpha_price_tao
        == 4.0
    )
    with pytest.raises(ValueError, match="not started for merges"):
        command("merge --data DATA --bronze LAKE/bronze --gold LAKE/gold")


def test_queries_and_streams_run_by_name(spark, command, tmp_path):
    assert command("query flow_daily_totals --data DATA --output LAKE/result") == 0
    assert command("stream flow_totals --data DATA --output LAKE/live") == 0
    assert spark.read.parquet(f"{tmp_path}/result").first().net_flow_tao == 2.0
    assert (
        TableStore(spark, f"{tmp_path}/live").read(FLOW_TOTALS).first().net_flow_tao
        == 2.0
    )
