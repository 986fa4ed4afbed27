"""Tests for the alert job and its outbox."""

import json
from pathlib import Path

import pytest

from tests.support.compare import assert_same_rows
from tidemark.plans.alerts import outbox
from tidemark.plans.gold.build import DAILY, LATEST
from tidemark.settings import AlertThresholds
from tidemark.sources.store import TableStore

LATEST_SCHEMA = """
    netuid bigint, subnet_name string, flow_zscore double, net_flow_tao double,
    price_7d_pct double, dereg_risk_rank bigint"""


@pytest.fixture
def gold(spark, tmp_path):
    latest_rows = [
        (1, "One", 2.5, 1234.5, -0.15, 6),
        (2, "", -3.25, -0.2, None, 5),
        (3, None, 2.49, 1.0, -0.149, 7),
    ]
    store = TableStore(spark, str(tmp_path / "gold"))
    store.replace(
        DAILY, spark.sql("SELECT 1 AS netuid, DATE '2026-03-02' AS as_of_date")
    )
    store.publish(LATEST, spark.createDataFrame(latest_rows, LATEST_SCHEMA))
    return store


def read_output_lines(spark, root, table):
    (table_dir,) = TableStore(spark, str(root)).paths(table)
    part_files = sorted(Path(table_dir).glob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_text(encoding="utf-8").splitlines()
    ]


def test_bulletin_orders_alerts_by_rule_and_severity(
    spark, gold, tmp_path, many_partitions
):
    outbox.raise_alerts(spark, gold.root, str(tmp_path))
    assert read_output_lines(spark, tmp_path, outbox.BULLETIN) == [
        "- **SN2** (unnamed): flow z-score -3.2 (OUTFLOW -0 TAO)",
        "- **SN1** (One): flow z-score +2.5 (inflow 1,234 TAO)",
        "- **SN1** (One): alpha/TAO -15.0% over 7d",
        "- **SN2** (unnamed): dereg risk rank #5 (proxy — lowest alpha price)",
    ]


def test_no_alerts_produces_placeholder_message_and_empty_digest(spark, gold, tmp_path):
    lenient_thresholds = AlertThresholds(flow_z=4, price_drop=-0.5, dereg_within=1)
    alerts_df = outbox.raise_alerts(spark, gold.root, str(tmp_path), lenient_thresholds)
    assert read_output_lines(spark, tmp_path, outbox.BULLETIN) == [
        outbox.NO_ALERTS_MESSAGE
    ]
    assert outbox.write_digest(alerts_df, str(tmp_path)).isEmpty()


def test_corrupt_daily_fact_table_raises_error(spark, gold, tmp_path):
    for part_file in Path(gold.paths(DAILY)[0]).glob("part-*"):
        part_file.write_text("damaged on purpose for this test")
    with pytest.raises(outbox.UnreadableGoldError):
        outbox.raise_alerts(spark, gold.root, str(tmp_path))


def test_oversized_first_line_produces_header_only_chunk(spark):
    messages = [(1, "x" * 20), (2, "\U0001f30a\U0001f30a\nab\n"), (3, "c")]
    alerts_df = spark.createDataFrame(messages, "position bigint, message string")
    expected = [
        (1, 0, outbox.DIGEST_HEADER + "\n"),
        (2, 1, "- " + "x" * 20 + "\n"),
        (3, 3, "- \U0001f30a\U0001f30a\nab\n\n"),
        (4, 1, "- c\n"),
    ]
    assert_same_rows(
        outbox.build_digest_chunks(alerts_df, capacity=9, messages_per_block=2),
        expected,
    )


def test_written_digest_preserves_all_lines_in_order(spark, tmp_path, many_partitions):
    messages = [f"message {i} " + "x" * (i % 90) for i in range(400)]
    alerts_df = spark.createDataFrame(
        enumerate(messages, 1), "position bigint, message string"
    )
    outbox.write_digest(alerts_df, str(tmp_path))

    chunks = [
        json.loads(line)["content"]
        for line in read_output_lines(spark, tmp_path, outbox.DIGEST)
    ]
    assert "".join(chunks).splitlines() == [
        outbox.DIGEST_HEADER,
        *[f"- {m}" for m in messages],
    ]
    assert max(map(len, chunks[1:])) <= outbox.CHUNK_CAPACITY
