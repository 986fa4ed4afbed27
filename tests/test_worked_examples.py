"""Test quality checks, market views and API audits on small inputs with hand-computed results."""

import pytest

from tests.support.compare import assert_same_rows
from tests.support.rows import (
    at,
    bronze_file,
    day,
    append_rows,
    envelope,
    flow,
    pool,
    record,
    response,
)
from tidemark.plans.alerts import queries as alerts
from tidemark.plans.gold import queries as gold
from tidemark.plans.ingest import queries as ingest
from tidemark.plans.market import queries as market
from tidemark.plans.quality import queries as quality
from tidemark.plans.staging import queries as staging

SECOND = 1 / 3600
OLD_ATTRIBUTES = {"subnet_name": "Old", "emission_share": 0.25}


def make_api_response(
    page: int, attempt: int, status: int, offset_seconds: float
) -> dict:
    received_at = at(0, offset_seconds * SECOND)
    return response(
        "r",
        "pools",
        page,
        "[]",
        attempt=attempt,
        status=status,
        received_at=received_at,
    )


TABLES = {
    "pool_snapshots": [
        pool(1, at(0, 12), 2.0, tao_reserve=100.0),
        pool(
            1, at(0, 21), 6.0, tao_reserve=300.0, market_cap_tao=10.0, fear_greed=20.0
        ),
        pool(1, at(7), 37.0, tao_reserve=2e-7, record_id=-1),
        *[pool(2, at(0), 9.0, market_cap_tao=5.0, fear_greed=140.0, record_id=-2)] * 2,
        pool(2, at(3), 9.0),
        pool(3, at(-1), None),
    ],
    "flow_records": [
        flow(1, at(0), 100_000.0),
        flow(1, at(1), 99_998.0, fetched_at=at(3)),
        flow(1, at(2), 99_996.0),
        flow(1, at(7), 50_002.0),
        flow(1, at(7), 50_002.0),
        flow(2, at(3), -1.0, inflow_tao=4.0, outflow_tao=3.0, record_id=-3),
    ],
    "subnet_snapshots": [
        record(1, at(-2), **OLD_ATTRIBUTES),
        record(1, at(0), **OLD_ATTRIBUTES),
        record(1, at(5), **OLD_ATTRIBUTES),
        record(1, at(5), subnet_name="New", emission_share=0.5),
        record(4, at(5)),
    ],
    "dereg_standings": [
        record(1, at(0), standing=8.0),
        record(3, at(0), is_immune=True),
    ],
    "api_responses": [
        *(
            make_api_response(1, 1, 429, 0),
            make_api_response(1, 2, 500, 18),
            make_api_response(1, 3, 200, 36),
            make_api_response(1, 4, 200, 360),
        ),
        make_api_response(2, 2, 200, 86_400),
    ],
    "bronze_files": [
        bronze_file(
            "dereg_ranking", "a", envelope([{}, {"netuid": "1", "standing": "2.5"}])
        ),
        bronze_file("pools", "old", envelope([{"netuid": 1, "price": 4}])),
        bronze_file("pools", "new", envelope([{"netuid": 1, "price": 5}], at(99)), 99),
    ],
}

EXPECTED = {
    quality.snapshot_gaps: [(1, day(1), day(6), 6, 5), (2, day(1), day(2), 2, 2)],
    quality.subnet_freshness: [
        (1, day(7), day(7), day(5), 0, "ok"),
        (2, day(3), day(3), None, 4, "no_attributes"),
        (3, day(-1), None, None, 8, "stale"),
        (4, None, None, day(5), None, "no_pool"),
    ],
    quality.fact_join_coverage: [
        (day(-1), 1, 0, 0, 1, 0, None, 1),
        (day(0), 2, 1, 1, 1, 0, None, 1),
        (day(1), 0, 1, 0, 0, 1, 99_998.0, 0),
        (day(2), 0, 1, 0, 0, 1, 99_996.0, 0),
        (day(3), 1, 1, 1, 0, 0, None, 1),
        (day(7), 1, 1, 1, 0, 0, None, 0),
    ],
    quality.arrival_lateness: [
        ("pool_snapshots", 0, 6, 5, 1.0),
        ("flow_records", 0, 5, 4, 5 / 6),
        ("flow_records", 2, 1, 1, 1.0),
    ],
    quality.staging_key_conflicts: [
        ("pool_snapshots", 2, at(0), 2, 1, 1, "redelivered"),
        ("flow_records", 1, at(7), 2, 2, 1, "refetched"),
        ("subnet_snapshots", 1, at(5), 2, 2, 2, "conflict"),
    ],
    quality.value_range_checks: [
        ("pool_snapshots", -2, "fear_greed_range", 2, 140.0),
        ("flow_records", -3, "net_mismatch", 2, -2.0),
    ],
    quality.unit_scale_check: [(-1, "tao_reserve", 1, at(7), 2e-7, 100.0, 200.0)],
    market.pool_daily_candles: [
        (1, day(0), 2.0, 6.0, 2.0, 6.0, 3.0, 2),
        (1, day(7), *[37.0] * 5, 1),
        (2, day(0), *[9.0] * 5, 1),
        (2, day(3), *[9.0] * 5, 1),
    ],
    market.calendar_metrics: [
        (1, day(0), 6.0, 100_000.0, None, None, 0, None),
        (1, day(7), 37.0, 100_004.0, 31 / 6, None, 3, 3.0),
        (2, day(0), 9.0, None, None, None, 0, None),
        (2, day(3), 9.0, -1.0, None, None, 0, None),
        (3, day(-1), None, None, None, None, 0, None),
    ],
    market.network_daily_totals: [
        (day(-1), 1, None, None, None, None, 0, 0),
        (day(0), 2, 15.0, 300.0, 100_000.0, 80.0, 1, 0),
        (day(3), 1, None, None, -1.0, None, 0, 1),
        (day(7), 1, None, 2e-7, 100_004.0, None, 0, 0),
    ],
    market.subnet_attribute_history: [
        (1, 1, "Old", None, None, at(-2), at(5), 2),
        (1, 2, "New", None, None, at(5), None, 1),
        (4, 1, None, None, None, at(5), None, 1),
    ],
    market.daily_attributes_as_of: [
        (1, day(0), "Old", None, 0.25, None, at(0), 900.0, None),
        (1, day(7), "New", None, 0.5, None, at(5), 1800.0, None),
        *[
            (netuid, day(offset), *[None] * 7)
            for netuid, offset in ((2, 0), (2, 3), (3, -1))
        ],
    ],
    market.dereg_rank_history: [
        (1, day(0), 6.0, 1, 2, None),
        (1, day(7), 37.0, 1, 1, 0),
        (2, day(0), 9.0, 2, 2, None),
        (2, day(3), 9.0, 1, 1, -1),
        (3, day(-1), None, 1, 1, None),
    ],
    market.dereg_ema_rank: [(1, 2, 8.0, 1), (2, 2, 9.0, 2), (3, 0, None, 3)],
    market.dereg_feed_rank: [
        (1, 2, 8.0, None, "feed", 1, True),
        (2, 1, None, None, "proxy", None, True),
        (3, 3, None, True, "immune", None, False),
    ],
    ingest.api_retry_audit: [
        ("r", "pools", 1, 2, 429, 18.0, 15.0, "ok"),
        ("r", "pools", 1, 3, 500, 18.0, 30.0, "too_early"),
        ("r", "pools", 1, 4, 200, 324.0, 60.0, "needless"),
        ("r", "pools", 2, 2, None, None, 15.0, "unlogged"),
    ],
    ingest.api_quota_usage: [
        (day(0), 4, 2, 4, 0.0004, 4 + 4 * 29.0, False),
        (day(1), 1, 0, 5, 0.0005, 5 + 2.5 * 28, False),
    ],
    staging.stage_dereg_standings: [
        (f"bronze/dereg_ranking/dt={day(0)}/a.json", 1, 1, 2.5, None, at(0))
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("worked")
    for table_name, rows in TABLES.items():
        append_rows(folder, table_name, rows)
    return str(folder)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir), EXPECTED[query])


def test_gold_combines_archived_months_and_newer_files(spark, data_dir):
    fact_df = gold.gold_build_from_archive(spark, data_dir)
    assert_same_rows(
        fact_df.select("as_of_date", "alpha_price_tao", "dereg_risk_rank"),
        [(day(0), 4.0, None), (day(99), 5.0, 1)],
    )


def test_duplicate_flow_record_triggers_spurious_alert(spark, tmp_path):
    append_rows(tmp_path, "pool_snapshots", [pool(1, at(d), 1.0) for d in range(4)])
    net_flows = [(0, 1.0), (1, 2.0), (2, 3.0), (3, 3.0), (3, 3.0)]
    append_rows(
        tmp_path,
        "flow_records",
        [flow(1, at(d), net_flow) for d, net_flow in net_flows],
    )
    effects_df = alerts.alert_repeat_effects(spark, str(tmp_path))
    assert_same_rows(effects_df, [(1, day(3), 6.0, 3.0, 4.0, 1.0, "spurious")])
