"""DuckDB reference queries for each stream's expected output once all input is processed."""

from tidemark.plans.gold.sql import (
    CURRENT_ATTRIBUTES,
    DAILY_FACT,
    FLOW_TOTALS,
    LATEST_SNAPSHOTS,
)
from tidemark.plans.ingest.sql import FETCHES
from tidemark.plans.owners.sql import CURRENT_OWNERS
from tidemark.plans.staging.sql import STAGED_POOLS

LANDED_FETCHES = f"""
SELECT run_id, endpoint_name, pages, row_count, object_key, completed_at
FROM ({FETCHES})
WHERE landed"""

BRONZE_DAILY_CLOSES = f"""
SELECT netuid, snapshot_at::DATE AS as_of_date, snapshot_at, object_key, alpha_price_tao,
    tao_reserve, market_cap_tao, count(*) OVER same_day AS snapshots
FROM ({STAGED_POOLS})
WHERE snapshot_at IS NOT NULL
WINDOW same_day AS (PARTITION BY netuid, snapshot_at::DATE)
QUALIFY 1 = row_number() OVER (
    same_day ORDER BY snapshot_at DESC, object_key DESC, position DESC)"""

HOURLY_CANDLES = """
SELECT netuid, date_trunc('hour', snapshot_at) AS hour_start,
    first(alpha_price_tao ORDER BY snapshot_at, record_id) AS open_price,
    max(alpha_price_tao) AS high_price, min(alpha_price_tao) AS low_price,
    last(alpha_price_tao ORDER BY snapshot_at, record_id) AS close_price,
    max(snapshot_at) AS last_snapshot_at
FROM pool_snapshots
WHERE alpha_price_tao > 0
GROUP BY ALL"""

ABSORPTION = f"""
SELECT netuid, as_of_date, alpha_price_tao, net_flow_tao, absorption_ratio FROM ({DAILY_FACT})"""

RANKED_LATEST_RECORDS = f"""
SELECT netuid, snapshot_at, alpha_price_tao, market_cap_tao, subnet_name, owner_coldkey,
    emission_share, rank() OVER (ORDER BY alpha_price_tao NULLS LAST) AS dereg_risk_rank,
    count(*) OVER () AS active_subnets
FROM ({LATEST_SNAPSHOTS}) LEFT JOIN ({CURRENT_ATTRIBUTES}) USING (netuid)"""

DISTINCT_FLOW_TOTALS = """
SELECT netuid, flow_at::DATE AS flow_date, sum(net_flow_tao) AS net_flow_tao,
    sum(inflow_tao) AS inflow_tao, sum(outflow_tao) AS outflow_tao, count(*) AS records,
    max(fetched_at) AS last_fetched_at
FROM (SELECT DISTINCT * FROM flow_records)
GROUP BY ALL"""

FLOW_ALERTS = f"""
SELECT netuid, flow_date, net_flow_tao,
    (net_flow_tao - list_avg(baseline)) / list_stddev_samp(baseline) AS flow_zscore,
    if(net_flow_tao < 0, 'OUTFLOW', 'inflow') AS direction
FROM (
    SELECT *, list(net_flow_tao) OVER (
        PARTITION BY netuid ORDER BY flow_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING
    ) AS baseline
    FROM ({FLOW_TOTALS})
)
WHERE list_min(baseline) < list_max(baseline) AND abs(flow_zscore) >= 2.5"""

OWNER_DEPOSITS = f"""
SELECT transfer_id, netuid, owner_coldkey, transferred_at, amount_rao / 1e9 AS amount_tao,
    min(exchange_name) AS exchange_name
FROM transfers
JOIN ({CURRENT_OWNERS}) ON from_coldkey = owner_coldkey
JOIN exchange_wallets ON to_coldkey = coldkey
WHERE amount_rao > 100000000000
GROUP BY ALL"""
