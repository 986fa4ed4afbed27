"""DuckDB SQL equivalents of the data quality checks."""

from tidemark.plans.gold.sql import DAILY_CLOSES, FLOW_DAYS

SNAPSHOT_GAPS = f"""
WITH steps AS (
    SELECT netuid, as_of_date + 1 AS gap_start,
        lead(as_of_date) OVER (PARTITION BY netuid ORDER BY as_of_date) - 1 AS gap_end
    FROM ({DAILY_CLOSES})
), missing AS (
    SELECT *, unnest(generate_series(gap_start, gap_end, INTERVAL 1 DAY))::DATE AS day FROM steps
)
SELECT netuid, gap_start, gap_end, count(*) AS missing_days,
    count(*) FILTER (day NOT IN (SELECT snapshot_at::DATE FROM pool_snapshots)) AS outage_days
FROM missing
GROUP BY netuid, gap_start, gap_end"""

ALL_RECORDS = """
SELECT 'pool_snapshots' AS table_name, record_id, netuid, snapshot_at AS key_time, fetched_at,
    alpha_price_tao AS measure
FROM pool_snapshots
UNION ALL
SELECT 'flow_records', record_id, netuid, flow_at, fetched_at, net_flow_tao FROM flow_records
UNION ALL
SELECT 'subnet_snapshots', record_id, netuid, fetched_at, fetched_at, emission_share
FROM subnet_snapshots"""

FRESHNESS = f"""
SELECT *, max(last_pool_date) OVER () - last_pool_date AS days_behind,
    CASE WHEN last_pool_date IS NULL THEN 'no_pool' WHEN days_behind > 7 THEN 'stale'
        WHEN last_flow_date IS NULL THEN 'no_flow'
        WHEN last_attributes_date IS NULL THEN 'no_attributes' ELSE 'ok' END AS status
FROM (
    SELECT netuid,
        max(key_time::DATE) FILTER (table_name = 'pool_snapshots') AS last_pool_date,
        max(key_time::DATE) FILTER (table_name = 'flow_records') AS last_flow_date,
        max(key_time::DATE) FILTER (table_name = 'subnet_snapshots') AS last_attributes_date
    FROM ({ALL_RECORDS}) GROUP BY netuid
)"""

JOIN_COVERAGE = f"""
SELECT as_of_date, count(p.netuid) AS pool_days, count(f.netuid) AS flow_days,
    count(*) FILTER (p.netuid = f.netuid) AS matched,
    count(*) FILTER (f.netuid IS NULL) AS without_flow,
    count(*) FILTER (p.netuid IS NULL) AS orphan_flows,
    sum(net_flow_tao) FILTER (p.netuid IS NULL) AS orphan_net_flow_tao,
    count(p.netuid) FILTER (p.netuid NOT IN (SELECT netuid FROM subnet_snapshots))
        AS without_attributes
FROM ({DAILY_CLOSES}) AS p FULL JOIN ({FLOW_DAYS}) AS f USING (netuid, as_of_date)
GROUP BY as_of_date"""

ARRIVAL_LATENESS = f"""
SELECT *,
    sum(records) OVER (PARTITION BY table_name ORDER BY delay_days)
        / sum(records) OVER (PARTITION BY table_name) AS cumulative_share
FROM (
    SELECT table_name, fetched_at::DATE - key_time::DATE AS delay_days,
        count(DISTINCT record_id) AS records,
        count(DISTINCT (netuid, key_time::DATE)) AS subnet_days
    FROM ({ALL_RECORDS}) WHERE table_name <> 'subnet_snapshots'
    GROUP BY ALL
)"""

KEY_CONFLICTS = f"""
SELECT table_name, netuid, key_time, count(*) AS row_count, count(DISTINCT record_id) AS record_ids,
    count(DISTINCT measure) + max((measure IS NULL)::INTEGER) AS distinct_values,
    CASE WHEN record_ids = 1 THEN 'redelivered' WHEN distinct_values = 1 THEN 'refetched'
        ELSE 'conflict' END AS kind
FROM ({ALL_RECORDS})
GROUP BY table_name, netuid, key_time
HAVING count(*) > 1"""

RANGE_VIOLATIONS = """
SELECT 'pool_snapshots' AS table_name, record_id, 'price_not_positive' AS check_name, netuid,
    alpha_price_tao AS value
FROM pool_snapshots WHERE alpha_price_tao <= 0
UNION SELECT 'pool_snapshots', record_id, 'root_prop_range', netuid, root_prop
FROM pool_snapshots WHERE root_prop NOT BETWEEN 0 AND 1
UNION SELECT 'pool_snapshots', record_id, 'fear_greed_range', netuid, fear_greed
FROM pool_snapshots WHERE fear_greed NOT BETWEEN 0 AND 100
UNION SELECT 'flow_records', record_id, 'inflow_negative', netuid, inflow_tao
FROM flow_records WHERE inflow_tao < 0
UNION SELECT 'flow_records', record_id, 'outflow_negative', netuid, outflow_tao
FROM flow_records WHERE outflow_tao < 0
UNION SELECT 'flow_records', record_id, 'net_mismatch', netuid,
    net_flow_tao - (inflow_tao - outflow_tao) AS mismatch
FROM flow_records WHERE abs(mismatch) > 0.015
UNION SELECT 'subnet_snapshots', record_id, 'emission_share_range', netuid, emission_share
FROM subnet_snapshots WHERE emission_share NOT BETWEEN 0 AND 1"""

MISSCALED_AMOUNTS = """
SELECT record_id, column_name, netuid, snapshot_at, value,
    median(value) OVER (PARTITION BY netuid, column_name) AS typical_value,
    value * 1e9 AS corrected_value
FROM (SELECT DISTINCT * FROM pool_snapshots)
UNPIVOT (value FOR column_name IN (tao_reserve, alpha_reserve, market_cap_tao))
WHERE value > 0
QUALIFY value < typical_value / 1e6"""
