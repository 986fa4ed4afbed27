"""DuckDB SQL definitions of the gold tables and their intermediate queries.

To run a query on other input, shadow the stored tables with CTEs of the same name.
"""

from tidemark.plans.staging.sql import STAGED_FLOWS, STAGED_POOLS, STAGED_SUBNETS

DAILY_CLOSES = """
SELECT netuid, snapshot_at::DATE AS as_of_date, * EXCLUDE (netuid, fetched_at)
FROM pool_snapshots
QUALIFY row_number() OVER (
    PARTITION BY netuid, snapshot_at::DATE ORDER BY snapshot_at DESC, record_id DESC) = 1"""

LATEST_SNAPSHOTS = """
FROM pool_snapshots
QUALIFY row_number() OVER (PARTITION BY netuid ORDER BY snapshot_at DESC, record_id DESC) = 1"""

DAILY_CLOSES_WITH_COUNTS = f"""
FROM ({DAILY_CLOSES})
JOIN (
    SELECT netuid, snapshot_at::DATE AS as_of_date, count(DISTINCT record_id) AS snapshots
    FROM pool_snapshots GROUP BY ALL
) USING (netuid, as_of_date)"""

FLOW_DAYS = """
SELECT netuid, flow_at::DATE AS as_of_date, sum(net_flow_tao) AS net_flow_tao,
    sum(inflow_tao) AS inflow_tao, sum(outflow_tao) AS outflow_tao, count(*) AS records,
    count(net_flow_tao) AS valued_records
FROM flow_records
GROUP BY ALL"""

FLOW_TOTALS = f"SELECT * RENAME (as_of_date AS flow_date) FROM ({FLOW_DAYS})"

DEDUPLICATED_FLOW_TOTALS = """
WITH pulls AS (
    SELECT *, row_number() OVER (
        PARTITION BY netuid, flow_at ORDER BY fetched_at DESC, record_id DESC) = 1 AS kept
    FROM flow_records
)
SELECT netuid, flow_at::DATE AS flow_date, sum(net_flow_tao) FILTER (kept) AS net_flow_tao,
    sum(inflow_tao) FILTER (kept) AS inflow_tao, sum(outflow_tao) FILTER (kept) AS outflow_tao,
    count(*) FILTER (kept) AS kept_records, count(*) FILTER (NOT kept) AS dropped_records,
    sum(net_flow_tao) AS raw_net_flow_tao
FROM pulls
GROUP BY ALL"""

CURRENT_ATTRIBUTES = """
SELECT * EXCLUDE (record_id), min(fetched_at) OVER (PARTITION BY netuid) AS first_fetched_at
FROM subnet_snapshots
QUALIFY row_number() OVER (
    PARTITION BY netuid ORDER BY fetched_at DESC NULLS LAST, record_id DESC) = 1"""

DAILY_FACT = f"""
SELECT netuid, as_of_date, subnet_name, owner_coldkey, emission_share, emission_enabled,
    alpha_price_tao, root_prop, fear_greed, tao_reserve, alpha_reserve, market_cap_tao, volume_tao,
    net_flow_tao, inflow_tao, outflow_tao,
    if(prices[-7] <> 0, alpha_price_tao / prices[-7] - 1, NULL) AS price_7d_pct,
    if(prices[-30] <> 0, alpha_price_tao / prices[-30] - 1, NULL) AS price_30d_pct,
    if(list_min(flows) < list_max(flows),
        (net_flow_tao - list_avg(flows)) / list_stddev_samp(flows), NULL) AS flow_zscore,
    if(alpha_price_tao <> 0, net_flow_tao / (14400 * alpha_price_tao), NULL) AS absorption_ratio,
    emission_share - shares[-7] AS emission_share_7d_delta
FROM (
    SELECT *, list(alpha_price_tao) OVER earlier AS prices,
        list(net_flow_tao) OVER earlier AS flows, list(emission_share) OVER earlier AS shares
    FROM ({DAILY_CLOSES})
    LEFT JOIN ({FLOW_DAYS}) USING (netuid, as_of_date)
    LEFT JOIN ({CURRENT_ATTRIBUTES}) USING (netuid)
    WINDOW earlier AS (
        PARTITION BY netuid ORDER BY as_of_date NULLS LAST
        ROWS BETWEEN 30 PRECEDING AND CURRENT ROW EXCLUDE CURRENT ROW)
)"""


def _ranked_latest_sql(fact_sql: str) -> str:
    return f"""
SELECT *, rank() OVER (ORDER BY alpha_price_tao NULLS LAST) AS dereg_risk_rank,
    count(*) OVER () AS active_subnets
FROM (SELECT DISTINCT ON (netuid) * FROM ({fact_sql}) ORDER BY as_of_date DESC NULLS LAST)"""


RANKED_LATEST = _ranked_latest_sql(DAILY_FACT)

SELECT_STAGED_WITH_RECORD_ID = (
    "SELECT (object_key, position) AS record_id, * EXCLUDE (object_key, position)"
)

GOLD_FROM_BRONZE = f"""
WITH pool_snapshots AS ({SELECT_STAGED_WITH_RECORD_ID} FROM ({STAGED_POOLS})),
    flow_records AS ({SELECT_STAGED_WITH_RECORD_ID} FROM ({STAGED_FLOWS})),
    subnet_snapshots AS ({SELECT_STAGED_WITH_RECORD_ID} FROM ({STAGED_SUBNETS}))
SELECT d.*, l.netuid IS NOT NULL AS is_latest, dereg_risk_rank, active_subnets
FROM ({DAILY_FACT}) AS d LEFT JOIN ({RANKED_LATEST}) AS l
    ON d.netuid = l.netuid AND d.as_of_date IS NOT DISTINCT FROM l.as_of_date"""

DATA_TESTS = f"""
WITH daily AS ({GOLD_FROM_BRONZE}), latest AS (FROM daily WHERE is_latest), results AS (
    SELECT 'pools' AS model, 'netuid_not_null' AS test_name, count(*) AS rows_checked,
        count(*) - count(netuid) AS failures FROM ({STAGED_POOLS})
    UNION ALL SELECT 'daily', 'netuid_not_null', count(*), count(*) - count(netuid) FROM daily
    UNION ALL SELECT 'daily', 'date_not_null', count(*), count(*) - count(as_of_date) FROM daily
    UNION ALL SELECT 'daily', 'netuid_date_unique', count(*), (
        SELECT count(*) FROM (SELECT 1 FROM daily GROUP BY netuid, as_of_date HAVING count(*) > 1)
    ) FROM daily
    UNION ALL SELECT 'latest', 'netuid_not_null', count(*), count(*) - count(netuid) FROM latest
    UNION ALL SELECT 'latest', 'netuid_unique', count(*), (
        SELECT count(*) FROM (SELECT 1 FROM latest GROUP BY netuid HAVING count(*) > 1)
    ) FROM latest
)
SELECT *, failures = 0 AS passed FROM results"""

SELECT_STORED_WITH_RECORD_ID = "SELECT * REPLACE (('', record_id) AS record_id)"

MERGED_FACT = f"""
WITH old_days AS (SELECT DISTINCT netuid, snapshot_at::DATE AS as_of_date FROM main.pool_snapshots),
pool_snapshots AS (
    {SELECT_STORED_WITH_RECORD_ID} FROM main.pool_snapshots
    UNION ALL {SELECT_STAGED_WITH_RECORD_ID} FROM ({STAGED_POOLS}) WHERE snapshot_at IS NOT NULL
), flow_records AS (
    {SELECT_STORED_WITH_RECORD_ID} FROM main.flow_records UNION ALL {SELECT_STAGED_WITH_RECORD_ID} FROM ({STAGED_FLOWS})
), subnet_snapshots AS (
    {SELECT_STORED_WITH_RECORD_ID} FROM main.subnet_snapshots UNION ALL {SELECT_STAGED_WITH_RECORD_ID} FROM ({STAGED_SUBNETS})
)
SELECT d.*, old_days.netuid IS NULL AS is_new
FROM ({DAILY_FACT}) AS d LEFT JOIN old_days USING (netuid, as_of_date)"""

PUBLISHED_TOTALS = f"""
WITH loaded AS MATERIALIZED ({DAILY_FACT}), merged AS MATERIALIZED ({MERGED_FACT}), published AS (
    SELECT 1 AS publication, 'daily' AS table_name, * FROM loaded
    UNION ALL BY NAME SELECT 2 AS publication, 'daily' AS table_name, * FROM merged
    UNION ALL BY NAME
    SELECT 1 AS publication, 'latest' AS table_name, * FROM ({_ranked_latest_sql("FROM loaded")})
    UNION ALL BY NAME
    SELECT 2 AS publication, 'latest' AS table_name, * FROM ({_ranked_latest_sql("FROM merged")})
)
SELECT publication::BIGINT AS publication, table_name, as_of_date, count(*) AS row_count,
    count(DISTINCT netuid) AS subnets, sum(market_cap_tao) AS total_mcap_tao,
    sum(net_flow_tao) AS total_net_flow_tao, sum(emission_share) AS total_emission_share,
    sum(dereg_risk_rank)::BIGINT AS total_rank, min(price_7d_pct) AS min_price_7d_pct,
    max(flow_zscore) AS max_flow_zscore
FROM published
GROUP BY ALL"""

REBUILT_RANGE = f"""
FROM ({DAILY_FACT}) WHERE as_of_date BETWEEN DATE '2026-04-01' AND DATE '2026-04-15'"""

RESTATEMENTS = """
WITH pools AS (
    SELECT netuid, snapshot_at::DATE AS as_of_date, bool_and(late) AS added,
        count(*) FILTER (late) AS late_snapshots,
        last(alpha_price_tao ORDER BY snapshot_at, record_id) FILTER (NOT late) AS first_price,
        last(alpha_price_tao ORDER BY snapshot_at, record_id) AS final_price,
        max(fetched_at) FILTER (late) AS settled_at
    FROM (SELECT *, fetched_at::DATE > snapshot_at::DATE AS late FROM pool_snapshots)
    GROUP BY ALL
), flows AS (
    SELECT netuid, flow_at::DATE AS as_of_date, count(*) FILTER (late) AS late_flows,
        sum(net_flow_tao) FILTER (NOT late) AS first_net_flow_tao,
        sum(net_flow_tao) AS final_net_flow_tao, max(fetched_at) FILTER (late) AS settled_at
    FROM (SELECT *, fetched_at::DATE > flow_at::DATE AS late FROM flow_records)
    GROUP BY ALL
)
SELECT netuid, as_of_date, added, late_snapshots, coalesce(late_flows, 0) AS late_flows,
    first_price, final_price, first_net_flow_tao, final_net_flow_tao,
    greatest(pools.settled_at, flows.settled_at) AS settled_at
FROM pools LEFT JOIN flows USING (netuid, as_of_date)
WHERE late_snapshots > 0 OR late_flows > 0"""

LATEST_VERSIONS = " UNION ALL ".join(f"""(
    WITH pool_snapshots AS (FROM main.pool_snapshots WHERE fetched_at < DATE '{cutoff}'),
        flow_records AS (FROM main.flow_records WHERE fetched_at < DATE '{cutoff}'),
        subnet_snapshots AS (FROM main.subnet_snapshots WHERE fetched_at < DATE '{cutoff}')
    SELECT DATE '{cutoff}' AS known_on, netuid, as_of_date, subnet_name, emission_share,
        alpha_price_tao, net_flow_tao, price_7d_pct, flow_zscore, dereg_risk_rank, active_subnets
    FROM ({RANKED_LATEST}))""" for cutoff in ("2026-03-01", "2026-04-01", "2026-05-01"))
