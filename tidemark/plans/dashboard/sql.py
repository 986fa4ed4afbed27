"""DuckDB SQL equivalents of the dashboard queries."""

from tidemark.plans.gold.sql import DAILY_FACT, RANKED_LATEST

KPIS = f"""
SELECT count(netuid) AS subnets, sum(market_cap_tao) AS total_mcap_tao,
    sum(net_flow_tao) AS net_flow_today, count(if(absorption_ratio > 1, 1, NULL)) AS absorbing
FROM ({RANKED_LATEST})"""

LABELLED_LATEST = f"""
SELECT *, ifnull(subnet_name, printf('SN%d', netuid)) AS subnet,
    row_number() OVER (ORDER BY emission_share DESC NULLS LAST, netuid) AS by_share,
    row_number() OVER (ORDER BY abs(flow_zscore) DESC NULLS LAST, netuid) AS by_anomaly
FROM ({RANKED_LATEST})"""

SCREENER = f"""
SELECT by_share AS position, netuid, subnet, alpha_price_tao, price_7d_pct, price_30d_pct,
    emission_share, net_flow_tao, flow_zscore, absorption_ratio, root_prop, tao_reserve,
    dereg_risk_rank
FROM ({LABELLED_LATEST})"""

FLOW_ANOMALIES = f"""
SELECT by_anomaly AS position, netuid, subnet, flow_zscore, net_flow_tao
FROM ({LABELLED_LATEST})
WHERE by_anomaly <= 15 AND abs(flow_zscore) >= 2"""

EMISSION_TREND = f"""
SELECT netuid, as_of_date, concat('SN', netuid, ' ', subnet_name) AS subnet, emission_share
FROM ({DAILY_FACT})
WHERE netuid IN (SELECT netuid FROM ({LABELLED_LATEST}) WHERE by_share <= 8)
    AND DATE '2026-05-04' - as_of_date <= 90"""

PAGE_HEADER = f"FROM ({RANKED_LATEST}) WHERE netuid = 7"

PAGE_HISTORY = f"""
SELECT row_number() OVER (ORDER BY as_of_date) AS position, as_of_date, alpha_price_tao,
    net_flow_tao, flow_zscore, absorption_ratio, emission_share, root_prop, tao_reserve, fear_greed
FROM ({DAILY_FACT})
WHERE netuid = 7"""

EXPORT_MANIFEST = f"""
SELECT 'index' AS page, 'emission_trend' AS dataset, count(*) AS row_count,
    min(as_of_date) AS first_date, max(as_of_date) AS last_date
FROM ({EMISSION_TREND})
UNION ALL SELECT 'index', 'kpis', count(*), NULL, NULL FROM ({KPIS})
UNION ALL SELECT 'index', 'screener', count(*), NULL, NULL FROM ({SCREENER})
UNION ALL SELECT 'index', 'movers', count(*), NULL, NULL FROM ({FLOW_ANOMALIES})
UNION ALL SELECT 'subnets/' || netuid, 'latest', 1, as_of_date, as_of_date FROM ({RANKED_LATEST})
UNION ALL
SELECT 'subnets/' || netuid, 'history', count(*), min(as_of_date), max(as_of_date)
FROM ({DAILY_FACT}) GROUP BY netuid"""
