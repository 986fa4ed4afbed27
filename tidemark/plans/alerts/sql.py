"""DuckDB SQL equivalents of the alert and backtest queries."""

from tidemark.plans.gold.sql import DAILY_FACT, RANKED_LATEST
from tidemark.plans.market.sql import RANK_HISTORY

MESSAGES = f"""
WITH latest AS ({RANKED_LATEST}), findings AS (
    SELECT 1 AS rule_order, 'flow_z' AS rule, netuid, subnet_name, flow_zscore AS value,
        -abs(flow_zscore) AS urgency,
        printf('flow z-score %+.1f (%s%,d TAO)', flow_zscore,
            if(net_flow_tao < 0, 'OUTFLOW -', 'inflow '),
            printf('%.0f', abs(net_flow_tao))::BIGINT) AS wording
    FROM latest WHERE abs(flow_zscore) >= 2.5
    UNION ALL
    SELECT 2, 'price_drop', netuid, subnet_name, price_7d_pct, price_7d_pct,
        printf('alpha/TAO %+.1f%% over 7d', 100 * price_7d_pct)
    FROM latest WHERE price_7d_pct <= -0.15
    UNION ALL
    SELECT 3, 'dereg_risk', netuid, subnet_name, dereg_risk_rank, dereg_risk_rank,
        'dereg risk rank #' || dereg_risk_rank || ' (proxy — lowest alpha price)'
    FROM latest WHERE dereg_risk_rank <= 5
)
SELECT row_number() OVER (ORDER BY rule_order, urgency, netuid) AS position, rule, netuid, value,
    '**SN' || netuid || '** (' || coalesce(nullif(subnet_name, ''), 'unnamed') || '): ' || wording
        AS message
FROM findings"""

DIGEST_CHUNKS = f"""
WITH RECURSIVE lines AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY position, part) AS line_no, line || chr(10) AS line
    FROM (
        SELECT position, generate_subscripts(parts, 1) AS part, unnest(parts) AS line
        FROM (SELECT position, string_split('- ' || message, chr(10)) AS parts FROM ({MESSAGES}))
    )
), packed AS (
    SELECT 0::BIGINT AS line_no, 1::BIGINT AS chunk_no, 0::BIGINT AS fill,
        '🚨 **Subnet alerts**' || chr(10) AS line
    FROM lines WHERE lines.line_no = 1
    UNION ALL
    SELECT l.line_no, chunk_no + (fill + length(l.line) > 1900)::INTEGER,
        if(fill + length(l.line) > 1900, 0, fill) + length(l.line), l.line
    FROM packed AS p JOIN lines AS l ON l.line_no = p.line_no + 1
)
SELECT chunk_no, count(*) FILTER (line_no > 0) AS line_count,
    string_agg(line, '' ORDER BY line_no) AS content
FROM packed
GROUP BY chunk_no"""

HISTORICAL_ALERTS = f"""
WITH daily AS ({DAILY_FACT})
SELECT as_of_date, 'flow_z' AS rule, netuid, flow_zscore AS value
FROM daily WHERE abs(flow_zscore) >= 2.5
UNION ALL
SELECT as_of_date, 'price_drop', netuid, price_7d_pct FROM daily WHERE price_7d_pct <= -0.15
UNION ALL
SELECT as_of_date, 'dereg_risk', netuid, dereg_risk_rank
FROM ({RANK_HISTORY}) WHERE dereg_risk_rank <= 5"""

EPISODES = f"""
WITH marked AS (
    SELECT *, lag(as_of_date) OVER (PARTITION BY rule, netuid ORDER BY as_of_date)
        IS DISTINCT FROM as_of_date - 1 AS starts
    FROM ({HISTORICAL_ALERTS})
), started AS (
    SELECT *, max(as_of_date) FILTER (starts) OVER (PARTITION BY rule, netuid ORDER BY as_of_date)
        AS start_date
    FROM marked
), last_dates AS (SELECT netuid, max(snapshot_at)::DATE AS last_date FROM pool_snapshots GROUP BY 1)
SELECT rule, netuid, start_date, max(as_of_date) AS end_date, count(*) AS days,
    if(rule = 'flow_z', max(abs(value)), min(value)) AS worst_value,
    max(as_of_date) = max(last_date) AS is_open
FROM started JOIN last_dates USING (netuid)
GROUP BY rule, netuid, start_date"""

THRESHOLD_BACKTEST = f"""
WITH settings AS (
    SELECT 'flow_in' AS rule, unnest([2, 2.5, 3]::DOUBLE[]) AS threshold
    UNION ALL SELECT 'flow_out', unnest([-2, -2.5, -3])
    UNION ALL SELECT 'price_drop', unnest([-0.1, -0.15, -0.2])
), outcomes AS (
    SELECT *, lead(price_7d_pct, 7) OVER (PARTITION BY netuid ORDER BY as_of_date) AS outcome
    FROM ({DAILY_FACT})
)
SELECT rule, threshold, count(netuid) AS alerts, count(DISTINCT netuid) AS subnets,
    count(outcome) AS scored, median(outcome) AS median_outcome,
    avg((outcome < 0)::INTEGER) AS share_falling
FROM settings LEFT JOIN outcomes
    ON CASE rule WHEN 'flow_in' THEN flow_zscore >= threshold
        WHEN 'flow_out' THEN flow_zscore <= threshold ELSE price_7d_pct <= threshold END
GROUP BY rule, threshold"""

DUPLICATE_EFFECTS = f"""
SELECT netuid, as_of_date, raw.net_flow_tao, clean.net_flow_tao AS clean_net_flow_tao,
    raw.flow_zscore, clean.flow_zscore AS clean_flow_zscore,
    if(abs(raw.flow_zscore) >= 2.5, 'spurious', 'masked') AS effect
FROM ({DAILY_FACT}) AS raw JOIN (
    WITH flow_records AS (
        SELECT DISTINCT ON (netuid, flow_at) * FROM main.flow_records
        ORDER BY fetched_at DESC, record_id DESC
    )
    FROM ({DAILY_FACT})
) AS clean USING (netuid, as_of_date)
WHERE ((abs(raw.flow_zscore) >= 2.5) IS true) <> ((abs(clean.flow_zscore) >= 2.5) IS true)"""

DAILY_LISTINGS = """
SELECT *, fetched_at::DATE AS yield_date, apy IS NOT NULL AND stake_alpha > 0 AS usable
FROM validator_yields
QUALIFY row_number() OVER (
    PARTITION BY netuid, validator_hotkey, fetched_at::DATE
    ORDER BY fetched_at DESC, record_id DESC) = 1"""

YIELD_HISTORY = f"""
SELECT netuid, yield_date AS as_of_date, count(*) AS validators,
    count(*) FILTER (usable) AS usable_validators,
    sum(stake_alpha) FILTER (usable) AS stake_alpha,
    sum(stake_alpha * apy) FILTER (usable) / sum(stake_alpha) FILTER (usable) AS weighted_apy,
    max(apy) FILTER (usable) AS best_apy,
    first(validator_hotkey ORDER BY apy DESC, validator_hotkey) FILTER (usable) AS best_hotkey
FROM ({DAILY_LISTINGS})
GROUP BY netuid, yield_date"""

YIELD_TRAPS = f"""
SELECT netuid, validator_hotkey, apy, stake_alpha, yield_date, as_of_date, price_7d_pct
FROM (FROM ({DAILY_LISTINGS}) QUALIFY yield_date = max(yield_date) OVER (PARTITION BY netuid))
JOIN ({RANKED_LATEST}) USING (netuid)
WHERE apy >= 1 AND price_7d_pct < 0"""
