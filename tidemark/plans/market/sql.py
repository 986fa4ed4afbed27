"""DuckDB SQL definitions of the exact market analytics queries."""

from tidemark.plans.gold.sql import (
    DAILY_CLOSES,
    DAILY_FACT,
    FLOW_DAYS,
    LATEST_SNAPSHOTS,
)

DAILY_CANDLES = """
WITH ticks AS (
    SELECT netuid, snapshot_at, snapshot_at::DATE AS as_of_date,
        last(alpha_price_tao ORDER BY record_id) AS price
    FROM pool_snapshots GROUP BY ALL HAVING price > 0
), held AS (
    SELECT *, epoch_us(coalesce(
        lead(snapshot_at) OVER (PARTITION BY netuid, as_of_date ORDER BY snapshot_at),
        as_of_date + INTERVAL 1 DAY)) - epoch_us(snapshot_at) AS micros
    FROM ticks
)
SELECT netuid, as_of_date, arg_min(price, snapshot_at) AS open_price, max(price) AS high_price,
    min(price) AS low_price, arg_max(price, snapshot_at) AS close_price,
    sum(price * micros) / sum(micros) AS time_weighted_price, count(*) AS ticks
FROM held
GROUP BY ALL"""

CALENDAR_METRICS = f"""
WITH closes AS ({DAILY_CLOSES}), flows AS ({FLOW_DAYS}), baselines AS (
    SELECT c.netuid, c.as_of_date, count(net_flow_tao) AS baseline_days, avg(net_flow_tao) AS mean,
        if(min(net_flow_tao) < max(net_flow_tao), stddev_samp(net_flow_tao), NULL) AS spread
    FROM closes AS c LEFT JOIN flows AS f
        ON c.netuid = f.netuid AND c.as_of_date - f.as_of_date BETWEEN 1 AND 30
    GROUP BY ALL
)
SELECT c.netuid, c.as_of_date, c.alpha_price_tao, net_flow_tao,
    c.alpha_price_tao / nullif(w.alpha_price_tao, 0) - 1 AS return_7d,
    c.alpha_price_tao / nullif(m.alpha_price_tao, 0) - 1 AS return_30d,
    baseline_days, (net_flow_tao - mean) / spread AS flow_zscore
FROM closes AS c
JOIN baselines USING (netuid, as_of_date)
LEFT JOIN flows USING (netuid, as_of_date)
LEFT JOIN closes AS w ON w.netuid = c.netuid AND w.as_of_date = c.as_of_date - 7
LEFT JOIN closes AS m ON m.netuid = c.netuid AND m.as_of_date = c.as_of_date - 30"""

NETWORK_TOTALS = f"""
SELECT as_of_date, count(*) AS subnets, sum(market_cap_tao) AS total_mcap_tao,
    sum(tao_reserve) AS total_reserve_tao, sum(net_flow_tao) AS net_flow_tao,
    avg(fear_greed) AS mean_fear_greed, count(*) FILTER (absorption_ratio > 1) AS absorbing,
    count(*) FILTER (absorption_ratio < 0) AS exiting
FROM ({DAILY_FACT})
GROUP BY as_of_date"""

ATTRIBUTE_OBSERVATIONS = """
FROM subnet_snapshots
QUALIFY row_number() OVER (PARTITION BY netuid, fetched_at ORDER BY record_id DESC) = 1"""

ATTRIBUTE_VERSIONS = f"""
WITH changes AS (
    SELECT *, (subnet_name, owner_coldkey, emission_enabled) AS state,
        state IS DISTINCT FROM lag(state) OVER (PARTITION BY netuid ORDER BY fetched_at) AS changed
    FROM ({ATTRIBUTE_OBSERVATIONS})
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY netuid ORDER BY fetched_at) AS version
    FROM changes
)
SELECT netuid, version, subnet_name, owner_coldkey, emission_enabled,
    min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY netuid ORDER BY version) AS valid_to,
    count(*) AS observations
FROM numbered
GROUP BY netuid, version, subnet_name, owner_coldkey, emission_enabled"""

ATTRIBUTES_AS_OF = f"""
SELECT c.netuid, as_of_date, subnet_name, owner_coldkey, emission_share, emission_enabled,
    fetched_at AS known_at, 3600 * emission_share AS emission_tao,
    emission_share - lag(emission_share, 7) OVER (PARTITION BY c.netuid ORDER BY as_of_date)
        AS emission_share_7d_delta
FROM ({DAILY_CLOSES}) AS c ASOF LEFT JOIN ({ATTRIBUTE_OBSERVATIONS}) AS o
    ON c.netuid = o.netuid AND as_of_date + INTERVAL 1 DAY > fetched_at"""

RANK_HISTORY = f"""
SELECT *,
    dereg_risk_rank - lag(dereg_risk_rank) OVER (PARTITION BY netuid ORDER BY as_of_date)
        AS rank_change
FROM (
    SELECT netuid, as_of_date, alpha_price_tao,
        rank() OVER (PARTITION BY as_of_date ORDER BY alpha_price_tao NULLS LAST)
            AS dereg_risk_rank,
        count(*) OVER (PARTITION BY as_of_date) AS ranked_subnets
    FROM ({DAILY_CLOSES})
)"""

EMA_RANK = f"""
SELECT *, rank() OVER (ORDER BY round(ema_price, 9) NULLS LAST) AS ema_rank
FROM (
    SELECT netuid, count(alpha_price_tao) AS closes,
        list_reduce(
            list(alpha_price_tao ORDER BY as_of_date) FILTER (alpha_price_tao IS NOT NULL),
            lambda average, price: average + (price - average) * 2 / 31) AS ema_price
    FROM ({DAILY_CLOSES})
    GROUP BY netuid
)"""

FEED_RANK = f"""
WITH feed AS (
    FROM dereg_standings
    QUALIFY row_number() OVER (PARTITION BY netuid ORDER BY fetched_at DESC, record_id DESC) = 1
), sourced AS (
    SELECT netuid, rank() OVER (ORDER BY alpha_price_tao NULLS LAST) AS proxy_rank, standing,
        is_immune,
        CASE WHEN is_immune THEN 'immune' WHEN standing IS NOT NULL THEN 'feed' ELSE 'proxy' END
            AS source
    FROM ({LATEST_SNAPSHOTS}) LEFT JOIN feed USING (netuid)
)
SELECT *,
    if(source = 'feed', rank() OVER (PARTITION BY source ORDER BY standing), NULL) AS feed_rank,
    CASE source WHEN 'feed' THEN feed_rank <= 5 WHEN 'proxy' THEN proxy_rank <= 5 ELSE false END
        AS at_risk
FROM sourced"""
