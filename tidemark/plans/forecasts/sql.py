"""DuckDB SQL equivalents of the feature and regression queries that can be reproduced exactly."""

from tidemark.plans.gold.sql import DAILY_FACT

LAG_FEATURES = f"""
WITH priced AS (
    SELECT *, if(alpha_price_tao > 0, alpha_price_tao, NULL) AS price FROM ({DAILY_FACT})
), returns AS (
    SELECT *, price / lag(price) OVER (PARTITION BY netuid ORDER BY as_of_date) - 1 AS change
    FROM priced
)
SELECT netuid, as_of_date, flow_zscore, price_7d_pct,
    change AS return_lag0, lag(change) OVER days AS return_lag1,
    lag(change, 2) OVER days AS return_lag2, lag(change, 7) OVER days AS return_lag7,
    net_flow_tao AS flow_lag0, lag(net_flow_tao) OVER days AS flow_lag1,
    lag(net_flow_tao, 2) OVER days AS flow_lag2, lag(net_flow_tao, 7) OVER days AS flow_lag7,
    absorption_ratio AS absorption_lag0, lag(absorption_ratio) OVER days AS absorption_lag1,
    lag(absorption_ratio, 2) OVER days AS absorption_lag2,
    lag(absorption_ratio, 7) OVER days AS absorption_lag7,
    lead(as_of_date, 7) OVER days AS target_date,
    lead(price, 7) OVER days / price - 1 AS target_return
FROM returns
WINDOW days AS (PARTITION BY netuid ORDER BY as_of_date)"""

FLOW_REGRESSION = f"""
WITH daily AS ({DAILY_FACT}), day_pairs AS (
    SELECT a.netuid, a.absorption_ratio AS x, b.alpha_price_tao / a.alpha_price_tao - 1 AS y
    FROM daily AS a JOIN daily AS b ON a.netuid = b.netuid AND a.as_of_date + 1 = b.as_of_date
    WHERE a.alpha_price_tao > 0 AND b.alpha_price_tao > 0 AND a.absorption_ratio IS NOT NULL
)
SELECT netuid, count(x) AS pairs,
    if(count(x) >= 10 AND count(DISTINCT x) > 1, covar_pop(x, y) / var_pop(x), NULL) AS slope,
    avg(y) - slope * avg(x) AS intercept,
    if(slope IS NOT NULL AND count(DISTINCT y) > 1, corr(x, y) ** 2, NULL) AS r_squared
FROM (SELECT DISTINCT netuid FROM daily) LEFT JOIN day_pairs USING (netuid)
GROUP BY netuid"""

SUBNET_FEATURES = f"""
SELECT netuid, avg(return_lag0) AS mean_return, stddev_samp(return_lag0) AS volatility,
    avg(absorption_lag0) AS mean_absorption
FROM ({LAG_FEATURES})
GROUP BY netuid
HAVING count(return_lag0) >= 30 AND count(absorption_lag0) > 0"""
