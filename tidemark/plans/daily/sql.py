"""DuckDB SQL equivalents of the scheduled pipeline outputs."""

from tidemark.plans.gold.sql import GOLD_FROM_BRONZE
from tidemark.plans.ingest.sql import FETCHES
from tidemark.plans.staging.sql import STAGED_POOLS
from tidemark.streaming.sql import BRONZE_DAILY_CLOSES

_LANDED_FILES = f"""
SELECT object_key, endpoint_name, started_at::DATE AS dt, completed_at AS landed_at,
    json_object('fetched_at', started_at, 'data', records)::VARCHAR AS body
FROM ({FETCHES}) WHERE landed"""

LIVE_CLOSES = f"""
WITH new_files AS MATERIALIZED (
    {_LANDED_FILES} AND run_id IN (SELECT run_id FROM ingest_runs WHERE cadence = 'hourly')
        AND object_key NOT IN (SELECT object_key FROM main.bronze_files)
), bronze_files AS (
    FROM new_files UNION ALL FROM main.bronze_files
), gained AS (
    SELECT netuid, snapshot_at::DATE AS as_of_date, count(*) AS new_snapshots
    FROM ({STAGED_POOLS}) SEMI JOIN new_files USING (object_key)
    GROUP BY ALL
)
SELECT closes.*, coalesce(new_snapshots, 0) AS new_snapshots
FROM ({BRONZE_DAILY_CLOSES}) AS closes LEFT JOIN gained USING (netuid, as_of_date)"""

RUN_SUMMARY = f"""
WITH landed_files AS ({_LANDED_FILES}), bronze_files AS (
    FROM landed_files UNION ALL FROM main.bronze_files ANTI JOIN landed_files USING (object_key)
)
SELECT netuid, as_of_date, subnet_name, alpha_price_tao, price_7d_pct, price_30d_pct, net_flow_tao,
    flow_zscore, absorption_ratio, dereg_risk_rank,
    count(*) OVER (PARTITION BY netuid) AS history_rows,
    concat_ws(',', if(abs(flow_zscore) >= 2.5, 'flow_z', NULL),
        if(price_7d_pct <= -0.15, 'price_drop', NULL),
        if(dereg_risk_rank <= 5, 'dereg_risk', NULL)) AS rules
FROM ({GOLD_FROM_BRONZE})
QUALIFY is_latest"""
