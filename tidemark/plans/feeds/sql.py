"""DuckDB SQL equivalents of the feed merge and alert queries."""

from tidemark.plans.alerts.sql import YIELD_TRAPS
from tidemark.plans.gold.sql import (
    SELECT_STAGED_WITH_RECORD_ID,
    SELECT_STORED_WITH_RECORD_ID,
    CURRENT_ATTRIBUTES,
    LATEST_SNAPSHOTS,
)
from tidemark.plans.market.sql import FEED_RANK
from tidemark.plans.owners.sql import OWNER_SALES
from tidemark.plans.staging import sql as staged


def _merged_table_cte(
    table: str, staged_sql: str, timestamp_col: str = "fetched_at"
) -> str:
    return f"""{table} AS MATERIALIZED (
    SELECT DISTINCT *, false AS is_new FROM ({SELECT_STORED_WITH_RECORD_ID} FROM main.{table})
    UNION ALL SELECT *, true FROM ({SELECT_STAGED_WITH_RECORD_ID} FROM ({staged_sql})) WHERE {timestamp_col} IS NOT NULL
)"""


_MERGED_FEEDS = f"""
{_merged_table_cte("validator_yields", staged.STAGED_YIELDS)},
{_merged_table_cte("dereg_standings", staged.STAGED_STANDINGS)},
transfers AS MATERIALIZED (
    SELECT DISTINCT *, false AS is_new FROM main.transfers
    UNION ALL
    SELECT transfer_id, transferred_at, block_number, from_coldkey, to_coldkey, amount_rao, true
    FROM ({staged.STAGED_TRANSFERS}) ANTI JOIN main.transfers USING (transfer_id)
)"""

MERGED_DAYS = f"""
WITH {_MERGED_FEEDS}
SELECT table_name, moment::DATE AS as_of_date, count(*) AS row_count,
    count(*) FILTER (is_new) AS new_rows, sum(measure) AS total
FROM (
    SELECT 'validator_yields' AS table_name, fetched_at AS moment, is_new, apy AS measure
    FROM validator_yields
    UNION ALL SELECT 'dereg_standings', fetched_at, is_new, standing FROM dereg_standings
    UNION ALL SELECT 'transfers', transferred_at, is_new, amount_rao / 1e9 FROM transfers
)
GROUP BY ALL"""

FINDINGS = f"""
WITH {_MERGED_FEEDS},
{_merged_table_cte("pool_snapshots", staged.STAGED_POOLS, "snapshot_at")},
{_merged_table_cte("subnet_snapshots", staged.STAGED_SUBNETS)},
findings(rule_order, rule, netuid, subject, finding_date, value, form) AS (
    SELECT 1, 'yield_trap', netuid, validator_hotkey, yield_date, apy,
        'yield trap: validator {{}} on {{}} advertises {{:,}}% APY in a falling token'
    FROM ({YIELD_TRAPS})
    UNION ALL
    SELECT 2, 'owner_sell', netuid, owner_coldkey, sell_date, amount_tao,
        'owner sell: wallet {{}} on {{}} sent {{:,}} TAO to exchanges'
    FROM ({OWNER_SALES})
    UNION ALL
    SELECT 3, 'dereg_feed', netuid, source, snapshot_at::DATE,
        if(source = 'feed', feed_rank, proxy_rank),
        'dereg feed: at risk by {{}} on {{}}, rank #{{:,}}'
    FROM ({FEED_RANK}) JOIN ({LATEST_SNAPSHOTS}) USING (netuid)
    WHERE at_risk
)
SELECT row_number() OVER (
        ORDER BY rule_order, round(if(rule_order = 3, value, -value), 9), netuid, finding_date,
            subject
    ) AS position,
    rule, netuid, subject, finding_date, value,
    coalesce(nullif(subnet_name, ''), 'unnamed') AS name,
    format('**SN{{}}** ({{}}): ' || form, netuid, name, subject, finding_date,
        round_even(if(rule_order = 1, 100 * value, value), 0)::BIGINT) AS message
FROM findings LEFT JOIN ({CURRENT_ATTRIBUTES}) USING (netuid)"""
