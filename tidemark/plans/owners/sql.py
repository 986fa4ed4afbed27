"""DuckDB SQL equivalents of the owner analyses."""

from tidemark.plans.gold.sql import CURRENT_ATTRIBUTES, DAILY_CLOSES, LATEST_SNAPSHOTS
from tidemark.plans.market.sql import ATTRIBUTE_OBSERVATIONS

CURRENT_OWNERS = f"""
SELECT netuid, owner_coldkey FROM ({CURRENT_ATTRIBUTES}) WHERE owner_coldkey IS NOT NULL"""

EMISSION_BY_OWNER = f"""
SELECT owner_coldkey, count(*) AS subnets, sum(a.emission_share) AS emission_share,
    3600 * sum(a.emission_share) AS emission_tao, sum(market_cap_tao) AS market_cap_tao,
    sum(a.emission_share) / nullif(sum(sum(a.emission_share)) OVER (), 0) AS share_of_owned,
    first(netuid ORDER BY a.emission_share DESC NULLS LAST, netuid) AS top_netuid
FROM ({LATEST_SNAPSHOTS}) JOIN ({CURRENT_ATTRIBUTES}) AS a USING (netuid)
WHERE owner_coldkey IS NOT NULL
GROUP BY owner_coldkey"""

OWNER_SALES = f"""
WITH ownership AS (
    SELECT netuid, owner_coldkey, fetched_at AS valid_from,
        lead(fetched_at) OVER (PARTITION BY netuid ORDER BY fetched_at) AS valid_to
    FROM ({ATTRIBUTE_OBSERVATIONS})
)
SELECT netuid, owner_coldkey, transferred_at::DATE AS sell_date,
    sum(amount_rao) / 1e9 AS amount_tao, count(*) AS deposits,
    count(DISTINCT to_coldkey) AS receivers, min(transferred_at) AS first_at
FROM (SELECT DISTINCT * FROM transfers) JOIN ownership
    ON from_coldkey = owner_coldkey AND valid_from <= transferred_at
    AND (valid_to IS NULL OR transferred_at < valid_to)
WHERE amount_rao > 0 AND to_coldkey IN (SELECT coldkey FROM exchange_wallets)
GROUP BY ALL
HAVING sum(amount_rao) > 100000000000"""

PRICE_IMPACT = f"""
WITH closes AS (FROM ({DAILY_CLOSES}) WHERE alpha_price_tao > 0)
SELECT s.netuid, owner_coldkey, sell_date, amount_tao, b.as_of_date AS before_date,
    b.alpha_price_tao AS price_before, a.as_of_date AS after_date, a.alpha_price_tao AS price_after,
    a.alpha_price_tao / b.alpha_price_tao - 1 AS price_change,
    amount_tao / nullif(b.tao_reserve, 0) AS share_of_reserve
FROM ({OWNER_SALES}) AS s
ASOF LEFT JOIN closes AS b ON s.netuid = b.netuid AND sell_date > b.as_of_date
ASOF LEFT JOIN closes AS a ON s.netuid = a.netuid AND sell_date + 7 <= a.as_of_date"""

LARGE_TRANSFER_EDGES = """
SELECT DISTINCT from_coldkey AS source, to_coldkey AS target
FROM transfers
WHERE amount_rao > 100000000000 AND from_coldkey IS NOT NULL AND to_coldkey IS NOT NULL"""

FUNDS_TRACE = f"""
WITH RECURSIVE paths (wallet, hops, exchange_coldkey) USING KEY (wallet) AS (
    SELECT DISTINCT coldkey, 0::BIGINT, coldkey FROM exchange_wallets
    UNION ALL
    SELECT source, min(hops) + 1, min(exchange_coldkey)
    FROM paths JOIN ({LARGE_TRANSFER_EDGES}) ON target = wallet
    WHERE source NOT IN (SELECT wallet FROM recurring.paths)
    GROUP BY source
)
SELECT netuid, owner_coldkey, hops, exchange_coldkey
FROM ({CURRENT_OWNERS}) LEFT JOIN paths ON owner_coldkey = wallet"""

WALLET_CLUSTERS = f"""
WITH RECURSIVE private_links AS (
    FROM ({LARGE_TRANSFER_EDGES})
    WHERE source NOT IN (SELECT coldkey FROM exchange_wallets)
        AND target NOT IN (SELECT coldkey FROM exchange_wallets)
), ties AS (
    FROM private_links UNION SELECT target, source FROM private_links
), members AS (
    SELECT owner_coldkey, owner_coldkey AS wallet FROM ({CURRENT_OWNERS})
    UNION
    SELECT owner_coldkey, target FROM members JOIN ties ON wallet = source
), clusters AS (
    SELECT owner_coldkey, min(wallet) AS cluster_key, count(*) AS cluster_wallets
    FROM members GROUP BY owner_coldkey
)
SELECT netuid, owner_coldkey, cluster_key, cluster_wallets,
    count(*) OVER (PARTITION BY cluster_key) AS cluster_subnets
FROM ({CURRENT_OWNERS}) JOIN clusters USING (owner_coldkey)"""
