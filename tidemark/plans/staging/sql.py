"""DuckDB SQL equivalents of the staging queries."""

_DECIMAL_PATTERN = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
_TIMESTAMP_PATTERN = r"^(\d{4}-\d\d-\d\d(?:[T ](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?)?)(?:Z|[+-][\d:]{2,5})?$"


def text_at(path: str) -> str:
    """Return SQL that extracts the text at ``path`` from the JSON column ``record``."""
    return f"json_extract_string(record, '$.{path}')"


def integer_field_sql(path: str) -> str:
    """Return SQL that parses a field of ``record`` as a rounded integer."""
    text = text_at(path)
    return f"""CASE WHEN regexp_full_match({text}, '{_DECIMAL_PATTERN}')
        THEN try_cast(round(try_cast({text} AS DECIMAL(38, 15))) AS BIGINT) END"""


def _number_sql(*paths: str) -> str:
    expressions = (
        f"""CASE WHEN regexp_full_match({text}, '{_DECIMAL_PATTERN}')
            AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"""
        for text in map(text_at, paths)
    )
    return f"coalesce({', '.join(expressions)})"


def _timestamp_sql(text: str) -> str:
    return f"try_cast(regexp_extract({text}, '{_TIMESTAMP_PATTERN}', 1) AS TIMESTAMP)"


def _boolean_sql(path: str) -> str:
    return f"""CASE WHEN lower({text_at(path)}) IN ('true', 't', 'yes', 'y', '1') THEN true
        WHEN lower({text_at(path)}) IN ('false', 'f', 'no', 'n', '0') THEN false END"""


def _address_sql(*paths: str) -> str:
    expressions = (
        f"if(json_type(record, '$.{path}') = 'VARCHAR', nullif({text_at(path)}, ''), NULL)"
        for path in paths
    )
    return f"coalesce({', '.join(expressions)})"


ENVELOPES = """
SELECT *,
    CASE WHEN json_type(envelope, '$.data') = 'ARRAY'
        THEN json_extract(envelope, '$.data[*]') END AS elements
FROM (
    SELECT *,
        CASE WHEN NOT json_valid(body) THEN NULL
            WHEN json_type(body) = 'OBJECT' THEN body::JSON END AS envelope
    FROM bronze_files
)"""

ELEMENTS = f"""
WITH files AS MATERIALIZED (
    SELECT object_key, endpoint_name, dt, elements,
        {_timestamp_sql("json_extract_string(envelope, '$.fetched_at')")} AS fetched_at
    FROM ({ENVELOPES})
)
SELECT * EXCLUDE (elements), unnest(range(len(elements))) AS position, unnest(elements) AS record
FROM files"""

STAGED_POOLS = f"""
SELECT object_key, position,
    {integer_field_sql("netuid")} AS netuid,
    coalesce({_timestamp_sql(text_at("timestamp"))}, fetched_at) AS snapshot_at,
    {integer_field_sql("block_number")} AS block_number,
    {_number_sql("price")} AS alpha_price_tao,
    {_number_sql("root_prop")} AS root_prop,
    {_number_sql("fear_and_greed_index", "fear_and_greed")} AS fear_greed,
    {_number_sql("tao_in")} / 1e9 AS tao_reserve,
    {_number_sql("alpha_in")} / 1e9 AS alpha_reserve,
    {_number_sql("alpha_out")} / 1e9 AS alpha_outstanding,
    {_number_sql("market_cap")} / 1e9 AS market_cap_tao,
    {_number_sql("total_volume")} / 1e9 AS volume_tao,
    fetched_at
FROM ({ELEMENTS})
WHERE endpoint_name = 'pools' AND netuid IS NOT NULL"""

STAGED_FLOWS = f"""
SELECT object_key, position,
    {integer_field_sql("netuid")} AS netuid,
    coalesce({_timestamp_sql(text_at("timestamp"))}, {_timestamp_sql(text_at("date"))}, fetched_at) AS flow_at,
    {_number_sql("net_tao_flow", "tao_flow", "net_flow")} / 1e9 AS net_flow_tao,
    {_number_sql("tao_in_flow", "buy_volume")} / 1e9 AS inflow_tao,
    {_number_sql("tao_out_flow", "sell_volume")} / 1e9 AS outflow_tao,
    fetched_at
FROM ({ELEMENTS})
WHERE endpoint_name = 'tao_flow' AND netuid IS NOT NULL"""

STAGED_SUBNETS = f"""
SELECT object_key, position,
    {integer_field_sql("netuid")} AS netuid,
    coalesce({text_at("subnet_name")}, {text_at("name")}, {text_at("identity.subnet_name")})
        AS subnet_name,
    coalesce({text_at("owner.ss58")}, {text_at("owner_coldkey")}, {text_at("owner")})
        AS owner_coldkey,
    {_timestamp_sql(text_at("registered_at"))} AS registered_at,
    {integer_field_sql("registration_block")} AS registration_block,
    coalesce({_number_sql("emission")}, {_number_sql("emission_percentage")} / 100) AS emission_share,
    {_boolean_sql("subnet_emission_enabled")} AS emission_enabled,
    fetched_at
FROM ({ELEMENTS})
WHERE endpoint_name = 'subnets' AND netuid IS NOT NULL"""

STAGED_STANDINGS = f"""
SELECT object_key, position,
    {integer_field_sql("netuid")} AS netuid,
    {_number_sql("standing")} AS standing,
    {_boolean_sql("is_immune")} AS is_immune,
    fetched_at
FROM ({ELEMENTS})
WHERE endpoint_name = 'dereg_ranking' AND netuid IS NOT NULL"""

_FEED_ELEMENTS = f"WITH bronze_files AS (FROM bronze_feed_files) FROM ({ELEMENTS})"

STAGED_YIELDS = f"""
SELECT object_key, position,
    {integer_field_sql("netuid")} AS netuid,
    {_address_sql("hotkey.ss58", "validator_hotkey", "hotkey")} AS validator_hotkey,
    {_number_sql("stake", "alpha_stake")} / 1e9 AS stake_alpha,
    coalesce({_number_sql("apy")}, {_number_sql("apy_percentage")} / 100) AS apy,
    fetched_at
FROM ({_FEED_ELEMENTS})
WHERE endpoint_name = 'validator_yield' AND netuid IS NOT NULL AND validator_hotkey IS NOT NULL"""

STAGED_TRANSFERS = f"""
WITH pulls AS MATERIALIZED (
    SELECT coalesce({integer_field_sql("id")}, {integer_field_sql("transfer_id")}) AS transfer_id,
        coalesce({_timestamp_sql(text_at("timestamp"))}, fetched_at) AS transferred_at,
        {integer_field_sql("block_number")} AS block_number,
        {_address_sql("from.ss58", "from_coldkey", "from")} AS from_coldkey,
        {_address_sql("to.ss58", "to_coldkey", "to")} AS to_coldkey,
        coalesce({integer_field_sql("amount")}, {integer_field_sql("amount_rao")}) AS amount_rao,
        fetched_at, object_key, position
    FROM ({_FEED_ELEMENTS})
    WHERE endpoint_name = 'transfers'
)
SELECT *, count(*) OVER (PARTITION BY transfer_id) AS deliveries
FROM pulls
WHERE transfer_id IS NOT NULL AND transferred_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY object_key, position) = 1"""

NULL_RATES = f"""
WITH cells AS (
    SELECT object_key, column_name, value IS NULL AS is_null FROM ({STAGED_POOLS})
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        alpha_price_tao, root_prop, fear_greed, tao_reserve, alpha_reserve, alpha_outstanding,
        market_cap_tao, volume_tao))
    UNION ALL
    SELECT object_key, column_name, value IS NULL FROM ({STAGED_FLOWS})
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (net_flow_tao, inflow_tao, outflow_tao))
    UNION ALL
    SELECT object_key, column_name, value IS NULL
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ({STAGED_SUBNETS}))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        subnet_name, owner_coldkey, emission_share, emission_enabled))
), rates AS (
    SELECT endpoint_name, dt, column_name, count(*) AS staged_rows,
        count(*) FILTER (is_null) AS null_rows, null_rows / staged_rows AS null_rate
    FROM cells JOIN bronze_files USING (object_key)
    GROUP BY endpoint_name, dt, column_name
)
SELECT *,
    lag(null_rate) OVER (PARTITION BY endpoint_name, column_name ORDER BY dt) AS previous_rate,
    coalesce(null_rate - previous_rate >= 0.5, false) AS drifted
FROM rates"""
