"""DuckDB SQL equivalents of the bronze maintenance reports."""

from tidemark.plans.staging.sql import ELEMENTS, ENVELOPES, integer_field_sql, text_at


def json_type_of(value: str) -> str:
    """Return a SQL expression for the JSON type name of ``value``."""
    return f"""CASE coalesce(json_type({value}), 'NULL')
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END"""


FILE_STATUS = f"""
SELECT object_key, endpoint_name, dt,
    CASE WHEN json_type(envelope, '$.row_count') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(json_extract_string(envelope, '$.row_count') AS BIGINT) END AS declared,
    len(elements) AS found,
    CASE WHEN envelope IS NULL THEN 'unreadable' WHEN found IS NULL THEN 'no_array'
        WHEN declared IS NULL THEN 'no_count' WHEN declared <> found THEN 'mismatch'
        ELSE 'ok' END AS status
FROM ({ENVELOPES})"""

REJECTED_RECORDS = f"""
SELECT object_key, position, endpoint_name,
    CASE WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN {text_at("netuid")} IS NULL THEN 'no_netuid' ELSE 'bad_netuid' END AS reason
FROM ({ELEMENTS})
WHERE endpoint_name IN ('pools', 'tao_flow', 'subnets') AND {integer_field_sql("netuid")} IS NULL"""

DUPLICATE_FILES = f"""
WITH contents AS (
    SELECT object_key, max(position) + 1 AS records,
        list_sort(list([
            position || node.fullkey,
            {json_type_of("node.value")},
            CASE WHEN node.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN node.atom::DOUBLE::VARCHAR
                ELSE node.atom::VARCHAR END
        ])) AS nodes
    FROM ({ELEMENTS}), json_tree(coalesce(record, 'null')) AS node
    GROUP BY object_key
)
SELECT object_key, endpoint_name,
    first(object_key) OVER (same ORDER BY landed_at, object_key) AS original_key,
    records, count(*) OVER same AS copies
FROM contents JOIN bronze_files USING (object_key)
WINDOW same AS (PARTITION BY endpoint_name, nodes)
QUALIFY object_key <> original_key"""

SCHEMA_DRIFT = f"""
WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY endpoint_name) AS total
    FROM ({ELEMENTS}) WHERE json_type(record) = 'OBJECT'
), fields AS (
    SELECT endpoint_name, dt, total, unnest(json_keys(record)) AS field,
        unnest(json_extract(record, '$.*')) AS value
    FROM objects
)
SELECT endpoint_name, field, {json_type_of("value")} AS json_type, count(*) AS records,
    count(*) / max(total) AS share, min(dt) AS first_dt, max(dt) AS last_dt,
    count(DISTINCT dt) AS days
FROM fields
GROUP BY ALL"""

FIRST_RECORDS = f"""
WITH first_files AS (
    SELECT endpoint_name, dt, object_key,
        coalesce(array_to_string(list_sort(json_keys(elements[1])), ','), '') AS field_names
    FROM ({ENVELOPES})
    WHERE json_type(elements[1]) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY endpoint_name, dt ORDER BY object_key) = 1
)
SELECT *, field_names <> lag(field_names) OVER (PARTITION BY endpoint_name ORDER BY dt) AS changed
FROM first_files"""

COMPACTION_COUNTS = f"""
SELECT endpoint_name, dt, date_trunc('month', dt)::DATE AS month, count(*) AS files,
    count(*) FILTER (elements IS NULL) AS unusable_files,
    count(*) FILTER (len(elements) = 0) AS empty_files,
    coalesce(sum(len(elements)), 0)::BIGINT AS records,
    coalesce(sum(len([e FOR e IN elements IF json_type(e) = 'OBJECT'])), 0)::BIGINT
        AS object_records
FROM ({ENVELOPES})
WHERE dt < DATE '2026-06-01'
GROUP BY ALL"""
