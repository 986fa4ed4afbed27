"""DuckDB SQL definitions of the ingest job and its audits."""

from tidemark.plans.bronze.sql import json_type_of
from tidemark.plans.staging.sql import integer_field_sql

PAGES = """
WITH answers AS (
    SELECT *, count(*) OVER same_page AS attempts,
        CASE WHEN status = 200 AND json_valid(payload) THEN payload END::JSON AS document
    FROM (SELECT DISTINCT * FROM api_responses)
    WINDOW same_page AS (PARTITION BY run_id, endpoint_name, page)
    QUALIFY row_number() OVER (
        same_page ORDER BY CASE WHEN status = 200 THEN attempt END NULLS LAST, attempt DESC) = 1
), unpacked AS (
    SELECT *,
        CASE WHEN document IS NOT NULL THEN 'ok' WHEN status = 200 THEN 'unreadable'
            WHEN status IS NULL THEN 'no_reply' WHEN status = 429 OR status >= 500 THEN 'exhausted'
            ELSE 'refused' END AS outcome,
        CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]')
            WHEN json_type(document) <> 'OBJECT' THEN []
            WHEN json_type(document, '$.data') = 'ARRAY' THEN json_extract(document, '$.data[*]')
            WHEN json_type(document, '$.data') <> 'NULL' THEN [json_extract(document, '$.data')]
            WHEN document IS NOT NULL THEN [document] END AS records,
        CASE WHEN json_exists(document, '$.pagination.next_page') THEN 'next_page'
            WHEN json_type(document, '$.pagination.current_page') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                AND json_type(document, '$.pagination.total_pages')
                    IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'total_pages'
            WHEN document IS NOT NULL THEN 'page_size' END AS basis
    FROM answers
), judged AS (
    SELECT *, len(records) AS record_count,
        CASE basis WHEN 'next_page' THEN json_type(document, '$.pagination.next_page') <> 'NULL'
            WHEN 'total_pages' THEN json_extract(document, '$.pagination.current_page')::DOUBLE
                < json_extract(document, '$.pagination.total_pages')::DOUBLE
            ELSE len(records) >= 200 END AS has_next
    FROM unpacked
)
SELECT *,
    page - 1 = count(*) FILTER (has_next) OVER (
        PARTITION BY run_id, endpoint_name ORDER BY page
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
FROM judged"""

WALKED_PAGES = f"""
WITH targets AS (
    SELECT run_id, endpoint_name, started_at, paginated
    FROM ingest_runs AS r JOIN endpoints AS e
        ON enabled AND (r.cadence = 'daily' OR e.cadence = 'hourly')
        AND (coalesce(len(only_names), 0) = 0 OR list_contains(only_names, endpoint_name))
)
SELECT t.*, page, outcome, records, record_count, received_at,
    outcome = 'ok' AND NOT (has_next AND coalesce(paginated, false)) AS is_last
FROM targets AS t LEFT JOIN ({PAGES}) AS p
    ON t.run_id = p.run_id AND t.endpoint_name = p.endpoint_name
    AND reached AND (page = 1 OR paginated)"""

FETCHES = f"""
SELECT run_id, endpoint_name, started_at,
    'bronze/' || endpoint_name || strftime(started_at, '/dt=%Y-%m-%d/') || endpoint_name
        || strftime(started_at, '_%Y%m%dT%H%M%S_') || run_id || '.json' AS object_key,
    coalesce(bool_or(is_last), false) AS landed,
    count(*) FILTER (outcome = 'ok') AS pages,
    coalesce(sum(record_count), 0)::BIGINT AS row_count,
    max(received_at) AS completed_at,
    flatten(list(records ORDER BY page)) AS records
FROM ({WALKED_PAGES})
GROUP BY ALL"""

SWEEP = f"""
SELECT run_id, endpoint_name, landed, if(landed, pages, NULL) AS pages,
    if(landed, row_count, NULL) AS row_count, if(landed, object_key, NULL) AS object_key
FROM ({FETCHES})"""

RUN_STATUS = f"""
SELECT run_id, cadence, count(endpoint_name) AS targets, count(*) FILTER (f.landed) AS landed,
    count(*) FILTER (NOT f.landed) AS failures,
    coalesce(sum(row_count) FILTER (f.landed), 0)::BIGINT AS records,
    coalesce(string_agg(endpoint_name, ',' ORDER BY endpoint_name) FILTER (NOT f.landed), '')
        AS failed_names,
    (failures > 0)::INTEGER AS exit_code
FROM ingest_runs LEFT JOIN ({FETCHES}) AS f USING (run_id)
GROUP BY run_id, cadence"""

RESUME_PLAN = f"""
SELECT f.run_id, f.endpoint_name, (pages + 1)::INTEGER AS resume_page, row_count AS records_held,
    coalesce(outcome, 'missing') AS reason, coalesce(attempts, 0) AS attempts
FROM ({FETCHES}) AS f LEFT JOIN ({PAGES}) AS p
    ON f.run_id = p.run_id AND f.endpoint_name = p.endpoint_name AND page = pages + 1
WHERE NOT landed"""

RECORDS_IN_ORDER = f"""
WITH listed AS (
    SELECT run_id, endpoint_name, page, unnest(range(len(records))) AS place,
        unnest(records) AS record
    FROM ({WALKED_PAGES})
    SEMI JOIN (FROM ({FETCHES}) WHERE landed) USING (run_id, endpoint_name)
)
SELECT run_id, endpoint_name,
    row_number() OVER (PARTITION BY run_id, endpoint_name ORDER BY page, place) - 1 AS position,
    page, {json_type_of("record")} AS json_type, {integer_field_sql("netuid")} AS netuid,
    coalesce(record::VARCHAR, 'null') AS record
FROM listed"""

PAGE_AUDIT = f"""
SELECT run_id, endpoint_name, page, attempts, outcome, record_count, basis, has_next, reached
FROM ({PAGES})"""

RATE_AUDIT = """
WITH calls AS (
    SELECT *,
        count(*) OVER (in_time RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS last_minute,
        epoch_us(received_at) - lag(epoch_us(received_at)) OVER in_time AS gap
    FROM (SELECT DISTINCT * FROM api_responses)
    WINDOW in_time AS (PARTITION BY run_id ORDER BY epoch_us(received_at))
)
SELECT run_id, count(*) AS calls, count(*) FILTER (attempt > 1) AS retries,
    count(*) FILTER (status = 429) AS throttled, max(last_minute) AS peak_per_minute,
    max(last_minute) > 5 AS over_limit, min(gap) / 1e6 AS min_gap_seconds
FROM calls
GROUP BY run_id"""

RETRY_AUDIT = """
WITH calls AS (SELECT DISTINCT * FROM api_responses)
SELECT c.run_id, c.endpoint_name, c.page, c.attempt, p.status AS previous_status,
    date_diff('microsecond', p.received_at, c.received_at) / 1e6 AS waited_seconds,
    CASE c.attempt WHEN 2 THEN 15 WHEN 3 THEN 30 WHEN 4 THEN 60 ELSE 120 END::DOUBLE
        AS backoff_seconds,
    CASE WHEN p.attempt IS NULL THEN 'unlogged'
        WHEN (p.status = 429 OR p.status >= 500) IS NOT true THEN 'needless'
        WHEN c.attempt > 5 THEN 'too_many'
        WHEN waited_seconds < backoff_seconds THEN 'too_early' ELSE 'ok' END AS verdict
FROM calls AS c LEFT JOIN calls AS p
    ON (c.run_id, c.endpoint_name, c.page, c.attempt - 1)
        = (p.run_id, p.endpoint_name, p.page, p.attempt)
WHERE c.attempt > 1"""

QUOTA_USAGE = """
WITH days AS (
    SELECT received_at::DATE AS call_date, count(*) AS calls,
        count(*) FILTER (status IS DISTINCT FROM 200) AS wasted_calls
    FROM (SELECT DISTINCT * FROM api_responses) GROUP BY call_date
)
SELECT d.*, sum(e.calls)::BIGINT AS month_to_date, month_to_date / 10000 AS share_of_quota,
    month_to_date * (last_day(d.call_date) - min(e.call_date) + 1)
        / (d.call_date - min(e.call_date) + 1) AS projected_calls,
    projected_calls > 10000 AS will_exceed
FROM days AS d JOIN days AS e
    ON e.call_date BETWEEN date_trunc('month', d.call_date) AND d.call_date
GROUP BY d.call_date, d.calls, d.wasted_calls"""
