"""DuckDB SQL equivalents of the table-based ingestion jobs, using their default parameters."""

from adweave.plans.expected_sql import SESSIONS

SESSION_VALIDATION = f"""
WITH {SESSIONS}
SELECT dst, d, CASE
    WHEN filed_on IS NULL THEN 'bad_day'
    WHEN len(list_filter([user_id, campaign_id, line_item_id, app_bundle_id],
        lambda id: trim(id, ' ') <> '')) < 4 THEN 'missing_id'
    WHEN impression_time IS NOT NULL
        AND least(coalesce(win_price_micros, -1), coalesce(rpm_micros, -1)) < 0 THEN 'bad_price'
    WHEN len(list_filter(ad_events, lambda e: e.ad_event_type IS NOT NULL
        AND e.ad_event_time >= bid_request_time)) < len(ad_events) THEN 'bad_event'
    WHEN filed_on > bid_request_time::date THEN 'late' ELSE 'ok' END AS status,
    count(DISTINCT session_id) AS sessions, count(*) - count(DISTINCT session_id) AS repeated_rows
FROM logged GROUP BY ALL"""

SESSION_PARTITION_SCAN = """
SELECT d, operating_system, device_type, count(*) AS sessions, count(impression_time) AS served,
    coalesce(sum(len(ad_events)), 0)::bigint AS ad_event_count,
    coalesce(sum(win_price_micros), 0)::bigint AS cost_micros
FROM won_sessions WHERE dst = 'T1' AND d BETWEEN 20240227 AND 20240308 GROUP BY ALL"""

AD_EVENT_LOG = f"""
WITH {SESSIONS}
SELECT session_id, n::int AS event_no, user_id, dst, campaign_id,
    impression_time IS NOT NULL AS served, e.ad_event_type, e.ad_event_time, e.ad_event_parameters,
    (e.ad_event_time::date - filed_on)::int AS age_days
FROM (SELECT *, unnest(ad_events) AS e, generate_subscripts(ad_events, 1) AS n FROM sessions)"""

# CTEs over the archived files: one row per column (headers) and per record and column (cells).
CSV_CELLS = """
parsed AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        list_transform(regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)) AS parts
    FROM user_file_lines),
headers AS (
    SELECT file_name, generate_subscripts(parts, 1)::int AS column_no, unnest(parts) AS column_name
    FROM parsed WHERE is_header),
cells AS (
    SELECT file_name, line_no, column_no, column_name, nullif(parts[column_no], '') AS cell
    FROM parsed JOIN headers USING (file_name) WHERE NOT is_header AND line_text <> '')"""

CSV_SCHEMA_INFERENCE = rf"""
WITH {CSV_CELLS}
SELECT file_name, column_no, column_name, CASE
    WHEN count(cell) = 0 THEN 'text'
    WHEN bool_and(regexp_full_match(cell, '[+-]?\d+')) THEN 'integer'
    WHEN bool_and(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'number'
    WHEN count(cell) = count(*) FILTER (try_cast(cell AS date)::text = cell) THEN 'date'
    WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean' ELSE 'text' END AS inferred_type,
    count(cell) AS filled_count, count(line_no) - count(cell) AS null_count
FROM headers LEFT JOIN cells USING (file_name, column_no, column_name)
GROUP BY file_name, column_no, column_name"""

USER_FILE_MATCH_RATES = f"""
WITH {CSV_CELLS}, {SESSIONS},
listed AS (
    SELECT DISTINCT file_name, lower(max(cell) FILTER (column_name = 'user_id')) AS id,
        max(cell) FILTER (column_name = 'audience') AS audience
    FROM cells GROUP BY file_name, line_no)
SELECT file_name, audience, count(*) AS users,
    count(*) FILTER (id IN (SELECT lower(user_id) FROM user_histories)) AS known_users,
    count(*) FILTER (id IN (SELECT lower(user_id) FROM served)) AS reached_users,
    count(*) FILTER (id IN (SELECT lower(user_id) FROM served WHERE installed = 1)) AS installers,
    known_users / users AS match_rate
FROM listed WHERE id IS NOT NULL GROUP BY file_name, audience"""
