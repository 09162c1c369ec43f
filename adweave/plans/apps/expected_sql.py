"""DuckDB reference queries for the screening jobs with their default parameters."""

from adweave.plans.expected_sql import SESSIONS, NORMAL_UPPER_TAIL

_IS_FLAGGED = """(regexp_matches(description, '[vV][pP][nN]|[vV][iI][rR][uU][sS]')
    AND NOT regexp_matches(description, '[zZ][oO][mM][bB][iI][eE]'))"""

APP_KEYWORD_SCREEN = f"""
SELECT DISTINCT dst, operating_system, app_bundle_id, description
FROM won_sessions JOIN app_catalog USING (operating_system, app_bundle_id)
WHERE impression_time IS NOT NULL AND d BETWEEN 20240304 AND 20240310 AND device_type = 'Phone'
    AND operating_system IN ('Android', 'iOS') AND {_IS_FLAGGED}"""

FLAGGED_APP_SPEND = f"""
WITH {SESSIONS},
spent AS (
    SELECT campaign_id,
        CASE WHEN description IS NULL THEN 'unknown' WHEN {_IS_FLAGGED} THEN 'flagged'
            ELSE 'clear' END AS verdict,
        count(*) AS impressions, count(DISTINCT app_bundle_id) AS app_count,
        coalesce(sum(win_price_micros), 0)::bigint AS cost_micros
    FROM served LEFT JOIN app_catalog USING (operating_system, app_bundle_id)
    WHERE d BETWEEN 20240304 AND 20240310 GROUP BY ALL)
SELECT *, cost_micros / nullif(sum(cost_micros) OVER (PARTITION BY campaign_id), 0) AS cost_share
FROM spent"""

UNCATALOGUED_APPS = f"""
WITH {SESSIONS}
SELECT operating_system, app_bundle_id, count(*) AS impressions,
    coalesce(sum(win_price_micros), 0)::bigint AS cost_micros, min(d) AS first_d, max(d) AS last_d
FROM served ANTI JOIN app_catalog USING (operating_system, app_bundle_id)
WHERE operating_system IN ('Android', 'iOS') AND app_bundle_id <> '' GROUP BY ALL"""

UNDERPERFORMING_APPS = f"""
WITH {SESSIONS},
apps AS (
    SELECT app_bundle_id, count(*) AS impressions,
        coalesce(sum(win_price_micros), 0)::bigint AS cost_micros,
        sum(installed)::bigint AS installs, sum(rate) AS expected_installs,
        (sum(rate - installed) - 0.5) / nullif(sqrt(sum(rate * (1 - rate))), 0) AS z
    FROM (SELECT *, avg(installed) OVER (PARTITION BY campaign_id) AS rate FROM served)
    WHERE campaign_id IS NOT NULL AND app_bundle_id <> '' GROUP BY ALL)
SELECT * EXCLUDE (z) FROM (SELECT *, {NORMAL_UPPER_TAIL} AS chance FROM apps) WHERE chance <= 0.05"""
