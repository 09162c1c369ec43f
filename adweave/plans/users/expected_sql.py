"""DuckDB reference queries for the user jobs, using their default parameters."""

from adweave.plans.expected_sql import APP_ENTRIES, PARSED_DATE, SESSIONS

_VISITS = rf"""
keyed AS (
    SELECT user_id, try_cast(unnest(regexp_extract_all(dates, '-?\d+')) AS bigint) AS d
    FROM user_histories
    WHERE regexp_full_match(dates, '\s*\[\s*-?(0|[1-9]\d*)\s*(,\s*-?(0|[1-9]\d*)\s*)*\]\s*')),
visits AS (SELECT user_id, {PARSED_DATE} AS visit_date FROM keyed WHERE visit_date IS NOT NULL),
calendar AS (SELECT DATE '2024-03-11' - n::int AS report_date FROM range(335) t(n))"""

USER_CUMULATIVE_VIEWS = f"""
WITH {_VISITS}
SELECT user_id, visit_date, count(*) AS day_views,
    (sum(count(*)) OVER (PARTITION BY user_id ORDER BY visit_date))::bigint AS views_to_date,
    min(visit_date) OVER (PARTITION BY user_id) AS first_date,
    max(visit_date) OVER (PARTITION BY user_id) AS last_date
FROM visits GROUP BY user_id, visit_date"""

USER_NEWNESS_REPORT = f"""
WITH {_VISITS},
standing AS (
    SELECT report_date, count(*) AS seen, max(last_date) >= report_date - 30 AS recent
    FROM (SELECT *, max(visit_date) OVER (PARTITION BY user_id) AS last_date FROM visits)
    JOIN calendar ON visit_date <= report_date GROUP BY report_date, user_id)
SELECT report_date, count(seen) AS all_users, coalesce(sum(seen), 0)::bigint AS all_views,
    stddev_samp(seen) AS all_stddev, count(seen) FILTER (recent) AS recent_users,
    coalesce(sum(seen) FILTER (recent), 0)::bigint AS recent_views,
    stddev_samp(seen) FILTER (recent) AS recent_stddev
FROM calendar LEFT JOIN standing USING (report_date) GROUP BY ALL"""

APPROX_ROLLING_REACH = f"""
WITH {_VISITS}
SELECT report_date, count(DISTINCT user_id) FILTER (visit_date > report_date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_30d
FROM calendar LEFT JOIN visits ON visit_date BETWEEN report_date - 29 AND report_date
GROUP BY ALL"""

USER_RETENTION = f"""
WITH {_VISITS},
weeks AS (SELECT DISTINCT user_id, date_trunc('week', visit_date)::date AS monday FROM visits),
cohorts AS (
    SELECT user_id, min(monday) AS cohort_week,
        count(*) OVER (PARTITION BY min(monday)) AS cohort_users
    FROM weeks GROUP BY user_id)
SELECT cohort_week, ((monday - cohort_week) // 7)::int AS weeks_since, count(*) AS active_users,
    cohort_users, count(*) / cohort_users AS retention
FROM weeks JOIN cohorts USING (user_id) GROUP BY cohort_week, monday, cohort_users"""

USER_HISTORY_EXPORT = f"""
WITH {SESSIONS}
SELECT user_id,
    '[' || coalesce(string_agg(DISTINCT app_bundle_id, ', ' ORDER BY app_bundle_id)
        FILTER (app_bundle_id <> ''), '') || ']' AS apps,
    '[' || string_agg(d::text, ', ' ORDER BY d) || ']' AS dates,
    count(*) AS impressions, sum(installed)::bigint AS installs
FROM served WHERE user_id IS NOT NULL GROUP BY ALL"""

USER_HISTORY_MERGE = f"""
WITH {SESSIONS}, {APP_ENTRIES},
fresh AS (
    SELECT user_id, list(app_bundle_id) FILTER (app_bundle_id <> '') AS new_apps,
        count(*) AS new_views, sum(installed) AS new_installs
    FROM served WHERE d = 20240310 AND user_id IS NOT NULL GROUP BY ALL)
SELECT user_id,
    list_sort(list_distinct(coalesce(listed.app_list, []) || coalesce(new_apps, []))) AS app_list,
    coalesce(impressions, 0) + coalesce(new_views, 0) AS impressions,
    (coalesce(installs, 0) + coalesce(new_installs, 0))::bigint AS installs,
    CASE WHEN listed.user_id IS NULL THEN 'inserted' WHEN new_views IS NULL THEN 'kept'
        ELSE 'updated' END AS outcome
FROM listed FULL JOIN fresh USING (user_id)"""

USER_SAMPLE = """
SELECT user_id, (row_number() OVER (ORDER BY md5('1:' || user_id), user_id))::int AS draw_no, dates
FROM user_histories QUALIFY draw_no <= 100"""
