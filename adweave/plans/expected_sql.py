"""DuckDB SQL fragments shared by the ``expected_sql`` modules of all plan packages."""

PARSED_DATE = (
    "if(d BETWEEN 10000101 AND 99991231, try_strptime(d::text, '%Y%m%d')::date, NULL)"
)

# CTEs for all log rows with event flags (logged), the same rows deduplicated by session_id
# (sessions), and the sessions with an impression (served).
SESSIONS = f"""
logged AS (
    SELECT *, {PARSED_DATE} AS filed_on,
        coalesce(len(list_filter(ad_events, lambda e: e.ad_event_type = 'app_install')), 0)
            AS install_events,
        (install_events > 0)::int AS installed,
        coalesce(len(list_filter(ad_events, lambda e: e.ad_event_type = 'engagement')) > 0,
            false)::int AS engaged,
        coalesce(len(list_filter(ad_events, lambda e: e.ad_event_type = 'click_through')) > 0,
            false)::int AS clicked
    FROM won_sessions),
sessions AS (SELECT DISTINCT ON (session_id) * FROM logged),
served AS (SELECT * FROM sessions WHERE impression_time IS NOT NULL)"""

# CTEs for each user's apps, parsed into a list (listed) and exploded by position (entries).
APP_ENTRIES = r"""
listed AS (
    SELECT *, list_filter(string_split(regexp_replace(coalesce(apps, ''), '[\[\] ]', '', 'g'), ','),
        lambda app: app <> '') AS app_list
    FROM user_histories),
entries AS (
    SELECT user_id, unnest(app_list) AS app, generate_subscripts(app_list, 1) AS pos FROM listed)"""

# Standard normal upper-tail probability of column z. Uses the power series (Marsaglia, 2004) to stay
# independent of the approximation used by the jobs.
NORMAL_UPPER_TAIL = """CASE WHEN abs(z) > 9 THEN (z < 0)::int
    ELSE 0.5 - z * exp(-z * z / 2) / sqrt(2 * pi())
        * list_reduce(range(301, 1, -2)::double[], lambda sum, odd: 1 + sum * z * z / odd) END"""
