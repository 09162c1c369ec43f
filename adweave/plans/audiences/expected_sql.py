"""DuckDB reference queries for the rule-based audience jobs with their default parameters."""

from adweave.plans.expected_sql import SESSIONS

RULE_EVENTS = """
rules(kind, span, tag) AS (VALUES
    ('engagement', 1, 267), ('engagement', 30, 63),
    ('click_through', 30, 88), ('app_install', 30, 89)),
hits AS (
    SELECT dst, tag, user_id, span, e.ad_event_time AS happened
    FROM (SELECT dst, user_id, unnest(ad_events) AS e FROM won_sessions)
    JOIN rules ON e.ad_event_type = kind
    WHERE user_id IS NOT NULL AND e.ad_event_time IS NOT NULL)"""

_MEMBERS = f"""
{RULE_EVENTS},
members AS (
    SELECT DISTINCT dst, tag, user_id FROM hits
    WHERE happened >= TIMESTAMP '2024-03-11 00:08:00' - to_days(span))"""

AUDIENCE_SEGMENT_EXPORT = f"""
WITH {_MEMBERS} SELECT *, user_id || '|ns-' || tag AS segment_line FROM members"""

AUDIENCE_DAILY_CHANGES = f"""
WITH {RULE_EVENTS},
runs(began, movement) AS (VALUES
    (TIMESTAMP '2024-03-10 00:08:00', 'remove'), (TIMESTAMP '2024-03-11 00:08:00', 'add'))
SELECT dst, tag, user_id, min(movement) AS movement
FROM hits JOIN runs ON happened >= began - to_days(span) AND happened < began
GROUP BY ALL HAVING count(DISTINCT began) = 1"""

AUDIENCE_OVERLAP = f"""
WITH {_MEMBERS},
pairs AS (
    SELECT dst, a.tag AS tag_a, b.tag AS tag_b
    FROM (SELECT DISTINCT dst FROM won_sessions), rules a JOIN rules b ON a.tag < b.tag)
SELECT p.dst, tag_a, tag_b, count(*) FILTER (tag = tag_a) AS users_a,
    count(*) FILTER (tag = tag_b) AS users_b,
    count(user_id) - count(DISTINCT user_id) AS users_both,
    users_both / nullif(count(DISTINCT user_id), 0) AS jaccard
FROM pairs p LEFT JOIN members m ON m.dst = p.dst AND tag IN (tag_a, tag_b)
GROUP BY p.dst, tag_a, tag_b"""

RETARGETING_AUDIENCE = f"""
WITH {SESSIONS},
flat AS (
    SELECT campaign_id, lower(user_id) AS user_id, unnest(ad_events) AS e
    FROM sessions WHERE campaign_id IS NOT NULL AND user_id IS NOT NULL)
SELECT campaign_id, user_id, count(*) AS touches, max(e.ad_event_time) AS last_touch
FROM flat
ANTI JOIN (SELECT * FROM flat WHERE e.ad_event_type = 'app_install') USING (campaign_id, user_id)
WHERE e.ad_event_type IN ('engagement', 'click_through')
    AND e.ad_event_time >= TIMESTAMP '2024-02-10 00:08:00'
GROUP BY ALL"""
