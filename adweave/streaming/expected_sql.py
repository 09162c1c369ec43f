"""DuckDB batch queries for each streaming job's expected output once all input is processed."""

from adweave.plans.audiences.expected_sql import RULE_EVENTS
from adweave.plans.bidding.expected_sql import PUBLISHED_SCORES
from adweave.plans.expected_sql import SESSIONS

_EVENTS = "distinct_events AS (SELECT DISTINCT ON (event_id) * FROM product_events)"

STREAM_CAMPAIGN_ACTIVITY = f"""
WITH {SESSIONS}
SELECT impression_time::date AS impression_date, dst, campaign_id, count(*) AS impressions,
    coalesce(sum(win_price_micros), 0)::bigint AS cost_micros,
    coalesce(sum(rpm_micros), 0)::bigint AS gross_micros,
    (gross_micros - cost_micros) / 1e6 AS net_revenue
FROM served GROUP BY impression_date, dst, campaign_id"""

STREAM_AUDIENCE_MEMBERSHIP = f"""
WITH {RULE_EVENTS}
SELECT dst, tag, user_id, max(happened) AS last_event_time,
    (max(happened) - INTERVAL 8 MINUTE)::date + span AS valid_through
FROM hits GROUP BY dst, tag, user_id, span"""

STREAM_USER_EXPOSURE = f"""
WITH {SESSIONS}
SELECT campaign_id, user_id, count(*) AS impressions, min(impression_time) AS first_seen,
    max(impression_time) AS last_seen, count(DISTINCT impression_time::date)::int AS active_days,
    max(that_day) AS peak_day_impressions
FROM (
    SELECT *, count(*) OVER (PARTITION BY campaign_id, user_id, impression_time::date) AS that_day
    FROM served)
WHERE campaign_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL"""

STREAM_BID_SCORING = (
    f"WITH {PUBLISHED_SCORES} SELECT session_id, campaign_id, gamma FROM scored"
)

STREAM_DELIVERY_MONITOR = """
WITH hourly AS (
    SELECT dst, external_line_item_id AS line_item_id,
        date_trunc('hour', timeframe_start) AS hour_start, sum(num_events) AS n
    FROM delivery_buckets WHERE event_type_id = 2 AND line_item_id IS NOT NULL GROUP BY ALL),
shifted AS (SELECT * REPLACE (hour_start + INTERVAL 24 HOUR AS hour_start) FROM hourly)
SELECT dst, line_item_id, hour_start, coalesce(hourly.n, 0)::bigint AS impressions,
    coalesce(shifted.n, 0)::bigint AS previous_impressions,
    10 * impressions < 3 * previous_impressions AS collapsed
FROM hourly FULL JOIN shifted USING (dst, line_item_id, hour_start)
WHERE hour_start <= (SELECT max(hour_start) FROM hourly)"""

STREAM_EVENT_COUNTS = f"""
WITH {_EVENTS}
SELECT time_bucket(INTERVAL 30 MINUTE, ts) - to_minutes(back) AS window_start, dst,
    properties['line_item_id'] AS line_item_id, event_name, count(*) AS event_count,
    count(*) FILTER (received_at > ts + INTERVAL 1 HOUR) AS late_count
FROM (SELECT *, unnest([0, 30]) AS back FROM distinct_events) GROUP BY ALL"""

STREAM_PLAY_SESSIONS = f"""
WITH {_EVENTS},
gaps AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY session_id ORDER BY ts) + INTERVAL 5 MINUTE AS resumed
    FROM distinct_events WHERE session_id IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (resumed) OVER (PARTITION BY session_id ORDER BY ts) AS play
    FROM gaps)
SELECT session_id, min(ts) AS play_start, max(ts) AS play_end, count(*) AS event_count,
    count(*) FILTER (event_name = 'heartbeat') AS heartbeats,
    count(*) FILTER (event_name = 'gameOver') > 0 AS finished
FROM numbered GROUP BY session_id, play"""

STREAM_IMPRESSION_VISIBILITY = f"""
WITH {SESSIONS}
SELECT s.session_id, campaign_id, impression_time, min(ts) AS visible_at,
    (epoch_us(min(ts)) - epoch_us(impression_time)) // 1000 AS delay_ms
FROM served s LEFT JOIN product_events e ON e.session_id = s.session_id
    AND event_name = 'game visible'
    AND ts BETWEEN impression_time AND impression_time + INTERVAL 60 SECOND
GROUP BY s.session_id, campaign_id, impression_time"""
