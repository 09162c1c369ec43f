"""DuckDB reference queries for the reporting jobs, using their default parameters."""

from adweave.plans.expected_sql import SESSIONS

_ACTIVITY_QUERY_BODY = """
    advertiser_name, c.campaign_id, campaign_name, count(*) AS impressions,
    sum(win_price_micros)::bigint AS cost_micros, sum(rpm_micros)::bigint AS gross_micros,
    (sum(rpm_micros) - sum(win_price_micros)) / 1e6 AS net_revenue
FROM logged JOIN campaign_info c USING (dst, line_item_id)
WHERE impression_time IS NOT NULL"""

CAMPAIGN_ACTIVITY_REPORT = (
    f"WITH {SESSIONS} SELECT {_ACTIVITY_QUERY_BODY} AND d = 20240310 GROUP BY ALL"
)

CAMPAIGN_ACTIVITY_BACKFILL = f"""
WITH {SESSIONS}
SELECT filed_on + 1 AS run_date, {_ACTIVITY_QUERY_BODY} AND filed_on < DATE '2024-03-11' GROUP BY ALL"""

CAMPAIGN_FUNNEL = f"""
WITH {SESSIONS}, flagged AS (SELECT *, (impression_time IS NOT NULL)::int AS shown FROM sessions)
SELECT dst, campaign_id, line_item_id, d, count(*) AS won, sum(shown)::bigint AS served,
    sum(shown * engaged)::bigint AS engaged, sum(shown * clicked)::bigint AS clicked,
    sum(shown * installed)::bigint AS installed,
    coalesce(sum(shown * win_price_micros), 0) / 1e6 AS cost,
    cost / nullif(sum(shown * installed), 0) AS cost_per_install
FROM flagged GROUP BY dst, campaign_id, line_item_id, d"""

_LOCAL_DATES = """
zoned AS (
    SELECT *, external_line_item_id AS line_item_id, publisher_bundle_id AS app_bundle_id,
        timezone('America/New_York', timezone('UTC', timeframe_start)) AS wall
    FROM delivery_buckets),
days AS (
    SELECT *, wall::date AS local_date, coalesce(wall::time <
        (SELECT max(wall)::time FROM zoned WHERE wall::date = DATE '2024-03-11'), true) AS early
    FROM zoned WHERE wall::date IN (DATE '2024-03-10', DATE '2024-03-11'))"""

DELIVERY_COST_REVENUE = f"""
WITH {_LOCAL_DATES},
bought AS (
    SELECT local_date, dst, line_item_id, app_bundle_id,
        coalesce(sum(num_events), 0)::bigint AS impressions,
        coalesce(sum(aggregate_value2), 0) / 1e6 AS cost
    FROM days WHERE early AND event_type_id = 2 GROUP BY ALL),
earned AS (
    SELECT local_date, dst, line_item_id, app_bundle_id,
        sum(num_events) AS events, sum(aggregate_value1) / 1e6 AS amount
    FROM days WHERE early AND event_type_id = 3 GROUP BY ALL)
SELECT bought.*, coalesce(events, 0)::bigint AS installs, coalesce(amount, 0) AS revenue,
    revenue - cost AS net
FROM bought LEFT JOIN earned USING (local_date, dst, line_item_id, app_bundle_id)"""

DELIVERY_ALERTS = f"""
WITH {_LOCAL_DATES},
lines AS (
    SELECT dst, line_item_id,
        coalesce(sum(num_events) FILTER (early AND local_date = DATE '2024-03-11'), 0)::bigint
            AS today_impressions,
        coalesce(sum(num_events) FILTER (early AND local_date = DATE '2024-03-10'), 0)::bigint
            AS yesterday_impressions
    FROM days WHERE event_type_id = 2 AND line_item_id IS NOT NULL GROUP BY ALL)
SELECT *, today_impressions / nullif(yesterday_impressions, 0) AS ratio,
    coalesce(ratio < 0.3, false) OR today_impressions < 20000 AS alert
FROM lines"""

_SEGMENTED_EVENTS = """
split AS (
    SELECT ts::date AS event_date, dst, properties['line_item_id'] AS line_item_id, event_name,
        CASE WHEN event_name IN ('ageGate', 'choice', 'gameOver', 'video') THEN properties['value']
            WHEN event_name = 'screen' THEN properties['reason']
            WHEN event_name = 'clickthru' THEN properties['source'] END AS split_value
    FROM product_events)"""

EVENT_SEGMENTATION = f"""
WITH {_SEGMENTED_EVENTS}
SELECT *, count(*) AS event_count
FROM split WHERE event_name IS NOT NULL AND line_item_id IS NOT NULL GROUP BY ALL"""

PLAY_STEP_FLOW = """
WITH steps AS (
    SELECT DISTINCT event_id, dst, properties['line_item_id'] AS line_item_id, session_id, ts,
        concat_ws(':', event_name, properties[CASE
            WHEN event_name IN ('ageGate', 'choice', 'gameOver', 'video') THEN 'value'
            WHEN event_name = 'screen' THEN 'reason'
            WHEN event_name = 'clickthru' THEN 'source' END]) AS step
    FROM product_events
    WHERE event_name <> 'heartbeat' AND session_id IS NOT NULL AND line_item_id IS NOT NULL),
ordered AS (
    SELECT *, lag(step) OVER path AS earlier, lead(step) OVER path IS NULL AS is_last,
        (epoch_us(ts) - epoch_us(lag(ts) OVER path)) / 1e6 AS seconds
    FROM steps WINDOW path AS (PARTITION BY dst, line_item_id, session_id ORDER BY ts, event_id)),
moves AS (
    SELECT dst, line_item_id, session_id, earlier AS from_step, step AS to_step, seconds
    FROM ordered
    UNION ALL
    SELECT dst, line_item_id, session_id, step, NULL, NULL FROM ordered WHERE is_last)
SELECT dst, line_item_id, from_step, to_step, count(*) AS moves,
    count(DISTINCT session_id) AS sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY dst, line_item_id, from_step) AS share,
    quantile_disc(seconds, 0.5) AS median_seconds
FROM moves GROUP BY dst, line_item_id, from_step, to_step"""

ENGAGEMENT_REPORT = f"""
WITH {_SEGMENTED_EVENTS},
labelled AS (
    SELECT *, event_name AS tag FROM split
    WHERE event_name IN ('game visible', 'engagement', 'engagement secondary', 'charge',
        'opponent', 'bonus', 'score', 'scoreLost', 'replay', 'heartbeat')
    UNION ALL
    SELECT *, split_value FROM split
    WHERE event_name IN ('ageGate', 'choice', 'gameOver', 'video', 'screen', 'clickthru'))
SELECT event_date, device_group,
    count(*) FILTER (tag = 'game visible') AS n_game_visible,
    count(*) FILTER (tag = 'engagement') AS n_engagement,
    count(*) FILTER (tag = 'engagement secondary') AS n_engagement_secondary,
    count(*) FILTER (tag = 'kartA') AS n_karta, count(*) FILTER (tag = 'kartB') AS n_kartb,
    count(*) FILTER (tag = 'default') AS n_default, count(*) FILTER (tag = 'marble') AS n_marble,
    count(*) FILTER (tag = 'domino') AS n_domino, count(*) FILTER (tag = 'dice') AS n_dice,
    count(*) FILTER (tag = 'laneswitch') AS n_laneswitch,
    count(*) FILTER (tag = 'boost') AS n_boost, count(*) FILTER (tag = 'win') AS n_win,
    count(*) FILTER (tag = 'lose_2nd_place') AS n_lose_2nd_place,
    count(*) FILTER (tag = 'lose_damage') AS n_lose_damage,
    count(*) FILTER (tag = 'replay') AS n_replay, count(*) FILTER (tag = 'button') AS n_button,
    count(*) FILTER (tag = 'endscreen') AS n_endscreen,
    10 * count(*) FILTER (tag = 'heartbeat') AS heartbeat_seconds
FROM labelled
JOIN (SELECT DISTINCT dst, line_item_id, device_group FROM campaign_info) USING (dst, line_item_id)
WHERE device_group IS NOT NULL AND event_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-10'
GROUP BY ALL"""

PLAY_DEPTH_CONVERSION = f"""
WITH {SESSIONS},
plays AS (
    SELECT session_id, least(60, 10 * count(*) FILTER (event_name = 'heartbeat'))::int AS seconds,
        count(*) FILTER (event_name = 'gameOver') > 0 AS ended
    FROM (SELECT DISTINCT event_id, session_id, event_name FROM product_events) GROUP BY ALL)
SELECT campaign_id, seconds AS play_seconds, count(*) AS sessions,
    count(*) FILTER (ended) AS finished, sum(installed)::bigint AS installs,
    avg(installed) AS install_rate
FROM served JOIN plays USING (session_id) GROUP BY ALL"""

_PURCHASES_TEMPLATE = r"""
purchases AS (
    SELECT *, e.ad_event_time::date - filed_on AS age,
        trim(regexp_extract(lower(e.ad_event_parameters), 'value=([^,}}]*)', 1), ' ') AS spelt,
        CASE WHEN regexp_full_match(spelt, '-?\d+(\.\d+)?') THEN spelt::double ELSE 0 END AS amount
    FROM (SELECT *, unnest(ad_events) AS e FROM {sessions})
    WHERE impression_time IS NOT NULL AND filed_on IS NOT NULL AND e.ad_event_type = 'post_install'
        AND regexp_matches(lower(e.ad_event_parameters), 'purchase|pf7'))"""

_COHORTS = f"""
{SESSIONS}, {_PURCHASES_TEMPLATE.format(sessions="logged")},
cohorts AS (
    SELECT campaign_id, filed_on AS cohort_date, app_bundle_id,
        coalesce(sum(amount) FILTER (age <= 3), 0) AS d3,
        coalesce(sum(amount) FILTER (age <= 7), 0) AS d7,
        coalesce(sum(amount) FILTER (age <= 14), 0) AS d14,
        first(rpm_micros ORDER BY bid_request_time, session_id) / 1e6 AS price
    FROM purchases GROUP BY ALL)"""

COHORT_REVENUE_REPORT = f"WITH {_COHORTS} SELECT * FROM cohorts"

ROLLING_YIELD_REPORT = f"""
WITH {_COHORTS},
daily AS (
    SELECT campaign_id, cohort_date, sum(d3) / nullif(sum(price), 0) AS yield3,
        sum(d7) / nullif(sum(price), 0) AS yield7
    FROM cohorts WHERE cohort_date BETWEEN DATE '2024-01-24' AND DATE '2024-03-08' GROUP BY ALL)
SELECT *, CASE WHEN count(yield3) OVER w = 7 THEN avg(yield3) OVER w END AS rolling3,
    CASE WHEN count(yield7) OVER w = 7 THEN avg(yield7) OVER w END AS rolling7
FROM daily WINDOW w AS (PARTITION BY campaign_id ORDER BY cohort_date ROWS 6 PRECEDING)"""

COHORT_RETURN_ON_SPEND = f"""
WITH {SESSIONS}, {_PURCHASES_TEMPLATE.format(sessions="served")},
earned AS (
    SELECT session_id, sum(amount) FILTER (age <= 7) AS r7, sum(amount) FILTER (age <= 14) AS r14
    FROM purchases GROUP BY ALL)
SELECT campaign_id, filed_on AS cohort_date, coalesce(sum(win_price_micros), 0) / 1e6 AS spend,
    coalesce(sum(r7), 0) AS revenue7, coalesce(sum(r14), 0) AS revenue14,
    revenue7 / nullif(spend, 0) AS return7, revenue14 / nullif(spend, 0) AS return14,
    filed_on <= DATE '2024-02-25' AS matured
FROM served LEFT JOIN earned USING (session_id)
WHERE filed_on IS NOT NULL GROUP BY campaign_id, filed_on"""

FREQUENCY_RESPONSE = f"""
WITH {SESSIONS},
numbered AS (
    SELECT *, least(10, row_number() OVER (
        PARTITION BY campaign_id, user_id ORDER BY impression_time, session_id))::int AS exposure_no
    FROM served WHERE campaign_id IS NOT NULL AND user_id IS NOT NULL)
SELECT campaign_id, exposure_no, count(*) AS impressions, sum(engaged)::bigint AS engaged,
    sum(installed)::bigint AS installed, avg(installed) AS install_rate
FROM numbered GROUP BY ALL"""

SEGMENT_LIFT = f"""
WITH {SESSIONS},
members AS (
    SELECT campaign_id, installed, whole, unnest(list_distinct(segment_ids)) AS segment_id
    FROM (SELECT *, avg(installed) OVER (PARTITION BY campaign_id) AS whole FROM served))
SELECT campaign_id, segment_id, count(*) AS sessions, sum(installed)::bigint AS installs,
    avg(installed) AS install_rate, avg(installed) / nullif(max(whole), 0) AS lift
FROM members WHERE campaign_id IS NOT NULL AND segment_id <> '' GROUP BY ALL"""

INSTALL_LAG = f"""
WITH {SESSIONS},
lags AS (
    SELECT campaign_id, min(epoch_us(e.ad_event_time) - epoch_us(impression_time)) / 1e6 AS wait
    FROM (SELECT *, unnest(ad_events) AS e FROM served)
    WHERE e.ad_event_type = 'app_install' AND e.ad_event_time IS NOT NULL
    GROUP BY campaign_id, session_id)
SELECT campaign_id, count(*) AS installs, count(*) FILTER (wait < 0) AS negative_lags,
    count(*) FILTER (wait > 172800) AS over_two_days,
    (list(wait ORDER BY wait) FILTER (wait >= 0))[(count(*) FILTER (wait >= 0) + 1) // 2]
        AS median_seconds,
    (list(wait ORDER BY wait) FILTER (wait >= 0))[(9 * count(*) FILTER (wait >= 0) + 9) // 10]
        AS p90_seconds
FROM lags GROUP BY campaign_id"""

CAMPAIGN_NEW_REACH = f"""
WITH {SESSIONS},
seen AS (
    SELECT campaign_id, user_id, d, min(d) OVER (PARTITION BY campaign_id, user_id) AS first_d
    FROM served WHERE campaign_id IS NOT NULL AND user_id IS NOT NULL),
daily AS (
    SELECT campaign_id, d, count(DISTINCT user_id) AS users,
        count(DISTINCT user_id) FILTER (d = first_d) AS new_users
    FROM seen GROUP BY ALL)
SELECT *, new_users / users AS new_share,
    (SELECT count(DISTINCT user_id) FROM seen
        WHERE seen.campaign_id = daily.campaign_id AND seen.d <= daily.d) AS users_to_date
FROM daily"""

INSTALL_ATTRIBUTION = f"""
WITH {SESSIONS},
installs AS (
    SELECT campaign_id, user_id, min(e.ad_event_time) AS installed_at
    FROM (SELECT *, unnest(ad_events) AS e FROM sessions)
    WHERE e.ad_event_type = 'app_install' GROUP BY ALL),
touches AS (
    SELECT campaign_id, app_bundle_id, count(*) OVER (PARTITION BY campaign_id, user_id) AS n,
        row_number() OVER (PARTITION BY campaign_id, user_id ORDER BY impression_time, session_id)
            AS place
    FROM served JOIN installs USING (campaign_id, user_id)
    WHERE impression_time BETWEEN installed_at - INTERVAL 720 HOURS AND installed_at)
SELECT campaign_id, app_bundle_id, count(*) AS touches,
    count(*) FILTER (place = 1) AS first_touch_installs,
    count(*) FILTER (place = n) AS last_touch_installs, sum(1 / n) AS shared_installs
FROM touches GROUP BY ALL"""
