"""DuckDB reference queries for the bidding jobs with exact results, at their default parameters."""

from adweave.plans.expected_sql import SESSIONS, NORMAL_UPPER_TAIL


def _normalise_integer_sql(column: str) -> str:
    return rf"""CASE WHEN regexp_full_match({column}, '\d+(\.\d+)?')
        THEN coalesce(nullif(ltrim(split_part({column}, '.', 1), '0'), ''), '0')
        ELSE coalesce({column}, '0') END"""


# CTEs: `spelt` adds normalised features to each log row, and `valued` unpivots it to one row per
# scored feature.
_NORMALISED_SESSIONS = f"""
{SESSIONS},
spelt AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id, {_normalise_integer_sql("app_bundle_id")} AS f_app,
        coalesce(device, '0') AS f_device, {_normalise_integer_sql("city")} AS f_city,
        {_normalise_integer_sql("metro")} AS f_metro, {_normalise_integer_sql("line_item_id")} AS f_line,
        CASE WHEN segment_ids IS NULL THEN '0' ELSE coalesce(array_to_string(list_sort(list_filter(
            flatten(list_transform(segment_ids, lambda s: string_split(coalesce(s, ''), '-'))),
            lambda piece: piece NOT IN ('', 'ns'))), ','), '') END AS f_segments,
        (isodow(bid_request_time) - 1)::text AS f_weekday, hour(bid_request_time)::text AS f_hour
    FROM logged),
valued AS (
    SELECT row_id, session_id, campaign_id, line_item_id, d, impression_time, installed,
        unnest(['publisherBundleId', 'device', 'segments', 'metro', 'city', 'dayOfWeek', 'hour'])
            AS feature,
        unnest([f_app, f_device, f_segments, f_metro, f_city, f_weekday, f_hour]) AS feature_value
    FROM spelt)"""

BID_SESSION_FEATURES = f"""
WITH {_NORMALISED_SESSIONS}
SELECT session_id, campaign_id, d, f_app AS app_bundle_id, f_device AS device, f_city AS city,
    f_metro AS metro, f_line AS line_item_id, f_segments AS segments, f_weekday AS day_of_week,
    f_hour AS hour_of_day, installed AS "install"
FROM spelt WHERE impression_time IS NOT NULL"""

BID_FEATURE_DRIFT = f"""
WITH counted AS (
    SELECT campaign_id, feature, value, count(*) FILTER (d <= 20240308) AS earlier,
        count(*) FILTER (d > 20240308) AS later
    FROM (UNPIVOT (SELECT DISTINCT * FROM ({BID_SESSION_FEATURES}))
        ON app_bundle_id, device, city, metro, line_item_id, segments, hour_of_day
        INTO NAME feature VALUE value)
    WHERE campaign_id IS NOT NULL AND d BETWEEN 20240227 AND 20240310 GROUP BY ALL),
shares AS (
    SELECT *, earlier / nullif(sum(earlier) OVER own, 0) AS earlier_share,
        later / nullif(sum(later) OVER own, 0) AS later_share
    FROM counted WINDOW own AS (PARTITION BY campaign_id, feature))
SELECT campaign_id, feature, sum(earlier)::bigint AS training_sessions,
    sum(later)::bigint AS current_sessions, sum(abs(earlier_share - later_share)) / 2 AS drift,
    sum(later_share * (earlier = 0)::int) AS unseen_share
FROM shares GROUP BY ALL"""


def _install_rate_sql(column: str) -> str:
    return f"""CASE WHEN count(*) OVER (PARTITION BY {column}) > 500
        THEN coalesce(nullif(avg(installed) OVER (PARTITION BY {column}), 0), 0.001) END"""


FEATURE_RATE_ENCODING = f"""
WITH {_NORMALISED_SESSIONS}
SELECT session_id, installed AS "install", {_install_rate_sql("f_app")} AS app_rate,
    {_install_rate_sql("f_device")} AS device_rate, {_install_rate_sql("f_city")} AS city_rate,
    {_install_rate_sql("f_line")} AS line_item_rate, {_install_rate_sql("f_metro")} AS metro_rate,
    {_install_rate_sql("segment_ids")} AS segments_rate, {_install_rate_sql("f_weekday")} AS weekday_rate,
    {_install_rate_sql("f_hour")} AS hour_rate
FROM spelt WHERE impression_time IS NOT NULL"""

PRIOR_ESTIMATION = f"""
WITH {_NORMALISED_SESSIONS},
counted AS (
    SELECT campaign_id, prior_set, feature, feature_value, count(DISTINCT session_id) AS sessions,
        count(DISTINCT session_id) FILTER (installed = 1) AS installs
    FROM valued JOIN (VALUES ('history'), ('recent')) s(prior_set)
        ON prior_set = 'history' OR d >= 20240302
    WHERE impression_time IS NOT NULL AND campaign_id IS NOT NULL AND d <= 20240308 GROUP BY ALL)
SELECT *, (installs + 1) / (sessions + 2) AS prior_mean,
    prior_mean * (1 - prior_mean) / (sessions + 3) AS prior_variance
FROM counted"""

_MERGED_PRIORS = """
merged AS (
    SELECT campaign_id, feature, feature_value, last(prior_mean ORDER BY prior_set) AS mu,
        last(prior_variance ORDER BY prior_set) AS spread,
        CASE WHEN count(*) = 2 THEN 'replaced' WHEN min(prior_set) = 'recent' THEN 'inserted'
            ELSE 'kept' END AS outcome
    FROM model_priors WHERE prior_set IN ('history', 'recent') GROUP BY ALL)"""

PRIOR_OVERLAY_UPSERT = f"""
WITH {_MERGED_PRIORS}
SELECT campaign_id, feature, feature_value, mu AS prior_mean,
    if(feature IN ('dayOfWeek', 'hour'), 1e-6, spread) AS prior_variance, outcome
FROM merged"""

_STORED_RUNS = """
runs AS (
    SELECT * FROM model_store
    WHERE CASE artifact WHEN 'installRate' THEN feature = '' AND entry = ''
        WHEN 'scalingFactors' THEN feature <> '' AND entry = ''
        WHEN 'coordinates' THEN feature = '' AND regexp_full_match(entry, '[1-9]|[12][0-9]|30')
        WHEN 'meanAndVariance' THEN feature <> '' END)"""


def _selected_models_sql(campaign_table: str, condition: str = "true") -> str:
    return f"""
    {_STORED_RUNS},
    chosen AS (
        SELECT campaign_id, runs.*
        FROM (SELECT DISTINCT campaign_id FROM {campaign_table})
        JOIN runs ON model_id IN (campaign_id, '87') WHERE {condition}
        QUALIFY rank() OVER (PARTITION BY campaign_id, artifact
            ORDER BY model_id <> campaign_id, run_date DESC) = 1)"""


MODEL_BACKUP_WITH_FALLBACK = f"""
WITH {_selected_models_sql("campaign_info", "run_date < DATE '2024-03-11'")},
wanted AS (
    SELECT DISTINCT campaign_id,
        unnest(['coordinates', 'installRate', 'meanAndVariance', 'scalingFactors']) AS artifact
    FROM campaign_info)
SELECT campaign_id, artifact, model_id AS source_model_id, run_date, count(model_id) AS entries,
    sum(v1) AS v1_total
FROM wanted LEFT JOIN chosen USING (campaign_id, artifact) GROUP BY ALL"""

# Requires the `rates`, `beliefs` and `chosen` CTEs.
_GAMMA_SCORES = f"""
deviations AS (
    SELECT *, CASE WHEN spread > 0 THEN (rate - mu) / sqrt(spread) END AS z
    FROM beliefs LEFT JOIN rates USING (campaign_id)),
tails AS (
    SELECT campaign_id, feature, feature_value, true AS known, CASE
        WHEN z > 8.292361 THEN CASE WHEN mu > 0 THEN greatest(-1, -ln(1 + rate / mu)) ELSE -1 END
        ELSE {NORMAL_UPPER_TAIL} END AS score
    FROM deviations),
gammas AS (
    SELECT row_id, session_id, campaign_id, line_item_id, d, impression_time, installed, rate,
        CASE WHEN rate IS NOT NULL AND count(known) = count(score)
            THEN sum(coalesce(v1, 0) * coalesce(score, 0.5)) END AS gamma
    FROM valued
    LEFT JOIN rates USING (campaign_id)
    LEFT JOIN tails USING (campaign_id, feature, feature_value)
    LEFT JOIN (FROM chosen WHERE artifact = 'scalingFactors') USING (campaign_id, feature)
    GROUP BY row_id, session_id, campaign_id, line_item_id, d, impression_time, installed, rate)"""

_REFRESHED_SCORES = f"""
{_NORMALISED_SESSIONS}, {_MERGED_PRIORS}, {_selected_models_sql("model_priors")},
rates AS (
    SELECT campaign_id, avg(install_events) AS rate FROM logged
    WHERE impression_time IS NOT NULL AND d BETWEEN 20240303 AND 20240309 AND device_type = 'Phone'
    GROUP BY ALL),
beliefs AS (SELECT * REPLACE (if(feature = 'dayOfWeek', 1e-6, spread) AS spread) FROM merged),
{_GAMMA_SCORES},
scored AS (
    SELECT * FROM gammas SEMI JOIN model_priors USING (campaign_id)
    WHERE impression_time IS NOT NULL AND d BETWEEN 20240303 AND 20240309)"""

SESSION_BID_SCORES = f"""
WITH {_REFRESHED_SCORES}
SELECT session_id, campaign_id, line_item_id, gamma, installed AS "install" FROM scored"""

_CALIBRATION_BINS = """
SELECT campaign_id, bin_no::int AS bin_no, count(*) AS sessions, avg(gamma) AS mean_gamma,
    avg(installed) AS install_share, rate AS base_rate
FROM (
    SELECT *, ntile(30) OVER (
        PARTITION BY campaign_id ORDER BY round(gamma, 9) NULLS LAST, session_id) AS bin_no
    FROM scored)
GROUP BY ALL"""

BID_MODEL_REFRESH = f"WITH {_REFRESHED_SCORES} {_CALIBRATION_BINS}"

# Query template for the calibration bins of a model build. The `weights` placeholder takes VALUES
# rows of (campaign_id, feature, weight).
BUILT_BINS_FOR_WEIGHTS = f"""
WITH {_NORMALISED_SESSIONS}, {_MERGED_PRIORS},
chosen AS (
    SELECT *, 'scalingFactors' AS artifact FROM (VALUES {{weights}}) w(campaign_id, feature, v1)),
rates AS (
    SELECT campaign_id, avg(install_events) AS rate FROM logged
    WHERE d BETWEEN 20240227 AND 20240308 GROUP BY ALL),
beliefs AS (
    SELECT * REPLACE (if(feature IN ('dayOfWeek', 'hour'), 1e-6, spread) AS spread) FROM merged),
{_GAMMA_SCORES},
scored AS (
    SELECT * FROM gammas SEMI JOIN model_priors USING (campaign_id)
    WHERE impression_time IS NOT NULL AND d BETWEEN 20240227 AND 20240308 AND gamma IS NOT NULL)
{_CALIBRATION_BINS}"""

SCORE_LINEAR_FIT = f"""
WITH {_REFRESHED_SCORES}
SELECT campaign_id, count(*) AS sessions, avg(installed) AS install_share,
    CASE WHEN count(DISTINCT round(gamma, 9)) > 1
        THEN covar_pop(installed, gamma) / var_pop(gamma) END AS slope,
    avg(installed) - slope * avg(gamma) AS intercept
FROM scored WHERE gamma IS NOT NULL GROUP BY campaign_id"""

# Deduplicated sessions with a non-null campaign, scored by the published models.
PUBLISHED_SCORES = f"""
{_NORMALISED_SESSIONS}, {_selected_models_sql("won_sessions")},
rates AS (SELECT campaign_id, v1 AS rate FROM chosen WHERE artifact = 'installRate'),
beliefs AS (
    SELECT campaign_id, feature, entry AS feature_value, v1 AS mu, v2 AS spread
    FROM chosen WHERE artifact = 'meanAndVariance'),
{_GAMMA_SCORES},
scored AS (SELECT DISTINCT ON (session_id) * FROM gammas WHERE campaign_id IS NOT NULL)"""

PUBLISHED_MODEL_BACKTEST = f"""
WITH {PUBLISHED_SCORES},
weekly AS (
    SELECT s.campaign_id, date_trunc('week', bid_request_time)::date AS week_start, s.installed,
        round(gamma, 9) AS score
    FROM scored JOIN served s USING (session_id) WHERE gamma IS NOT NULL),
duels AS (
    SELECT campaign_id, week_start, avg((sign(a.score - b.score) + 1) / 2) AS auc
    FROM weekly a JOIN weekly b USING (campaign_id, week_start)
    WHERE a.installed = 1 AND b.installed = 0 GROUP BY ALL)
SELECT campaign_id, week_start, count(*) AS sessions, sum(installed)::bigint AS installs, auc
FROM weekly LEFT JOIN duels USING (campaign_id, week_start) GROUP BY ALL"""

PUBLISHED_MODEL_CALIBRATION = f"""
WITH {PUBLISHED_SCORES},
nearest AS (
    SELECT campaign_id, installed, entry::int AS bin_no, v2
    FROM scored JOIN (FROM chosen WHERE artifact = 'coordinates') USING (campaign_id)
    WHERE impression_time IS NOT NULL AND gamma + v1 + v2 IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY session_id ORDER BY round(abs(gamma - v1), 9), bin_no) = 1)
SELECT campaign_id, bin_no, v2 AS promised_share, count(*) AS sessions,
    sum(installed)::bigint AS installs, avg(installed) AS install_share
FROM nearest GROUP BY ALL"""
