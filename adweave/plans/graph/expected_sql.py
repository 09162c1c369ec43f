"""Brute-force DuckDB reference queries for the exact graph jobs, using their default parameters."""

from adweave.plans.expected_sql import APP_ENTRIES

_EDGES = f"""
{APP_ENTRIES},
edges AS (
    SELECT a.app AS app_a, b.app AS app_b, count(*) AS overlap_count,
        count(*) / sqrt(sum(count(*) ** 2) OVER (PARTITION BY a.app)) AS unit_weight
    FROM entries a JOIN entries b ON a.user_id = b.user_id AND a.pos <> b.pos
    GROUP BY a.app, b.app HAVING count(*) >= 15)"""

APP_COVISIT_EDGES = f"WITH {_EDGES} SELECT * FROM edges"

APP_POPULARITY_INDEX = f"""
WITH {_EDGES}
SELECT app_a AS app_bundle_id, count(*) AS edge_count, sum(overlap_count)::bigint AS popularity,
    row_number() OVER (ORDER BY sum(overlap_count) DESC, app_a) - 1 AS app_index
FROM edges GROUP BY app_a"""

HISTORY_STOPLIST_CLEAN = f"""
WITH {APP_ENTRIES},
stoplist AS (
    SELECT app FROM entries GROUP BY app ORDER BY count(DISTINCT user_id) DESC, app LIMIT 20),
marked AS (SELECT *, app IN (SELECT app FROM stoplist) AS stopped FROM entries)
SELECT user_id, list(app ORDER BY pos) FILTER (NOT stopped) AS kept_apps,
    (count(*) FILTER (stopped))::int AS removed_count
FROM marked GROUP BY user_id HAVING count(*) FILTER (NOT stopped) >= 2"""

_COSINE_SIMILARITIES = f"""
{_EDGES},
cosines AS (
    SELECT a.app_a AS app, b.app_a AS other, round(sum(a.unit_weight * b.unit_weight), 9) AS cosine
    FROM edges a JOIN edges b USING (app_b) GROUP BY ALL)"""

SIMILAR_APPS = f"""
WITH {_COSINE_SIMILARITIES}
SELECT app AS app_bundle_id,
    (row_number() OVER (PARTITION BY app ORDER BY cosine DESC, other))::int AS similarity_rank,
    other AS similar_app, cosine AS similarity
FROM cosines WHERE app <> other AND cosine > 0 QUALIFY similarity_rank <= 10"""

_CONNECTED_COMPONENTS = """
reachable(app, other) AS (
    SELECT app, app FROM links
    UNION
    SELECT reachable.app, links.other FROM reachable JOIN links ON reachable.other = links.app),
families AS (
    SELECT app, min(other) AS smallest, count(*) AS members FROM reachable GROUP BY app)"""

APP_DENSITY_CLUSTERS = f"""
WITH RECURSIVE {_COSINE_SIMILARITIES},
counted AS (SELECT app, count(*) AS neighbours FROM cosines WHERE cosine >= 0.7 GROUP BY app),
cores AS (SELECT app FROM counted WHERE neighbours >= 40),
links AS (
    SELECT app, other FROM cosines
    WHERE cosine >= 0.7 AND app IN (FROM cores) AND other IN (FROM cores)),
{_CONNECTED_COMPONENTS},
numbered AS (
    SELECT app, dense_rank() OVER (ORDER BY smallest) - 1 AS n FROM families WHERE members >= 40)
SELECT app AS app_bundle_id, neighbours, neighbours >= 40 AS is_core,
    coalesce(n, -1)::int AS community
FROM counted LEFT JOIN numbered USING (app)"""

_AUDIENCE_PAIRS = f"""
{APP_ENTRIES},
audiences AS (
    SELECT user_id, app, count(*) OVER (PARTITION BY app) AS fans
    FROM entries GROUP BY user_id, app),
pairs AS (
    SELECT a.app, b.app AS other, count(*) AS common, a.fans + b.fans - count(*) AS joint,
        least(a.fans, b.fans) AS smaller
    FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.app <> b.app
    GROUP BY a.app, b.app, a.fans, b.fans)"""

APP_GRAPH_COMPONENTS = f"""
WITH RECURSIVE {_AUDIENCE_PAIRS},
links AS (SELECT app, other FROM pairs WHERE common >= 15 AND 10 * common >= joint),
{_CONNECTED_COMPONENTS}
SELECT app AS app_bundle_id, smallest AS family, members AS family_size FROM families"""

APPROX_FREQUENT_APP_PAIRS = f"""
WITH {_AUDIENCE_PAIRS}
SELECT app AS app_a, other AS app_b, common AS users_estimate
FROM pairs WHERE app < other AND 100 * common >= (SELECT count(*) FROM user_histories)"""

EXACT_AUDIENCE_SIMILARITY = f"""
WITH {_AUDIENCE_PAIRS}
SELECT app AS app_a, other AS app_b, common / joint AS similarity
FROM pairs WHERE app < other AND smaller >= 15"""

_USER_GENRES = f"""
{APP_ENTRIES},
touched AS (
    SELECT DISTINCT user_id, impressions, coalesce(installs, 0) AS installs,
        CASE WHEN app_bundle_id IS NULL THEN -2 ELSE coalesce(genre_code, -1) END AS code
    FROM listed LEFT JOIN entries USING (user_id) LEFT JOIN app_catalog ON app = app_bundle_id
    WHERE impressions > 0)"""

GENRE_COMBO_CONVERSION = f"""
WITH {_USER_GENRES}
SELECT signature, count(*) AS users, sum(impressions)::bigint AS impressions,
    sum(installs)::bigint AS installs, sum(installs) / sum(impressions) AS cvr,
    avg((installs > 0)::int) AS installer_share
FROM (
    SELECT list(code ORDER BY code)::text AS signature, impressions, installs
    FROM touched GROUP BY user_id, impressions, installs)
GROUP BY signature"""

GENRE_VALUE_REPORT = f"""
WITH {_USER_GENRES}
SELECT code AS genre_code, count(*) AS users, sum(impressions)::bigint AS impressions,
    sum(installs)::bigint AS installs, avg(installs) AS installs_per_user,
    sum(installs) / sum(impressions) AS cvr
FROM touched GROUP BY code"""
