"""DuckDB SQL equivalents of the clustering queries."""

from karmalens.queries.jobs_sql import EXEMPLARS_SELECT
from karmalens.queries.shared_sql import (
    CENTROID_COLUMNS,
    DEFAULT_FIT,
    FEATURES,
    LABELS,
    RATIO_COLUMNS,
    SQUARED_DISTANCE,
    kmeans_cte,
)


def _distance(cluster: str) -> str:
    return f"abs(score - list_sum(centroids[{cluster}]))::BIGINT"


def _iteration_state(iteration: int) -> str:
    return f"(SELECT * FROM history JOIN points USING (row_no) WHERE iteration = {iteration})"


INITIAL_CENTROID_USERS = (
    f"{DEFAULT_FIT} SELECT cluster, user_id, {RATIO_COLUMNS} FROM drawn"
)

INITIAL_DISTANCES = f"""{DEFAULT_FIT}
SELECT user_id, unnest([1, 2]) AS cluster,
       unnest([{_distance("1")}, {_distance("2")}]) AS distance
FROM {_iteration_state(0)}"""

FIRST_ASSIGNMENT = f"""{DEFAULT_FIT}
SELECT user_id, {_distance("1")} AS distance_1, {_distance("2")} AS distance_2, cluster
FROM {_iteration_state(0)}"""

FIRST_SIZES = f"{DEFAULT_FIT} SELECT cluster, count(*) AS user_count FROM {_iteration_state(0)} GROUP BY ALL"

FIRST_CENTROIDS = f"""{DEFAULT_FIT}
SELECT cluster, {CENTROID_COLUMNS}, count(*) AS user_count
FROM (SELECT previous_cluster AS cluster, centroids FROM {_iteration_state(1)}) GROUP BY ALL"""

FIRST_REASSIGNMENTS = f"""{DEFAULT_FIT}
SELECT user_id, previous_cluster, cluster, {_distance("cluster")} AS distance FROM {_iteration_state(1)}"""

FINAL_CLUSTERS = f"{DEFAULT_FIT} SELECT user_id, {RATIO_COLUMNS}, cluster FROM fitted"

FINAL_LABELS = LABELS

EXEMPLARS = f"{DEFAULT_FIT} {EXEMPLARS_SELECT}"

ITERATION_TRACE = f"""{DEFAULT_FIT}
SELECT iteration AS round_no, cluster, {CENTROID_COLUMNS},
       count(*) FILTER (own = cluster AND previous_cluster <> own) AS moved_in,
       count(*) FILTER (own = cluster) AS user_count
FROM (SELECT iteration, centroids, previous_cluster, cluster AS own, unnest([1, 2]) AS cluster
      FROM history WHERE iteration > 0)
GROUP BY ALL"""

CLUSTER_SUMMARY = f"""
SELECT cluster, {RATIO_COLUMNS}, score, user_count,
       if(row_number() OVER (ORDER BY score DESC, cluster) = 1, 'Good', 'Bad') AS label,
       round_no AS rounds
FROM (SELECT *, list_sum([{RATIO_COLUMNS}])::BIGINT AS score FROM ({ITERATION_TRACE})
      QUALIFY round_no = max(round_no) OVER ())"""

CLUSTERS_AT_SMALL_SHIFT = f"""
WITH steps AS (
    SELECT *, list_sum([{RATIO_COLUMNS}])::BIGINT AS score
    FROM (SELECT * FROM ({ITERATION_TRACE})
          UNION ALL BY NAME SELECT 0 AS round_no, * FROM ({INITIAL_CENTROID_USERS}))),
shifts AS (
    SELECT *, abs(score - lag(score) OVER (PARTITION BY cluster ORDER BY round_no)) AS shift
    FROM steps)
SELECT cluster, {RATIO_COLUMNS}, shift, user_count, round_no AS rounds FROM shifts
WHERE round_no = coalesce(
    (SELECT min(round_no)
     FROM (SELECT round_no FROM shifts GROUP BY round_no HAVING max(shift) <= 25)),
    (SELECT max(round_no) FROM shifts))"""

_REPLICATED_FEATURES = f"SELECT *, unnest(range(10))::INT AS start_no FROM ({FEATURES})"
_RESTART_FITS = kmeans_cte(
    _REPLICATED_FEATURES, "start_no", ("50 + start_no", "100 + start_no")
)

LABEL_VOTES = f"""{_RESTART_FITS}
SELECT user_id, score, (count(*) FILTER (label = 'Good'))::INT AS good_starts,
       count(DISTINCT label) = 1 AS is_stable
FROM fitted GROUP BY ALL"""

TEN_STARTS = f"""{_RESTART_FITS}
SELECT *, row_number() OVER (ORDER BY cost, start_no) = 1 AS is_best
FROM (SELECT start_no, rounds, count(*) FILTER (label = 'Good') AS good_count,
             count(*) FILTER (label = 'Bad') AS bad_count,
             sum((score - centre_scores[cluster])::HUGEINT * (score - centre_scores[cluster]))
                 ::DECIMAL(38, 0) AS cost
      FROM fitted GROUP BY ALL)"""

FIVE_TIERS = f"""{kmeans_cte(FEATURES, seeds=("50", "100", "150", "200", "250"))}
SELECT user_id, cluster, centroid_score,
       len(list_filter(centre_scores, lambda other, place:
           other > centroid_score OR (other = centroid_score AND place <= cluster)))::INT AS tier
FROM (SELECT *, centre_scores[cluster] AS centroid_score FROM fitted)"""

EUCLIDEAN_LABELS = f"""
SELECT user_id, euclidean.cluster, euclidean.label, euclidean.label <> plain.label AS label_changed
FROM ({kmeans_cte(FEATURES, distance=SQUARED_DISTANCE)} SELECT * FROM fitted) euclidean
JOIN ({LABELS}) plain USING (user_id)"""

_COHORTS = f"""
SELECT features.*, year(joined_at)::INT AS join_year
FROM ({FEATURES}) features JOIN forum_users USING (user_id)"""
_COHORT_FITS = kmeans_cte(_COHORTS, "dense_rank() OVER (ORDER BY join_year)")

COHORT_LABELS = f"""
SELECT user_id, join_year, cluster, label
FROM ({_COHORTS}) LEFT JOIN ({_COHORT_FITS} SELECT user_id, cluster, label FROM fitted)
USING (user_id)"""

_RATIOS = RATIO_COLUMNS.split(", ")
_ZEROED = ", ".join(
    f"if(dropped_feature = '{name}', 0, {name}) AS {name}" for name in _RATIOS
)
_ABLATED = f"""
SELECT *, {" + ".join(_RATIOS)} AS score
FROM (SELECT user_id, dropped_feature, {_ZEROED}
      FROM (SELECT *, unnest({_RATIOS}) AS dropped_feature FROM ({FEATURES})))"""

ABLATION = f"""
SELECT dropped_feature, rounds, count(*) FILTER (part.label = 'Good') AS good_count,
       count(*) FILTER (whole.label = 'Good' AND part.label = 'Bad') AS good_to_bad,
       count(*) FILTER (whole.label = 'Bad' AND part.label = 'Good') AS bad_to_good
FROM ({kmeans_cte(_ABLATED, "dropped_feature")} SELECT * FROM fitted) part
JOIN ({LABELS}) whole USING (user_id) GROUP BY ALL"""

OPTIMAL_SPLIT = f"""
WITH scores AS (SELECT score FROM ({FEATURES})),
best AS (
    SELECT score AS cut FROM (
        SELECT score, count(*) OVER upper AS above,
               var_pop(score) OVER lower * count(*) OVER lower
                   + var_pop(score) OVER upper * count(*) OVER upper AS cost
        FROM scores
        WINDOW lower AS (ORDER BY score),
               upper AS (ORDER BY score GROUPS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
    WHERE above > 0 ORDER BY round(cost, 6), score LIMIT 1)
SELECT if(score <= (SELECT cut FROM best), 'Bad', 'Good') AS label, min(score) AS min_score,
       max(score) AS max_score, count(*) AS user_count, avg(score) AS mean_score,
       var_pop(score) * count(*) AS side_cost
FROM scores WHERE EXISTS (SELECT * FROM best) GROUP BY 1"""

SILHOUETTES = f"""{DEFAULT_FIT},
scores AS (SELECT score, cluster, count(*) AS users FROM fitted GROUP BY ALL),
means AS (
    SELECT score,
           (SELECT sum(abs(score - own.score) * users) / nullif(sum(users) - 1, 0)
            FROM scores WHERE cluster = own.cluster) AS own_distance,
           (SELECT sum(abs(score - own.score) * users) / sum(users)
            FROM scores WHERE cluster = 3 - own.cluster) AS other_distance
    FROM scores own)
SELECT user_id, cluster, own_distance, other_distance,
       coalesce((other_distance - own_distance) / nullif(greatest(own_distance, other_distance), 0),
                0) AS silhouette
FROM fitted JOIN means USING (score)"""

OUTLIERS = f"""{DEFAULT_FIT}
SELECT cluster, row_number() OVER (PARTITION BY cluster ORDER BY distance DESC, user_id)::INT
           AS place,
       user_id, display_name, score, distance
FROM (SELECT user_id, cluster, score, {_distance("cluster")} AS distance FROM fitted)
JOIN forum_users USING (user_id) QUALIFY place <= 100"""
