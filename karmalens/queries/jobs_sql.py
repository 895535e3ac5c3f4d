"""DuckDB SQL for the expected results of the text jobs and the end-to-end pipeline."""

from karmalens.queries import shared_sql as shared
from karmalens.queries.dumps_sql import (
    LOADED_BADGES,
    LOADED_POSTS,
    LOADED_USERS,
    ENRICHED_BADGES,
    FULL_POSTS,
)
from karmalens.queries.stages_sql import IMPORTED_PROFILES, name_counts, with_line_text

SWAPPED_TIERS = """user_id, a_bronze AS q_bronze, a_silver AS q_silver, a_gold AS q_gold,
    q_bronze AS a_bronze, q_silver AS a_silver, q_gold AS a_gold"""

EXEMPLARS_SELECT = f"""
SELECT cluster, user_id,
       printf('UserId=%d, Reputation=%d PostCount=%d PostRatio=%d UpVotes=%d DownVotes=%d '
              || 'Questions={{Bronze=%d Silver=%d Gold=%d}} '
              || 'Answers={{Bronze=%d Silver=%d Gold=%d}}',
              user_id, reputation, post_count, post_ratio, up_votes, down_votes,
              {shared.TIER_COLUMNS}) AS description
FROM fitted QUALIFY row_number() OVER (PARTITION BY cluster ORDER BY user_id, description) = 1"""

_TIERS = shared.tier_counts(ENRICHED_BADGES)
_POSTS = shared.post_counts(f"({LOADED_POSTS})")
_PROFILES = shared.profiles(f"({LOADED_USERS})", _TIERS, _POSTS)

SWAPPED_TIER_LINES = with_line_text(
    f"SELECT {SWAPPED_TIERS} FROM ({_TIERS})", "tier_counts"
)
TIER_WORD_LINES = with_line_text(_TIERS, "tier_words")
NAME_COUNT_LINES = with_line_text(name_counts(f"({LOADED_BADGES})"), "name_counts")
POST_COUNT_LINES = with_line_text(_POSTS, "post_counts")
PROFILE_LINES = with_line_text(_PROFILES, "profiles")

PROFILE_CLUSTERS = f"""
{shared.kmeans_cte(shared.with_features(IMPORTED_PROFILES))}
SELECT cluster, {shared.CENTROID_COLUMNS},
       (SELECT count(*) FROM fitted WHERE fitted.cluster = model.cluster) AS user_count,
       user_id AS exemplar_user_id, description
FROM (SELECT DISTINCT centroids, unnest([1, 2]) AS cluster FROM fitted) model
LEFT JOIN ({EXEMPLARS_SELECT}) USING (cluster)"""

DUMP_LABELS = f"""
{shared.kmeans_cte(shared.with_features(_PROFILES))}
SELECT user_id, {shared.RATIO_COLUMNS}, score, cluster, label FROM fitted"""

QUESTION_THREADS = f"""
WITH posts AS MATERIALIZED (
    SELECT *, CASE WHEN owner_user_id IS NULL THEN 'Ownerless'
                   ELSE coalesce(best_label, 'Unlabelled') END AS label
    FROM ({FULL_POSTS})
    LEFT JOIN (SELECT user_id, max(label) AS best_label FROM ({DUMP_LABELS}) GROUP BY user_id)
    ON user_id = owner_user_id),
answers AS (SELECT * FROM posts WHERE post_type = 2),
counts AS (
    SELECT parent_id, count(*) AS total, count(*) FILTER (label = 'Good') AS good,
           count(*) FILTER (label = 'Bad') AS bad
    FROM answers GROUP BY parent_id),
earliest AS (
    SELECT * FROM answers WHERE created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY parent_id ORDER BY created_at, post_id) = 1),
best AS (
    SELECT * FROM answers WHERE post_score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY parent_id ORDER BY post_score DESC, post_id) = 1)
SELECT posts.post_id AS question_id, posts.label AS asker_label, coalesce(total, 0) AS answer_count,
       coalesce(good, 0) AS good_answers, coalesce(bad, 0) AS bad_answers,
       earliest.post_id AS first_answer_id, earliest.label AS first_label,
       best.post_id AS top_answer_id, best.label AS top_label,
       epoch_ms(earliest.created_at) - epoch_ms(posts.created_at) AS wait_ms
FROM posts LEFT JOIN counts ON counts.parent_id = posts.post_id
LEFT JOIN earliest ON earliest.parent_id = posts.post_id
LEFT JOIN best ON best.parent_id = posts.post_id
WHERE posts.post_type = 1"""
