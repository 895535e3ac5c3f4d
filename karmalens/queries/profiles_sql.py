"""DuckDB SQL for the expected results of the profile and feature queries."""

from karmalens.queries import shared_sql as shared
from karmalens.queries import stages_sql

_FEATURES_SUBQUERY = f"({shared.FEATURES})"

USER_BADGES = stages_sql.USER_BADGES
USER_BADGES_POSTS = f"SELECT * EXCLUDE (post_ratio) FROM ({shared.PROFILES})"
PROFILES = shared.PROFILES
POST_RATIOS = (
    f"SELECT user_id, reputation, post_count, post_ratio FROM {_FEATURES_SUBQUERY}"
)
VOTE_RATIOS = (
    f"SELECT user_id, up_votes, down_votes, vote_ratio FROM {_FEATURES_SUBQUERY}"
)
QUESTION_RATIOS = f"SELECT user_id, q_bronze, q_silver, q_gold, question_ratio FROM {_FEATURES_SUBQUERY}"
ANSWER_RATIOS = f"SELECT user_id, a_bronze, a_silver, a_gold, answer_ratio FROM {_FEATURES_SUBQUERY}"
FEATURES = f"SELECT user_id, {shared.RATIO_COLUMNS}, score FROM {_FEATURES_SUBQUERY}"

PREVIEWS = f"""
SELECT source,
       row_number() OVER (PARTITION BY source ORDER BY md5('33:' || user_id), user_id)::INT
           AS draw_no,
       user_id, post_count
FROM (SELECT 'post_counts' AS source, * FROM ({shared.POST_COUNTS})
      UNION ALL SELECT 'profiles', user_id, post_count FROM ({PROFILES}))
QUALIFY draw_no <= 100"""

DROPOUTS = shared.excluded_users("forum_users", "forum_posts", shared.LOOKED_UP_AWARDS)

SCORE_RANKS = f"""
SELECT user_id, score, rank() OVER (ORDER BY score DESC) AS score_rank,
       (rank() OVER (ORDER BY score) - 1) / count(*) OVER () AS share_below
FROM {_FEATURES_SUBQUERY}"""

CORRELATIONS = f"""
WITH cells AS (
    SELECT user_id, unnest(range(5)) AS place, unnest([{shared.RATIO_COLUMNS}, score]) AS value,
           unnest(['vote_ratio', 'post_ratio', 'question_ratio', 'answer_ratio', 'score']) AS name
    FROM {_FEATURES_SUBQUERY})
SELECT a.name AS feature_a, b.name AS feature_b, covar_pop(a.value, b.value) AS covariance,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value) END AS correlation
FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.place <= b.place GROUP BY a.name, b.name"""
