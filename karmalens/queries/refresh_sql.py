"""DuckDB SQL for the expected results of the refresh queries, recomputed from the full tables."""

from karmalens.queries import shared_sql as shared

LATEST_UPDATES = """
SELECT * FROM user_updates
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, update_id DESC) = 1"""

UPDATED_USERS = f"""
SELECT user_id, reputation, up_votes, down_votes, update_id AS last_update_id
FROM ({LATEST_UPDATES}) WHERE NOT is_deleted
UNION ALL
SELECT user_id, reputation, up_votes, down_votes, NULL
FROM forum_users ANTI JOIN user_updates USING (user_id)"""

DISTINCT_AWARDS = shared.join_badge_catalog("(SELECT DISTINCT * FROM badge_awards)")
DISTINCT_TIER_COUNTS = shared.tier_counts(DISTINCT_AWARDS)

DISTINCT_ACTIVITY = f"""
SELECT user_id, coalesce(COLUMNS(* EXCLUDE (user_id)), 0)
FROM (SELECT * FROM ({shared.post_counts("(SELECT DISTINCT * FROM forum_posts)")})
      FULL JOIN ({DISTINCT_TIER_COUNTS}) USING (user_id))"""

_NEW_FEATURES = shared.with_features(shared.profiles(f"({UPDATED_USERS})"))

FEATURE_CHANGES = f"""
SELECT user_id,
       CASE WHEN old.score IS NULL THEN 'insert' WHEN new.score IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       new.vote_ratio, new.post_ratio, new.question_ratio, new.answer_ratio,
       old.score AS old_score, new.score AS new_score
FROM (SELECT *, [{shared.RATIO_COLUMNS}] AS vector FROM ({shared.FEATURES})) old
FULL JOIN (SELECT *, [{shared.RATIO_COLUMNS}] AS vector FROM ({_NEW_FEATURES})) new USING (user_id)
WHERE old.vector IS DISTINCT FROM new.vector"""

LABELS_FROM_OLD_MODEL = f"""
SELECT user_id, score, cluster, label, margin FROM ({shared.with_predictions(_NEW_FEATURES)})"""

LABELS_BEFORE_AND_AFTER_REFIT = f"""
SELECT user_id, old.label AS old_label, new.cluster AS new_cluster, new.label AS new_label
FROM ({shared.LABELS}) old
FULL JOIN ({shared.kmeans_cte(_NEW_FEATURES, start=shared.MODEL)} SELECT * FROM fitted) new
USING (user_id)"""

_USER_STATES = """
SELECT user_id, reputation, up_votes, down_votes, false AS is_deleted FROM forum_users
UNION ALL BY NAME
SELECT * FROM user_updates
QUALIFY row_number() OVER (PARTITION BY user_id, updated_at ORDER BY update_id DESC) = 1"""

_STATE_PROFILES = f"""
SELECT *, if(is_deleted, NULL, reputation // post_count) AS post_ratio
FROM ({_USER_STATES}) LEFT JOIN ({shared.TIER_COUNTS}) USING (user_id)
LEFT JOIN ({shared.POST_COUNTS}) USING (user_id)"""

LABEL_PERIODS = f"""
SELECT user_id, row_number() OVER life AS period_no, standing AS label, score AS start_score,
       updated_at AS valid_from, lead(updated_at) OVER life AS valid_to
FROM (SELECT *, if(score IS NULL, 'Unlabelled', label) AS standing
      FROM ({shared.with_predictions(shared.with_features(_STATE_PROFILES))})
      QUALIFY standing IS DISTINCT FROM
          lag(standing) OVER (PARTITION BY user_id ORDER BY updated_at NULLS FIRST))
WINDOW life AS (PARTITION BY user_id ORDER BY updated_at NULLS FIRST)"""
