"""DuckDB SQL for the expected results of the label reports."""

from karmalens.queries.shared_sql import DEFAULT_FIT, LABELS, RATIO_COLUMNS

_MEASURES = f"reputation, up_votes, down_votes, post_count, {RATIO_COLUMNS}, score"

MEASURES_BY_LABEL = f"""{DEFAULT_FIT}
SELECT label, measure, count(*) AS user_count, min(value) AS min_value,
       list(value ORDER BY value)[(count(*) + 1) // 2] AS median_value, max(value) AS max_value,
       avg(value) AS mean_value
FROM (SELECT label, unnest({_MEASURES.split(", ")}) AS measure, unnest([{_MEASURES}]) AS value
      FROM fitted)
GROUP BY label, measure"""

_POSTS = f"""
SELECT forum_posts.*, score AS owner_score,
       CASE WHEN owner_user_id IS NULL THEN 'Ownerless' ELSE coalesce(label, 'Unlabelled') END
           AS owner_label
FROM forum_posts LEFT JOIN ({LABELS}) ON user_id = owner_user_id"""

LABELLED_POSTS = (
    f"SELECT post_id, owner_user_id, owner_score, owner_label FROM ({_POSTS})"
)

MONTHLY_POSTS = f"""
SELECT *, post_count / sum(post_count) OVER (PARTITION BY month_start) AS post_share
FROM (SELECT date_trunc('month', created_at)::DATE AS month_start, owner_label,
             count(*) AS post_count, count(DISTINCT owner_user_id) AS owner_count,
             avg(post_score) AS mean_post_score
      FROM ({_POSTS}) WHERE created_at IS NOT NULL GROUP BY ALL)"""

BADGE_LIFT = f"""
WITH labels AS ({LABELS})
SELECT *, good_holders / (good_holders + bad_holders)
              / (SELECT nullif(avg((label = 'Good')::INT), 0) FROM labels) AS lift
FROM (SELECT badge_name, count(DISTINCT user_id) FILTER (label = 'Good') AS good_holders,
             count(DISTINCT user_id) FILTER (label = 'Bad') AS bad_holders
      FROM badge_awards JOIN labels USING (user_id) WHERE badge_name IS NOT NULL GROUP BY ALL)"""

VERDICTS = """
SELECT user_id, verdict FROM user_reviews WHERE verdict IN ('Good', 'Bad')
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY reviewed_at DESC, review_id DESC) = 1"""

REVIEW_AGREEMENT = f"""
SELECT *, user_count / nullif(sum(user_count) OVER (PARTITION BY label), 0) AS share_of_label,
       user_count / nullif(sum(user_count) OVER (PARTITION BY verdict), 0) AS share_of_verdict
FROM (SELECT label, verdict, count(user_id) AS user_count
      FROM (VALUES ('Good', 'Good'), ('Good', 'Bad'), ('Bad', 'Good'), ('Bad', 'Bad'))
          cells (label, verdict)
      LEFT JOIN (SELECT * FROM ({LABELS}) JOIN ({VERDICTS}) USING (user_id)) USING (label, verdict)
      GROUP BY ALL)"""
