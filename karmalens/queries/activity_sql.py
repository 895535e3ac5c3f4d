"""DuckDB SQL equivalents of the award and post queries."""

from karmalens.queries import shared_sql as shared
from karmalens.queries.jobs_sql import SWAPPED_TIERS
from karmalens.queries.stages_sql import name_counts

TIER_COUNTS = shared.TIER_COUNTS
POST_COUNTS = shared.POST_COUNTS
NAME_COUNTS = name_counts("badge_awards")
SWAPPED_TIER_COUNTS = f"SELECT {SWAPPED_TIERS} FROM ({TIER_COUNTS})"

ENRICHED_AWARDS = f"""
SELECT award_id, user_id, badge_name, kind, colour, is_scored FROM ({shared.LOOKED_UP_AWARDS})"""

SCORED_AWARDS = f"SELECT * EXCLUDE (is_scored) FROM ({ENRICHED_AWARDS}) WHERE is_scored"

ONE_HOT_AWARDS = f"""
SELECT user_id, award_id, (slot = 1)::BIGINT AS q_bronze, (slot = 2)::BIGINT AS q_silver,
       (slot = 3)::BIGINT AS q_gold, (slot = 4)::BIGINT AS a_bronze,
       (slot = 5)::BIGINT AS a_silver, (slot = 6)::BIGINT AS a_gold
FROM (SELECT *, colour + if(kind = 'answer', 3, 0) AS slot FROM ({SCORED_AWARDS}))"""

USER_POST_SUMMARIES = """
SELECT user_id, reputation, count(post_id) AS post_count,
       count(*) FILTER (post_type = 1) AS question_count,
       count(*) FILTER (post_type = 2) AS answer_count,
       coalesce(sum(post_score), 0)::BIGINT AS total_score,
       min(created_at) AS first_post_at, max(created_at) AS last_post_at,
       first(post_id ORDER BY post_score DESC, post_id) FILTER (post_score IS NOT NULL)
           AS best_post_id
FROM forum_users LEFT JOIN forum_posts ON owner_user_id = user_id GROUP BY ALL"""

MONTHLY_HISTORY = f"""
WITH events AS (
    SELECT owner_user_id AS user_id, created_at AS happened_at, 1 AS posts, 0 AS questions,
           0 AS answers
    FROM forum_posts
    UNION ALL
    SELECT user_id, awarded_at, 0, if(kind = 'question', colour, 0), if(kind = 'answer', colour, 0)
    FROM ({shared.LOOKED_UP_AWARDS}) WHERE is_scored)
SELECT DISTINCT user_id, date_trunc('month', happened_at)::DATE AS month_start,
       (sum(posts) OVER so_far)::BIGINT AS post_count,
       (sum(questions) OVER so_far // 6)::BIGINT AS question_ratio,
       (sum(answers) OVER so_far // 6)::BIGINT AS answer_ratio
FROM events WHERE user_id IS NOT NULL AND happened_at IS NOT NULL
WINDOW so_far AS (PARTITION BY user_id ORDER BY date_trunc('month', happened_at))"""

_NORMALIZED_NAME = """translate(regexp_replace(badge_name, '[ \\t\\x{00A0}]', '', 'g'),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

CATALOG_COVERAGE = f"""
WITH entries AS (
    SELECT *, {_NORMALIZED_NAME} AS loose FROM badge_catalog WHERE badge_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY badge_name ORDER BY catalog_id DESC) = 1),
won AS (
    SELECT badge_name, {_NORMALIZED_NAME} AS loose, count(*) AS awards,
           count(DISTINCT user_id) AS holders
    FROM badge_awards WHERE badge_name IS NOT NULL GROUP BY ALL)
SELECT badge_name,
       CASE WHEN catalog_id IS NULL THEN 'unlisted' WHEN colour BETWEEN 1 AND 3 THEN 'scored'
            ELSE 'worthless' END AS status,
       coalesce(awards, 0) AS award_count, coalesce(holders, 0) AS holder_count,
       CASE WHEN catalog_id IS NULL THEN (
           SELECT arg_max(near.badge_name, near.catalog_id)
           FROM entries near WHERE near.loose = won.loose) END AS near_name
FROM won FULL JOIN entries USING (badge_name)"""

_EARLIEST_CATALOG_TIERS = shared.tier_counts(
    shared.join_badge_catalog("badge_awards", order="ASC")
)

REVISION_IMPACT = f"""
SELECT user_id, old.question_ratio AS old_question_ratio, old.answer_ratio AS old_answer_ratio,
       new.question_ratio AS new_question_ratio, new.answer_ratio AS new_answer_ratio
FROM ({shared.with_features(shared.profiles("forum_users", _EARLIEST_CATALOG_TIERS))}) old
FULL JOIN ({shared.FEATURES}) new USING (user_id)
WHERE old.question_ratio IS DISTINCT FROM new.question_ratio
   OR old.answer_ratio IS DISTINCT FROM new.answer_ratio"""
