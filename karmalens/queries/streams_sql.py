"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from karmalens.queries import shared_sql as shared
from karmalens.queries.dumps_sql import LOADED_POSTS, REJECT_REASONS
from karmalens.queries.refresh_sql import DISTINCT_AWARDS, LATEST_UPDATES

FILE_RECORD_COUNTS = f"""
SELECT dump, file_name, count(*) FILTER (reject_reason IS NULL) AS valid_count,
       count(*) FILTER (reject_reason = 'not_a_row') AS not_a_row_count,
       count(*) FILTER (reject_reason = 'missing_attribute') AS missing_attribute_count,
       count(*) FILTER (reject_reason = 'bad_number') AS bad_number_count
FROM ({REJECT_REASONS})
JOIN (SELECT 'users' AS dump, * FROM users_dump UNION ALL SELECT 'posts', * FROM posts_dump
      UNION ALL SELECT 'badges', * FROM badges_dump) USING (dump, line_id)
GROUP BY ALL"""

DUMP_POST_COUNTS = shared.post_counts(f"({LOADED_POSTS})")

DAILY_AWARDS = f"""
SELECT awarded_at::DATE AS award_day, kind, colour, count(*) AS award_count
FROM ({DISTINCT_AWARDS}) WHERE is_scored AND loaded_at <= awarded_at + INTERVAL 168 HOURS
GROUP BY ALL"""

_NON_DELETED_USERS = f"(SELECT * FROM ({LATEST_UPDATES}) WHERE NOT is_deleted)"

UPDATE_LABELS = f"""
SELECT user_id, update_id, score, label
FROM ({LATEST_UPDATES})
LEFT JOIN ({shared.with_predictions(shared.with_features(shared.profiles(_NON_DELETED_USERS)))}) USING (user_id)"""
