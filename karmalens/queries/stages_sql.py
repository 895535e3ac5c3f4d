"""DuckDB SQL for the expected results of the stage text queries."""

from karmalens.queries.shared_sql import (
    POST_COUNTS,
    PROFILES,
    TIER_COLUMNS,
    TIER_COUNTS,
)

_USER_FORMAT = 'Reputation="%d" UpVotes="%d" DownVotes="%d"'
_TIERS_FORMAT = 'Questions={Bronze="%d" Silver="%d" Gold="%d"} Answers={Bronze="%d" Silver="%d" Gold="%d"}'
_TIER_WORDS_FORMAT = (
    "Questions Bronze %d Questions Silver %d Questions Gold %d "
    "Answers Bronze %d Answers Silver %d Answers Gold %d"
)
_USER_BADGE_COLUMNS = f"user_id, reputation, up_votes, down_votes, {TIER_COLUMNS}"

# Maps each layout to its printf format string and argument columns.
_FORMATS = {
    "name_counts": ('(UserId="%d" Name="%s" ,%d)', "user_id, badge_name, award_count"),
    "tier_counts": (f'(UserId="%d",{_TIERS_FORMAT})', f"user_id, {TIER_COLUMNS}"),
    "tier_words": (f'(UserId="%d",{_TIER_WORDS_FORMAT})', f"user_id, {TIER_COLUMNS}"),
    "post_counts": ('(UserId="%d",PostCount="%d")', "user_id, post_count"),
    "user_badges": (
        f'(UserId="%d",({_USER_FORMAT},{_TIERS_FORMAT}))',
        _USER_BADGE_COLUMNS,
    ),
    "user_badges_posts": (
        f'(UserId="%d",(({_USER_FORMAT} {_TIERS_FORMAT},PostCount="%d"))',
        f"{_USER_BADGE_COLUMNS}, post_count",
    ),
    "profiles": (
        f'(UserId="%d",{_USER_FORMAT} {_TIERS_FORMAT} PostCount="%d" PostRatio="%d")',
        f"{_USER_BADGE_COLUMNS}, post_count, post_ratio",
    ),
}


def with_line_text(query: str, layout: str) -> str:
    """Return SQL that adds a ``line_text`` column with each row formatted in the given layout."""
    template, columns = _FORMATS[layout]
    return f"SELECT *, printf('{template}', {columns}) AS line_text FROM ({query})"


def name_counts(awards_table: str) -> str:
    """Return SQL that counts awards per user and badge name."""
    return f"""
    SELECT user_id, badge_name, count(*) AS award_count
    FROM {awards_table} WHERE user_id IS NOT NULL AND badge_name IS NOT NULL GROUP BY ALL"""


def _parse_layout(layout: str) -> str:
    template, columns = _FORMATS[layout]
    pattern = template.translate({ord(bracket): f"[{bracket}]" for bracket in "(){}"})
    for tier in ("Bronze", "Silver", "Gold"):
        pattern = pattern.replace(f'{tier}="%d"', f'{tier}=("%d"|%d)')
    fields = ", ".join(
        f"try_cast(numbers[{index}] AS BIGINT) AS {column}"
        for index, column in enumerate(columns.split(", "), start=1)
    )
    return f"""
    SELECT * FROM (
        SELECT layout, {fields}
        FROM (SELECT *, regexp_extract_all(line_text, '-?[0-9]+') AS numbers FROM stage_exports)
        WHERE layout = '{layout}'
          AND regexp_full_match(line_text, '{pattern.replace("%d", "-?[0-9]+")}'))
    WHERE COLUMNS(*) IS NOT NULL"""


USER_BADGES = f"""
SELECT {_USER_BADGE_COLUMNS} FROM forum_users JOIN ({TIER_COUNTS}) USING (user_id)
WHERE reputation IS NOT NULL AND up_votes IS NOT NULL AND down_votes IS NOT NULL"""

EXPORTED_LINES = " UNION ALL ".join(
    f"SELECT '{layout}' AS layout, line_text FROM ({with_line_text(query, layout)})"
    for layout, query in {
        "name_counts": name_counts("badge_awards"),
        "tier_counts": TIER_COUNTS,
        "tier_words": TIER_COUNTS,
        "post_counts": POST_COUNTS,
        "user_badges": USER_BADGES,
        "user_badges_posts": PROFILES,
        "profiles": PROFILES,
    }.items()
)

IMPORTED_STAGES = " UNION ALL BY NAME ".join(
    map(
        _parse_layout,
        ("user_badges_posts", "user_badges", "tier_counts", "post_counts"),
    )
)

IMPORTED_PROFILES = f"SELECT * EXCLUDE (layout) FROM ({_parse_layout('profiles')})"


def _audit_status_expr(layout: str, columns: str) -> str:
    return f"""
    CASE WHEN user_id NOT IN (SELECT user_id FROM ({_parse_layout(layout)})) THEN 'missing'
         WHEN user_id IN (
             SELECT user_id FROM (SELECT user_id, {columns} FROM ({_parse_layout(layout)})
                                  UNION SELECT user_id, {columns} FROM exported)
             GROUP BY user_id HAVING count(*) = 1) THEN 'same'
         ELSE 'differs' END"""


EXPORT_AUDIT = f"""
WITH exported AS ({IMPORTED_PROFILES})
SELECT user_id, profile_lines, {_audit_status_expr("tier_counts", TIER_COLUMNS)} AS tier_check,
       {_audit_status_expr("post_counts", "post_count")} AS post_check, ratio_ok
FROM (SELECT user_id, count(*) AS profile_lines,
             bool_and(if(post_count > 0, post_ratio = reputation // post_count, false)) AS ratio_ok
      FROM exported GROUP BY user_id)"""
