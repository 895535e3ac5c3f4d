"""DuckDB SQL for the expected results of the dump queries."""

from karmalens.queries import shared_sql as shared


def _text(name: str) -> str:
    return f"""regexp_extract_all(record, '[ \\t]{name}="([^"]*)"', 1)[1]"""


def _as_number(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


def _numeric_attribute(name: str) -> str:
    return _as_number(_text(name))


def _decoded_attribute(name: str) -> str:
    """Build SQL that decodes an attribute's XML entities.

    Splits on ``&amp;``, decodes each part and rejoins with ``&`` to avoid double decoding.
    """
    decode_expr = "piece"
    for entity, code in zip("lt gt quot apos #xA #xD #x9".split(), b"<>\"'\n\r\t"):
        decode_expr = f"replace({decode_expr}, '&{entity};', chr({code}))"
    parts_expr = f"list_transform(string_split({_text(name)}, '&amp;'), lambda piece: {decode_expr})"
    return f"array_to_string({parts_expr}, '&')"


def _scan(*dumps: str) -> str:
    lines_sql = " UNION ALL ".join(
        f"SELECT '{dump}' AS dump, * FROM {dump}_dump" for dump in dumps
    )
    return f"""
    SELECT dump, file_name, line_id, len(found) > 0 AS is_row,
           unnest(if(len(found) > 0, range(1, len(found) + 1), [0]))::INT AS record_no,
           unnest(if(len(found) > 0, found, [line_text])) AS record
    FROM (SELECT *, regexp_extract_all(line_text, '<row[ \\t](?:[^>"]|"[^"]*")*>') AS found
          FROM ({lines_sql}))"""


_RECORDS = _scan("users", "posts", "badges")
_USER_ATTRIBUTES = ("Id", "Reputation", "UpVotes", "DownVotes")

SCANNED_RECORDS = f"SELECT dump, line_id, record_no, record, is_row FROM ({_RECORDS})"

REJECT_REASONS = f"""
SELECT dump, line_id, record_no,
       CASE WHEN NOT is_row THEN 'not_a_row'
            WHEN list_count(texts) < len(texts) THEN 'missing_attribute'
            WHEN dump = 'badges' AND {_text("Name")} IS NULL THEN 'missing_attribute'
            WHEN list_count(list_transform(texts, lambda text: {_as_number("text")})) < len(texts)
                THEN 'bad_number'
       END AS reject_reason
FROM (SELECT *, CASE dump WHEN 'users' THEN [{", ".join(map(_text, _USER_ATTRIBUTES))}]
                          WHEN 'posts' THEN [{_text("OwnerUserId")}]
                          ELSE [{_text("UserId")}] END AS texts
      FROM ({_RECORDS}))"""

REJECT_COUNTS = f"""
SELECT dump, reject_reason, count(*) AS record_count
FROM ({REJECT_REASONS}) WHERE reject_reason IS NOT NULL GROUP BY ALL"""

LOADED_USERS = f"""
SELECT * FROM (
    SELECT {_numeric_attribute("Id")} AS user_id, {_numeric_attribute("Reputation")} AS reputation,
           {_numeric_attribute("UpVotes")} AS up_votes, {_numeric_attribute("DownVotes")} AS down_votes
    FROM ({_scan("users")}) WHERE is_row)
WHERE COLUMNS(*) IS NOT NULL"""

LOADED_POSTS = f"""
SELECT {_numeric_attribute("Id")} AS post_id, {_numeric_attribute("OwnerUserId")} AS owner_user_id
FROM ({_scan("posts")}) WHERE is_row"""

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}"

FULL_POSTS = f"""
SELECT post_id, count(*) OVER (PARTITION BY post_id) AS record_count,
       {_numeric_attribute("PostTypeId")} AS post_type, {_numeric_attribute("ParentId")} AS parent_id,
       {_numeric_attribute("OwnerUserId")} AS owner_user_id, {_numeric_attribute("Score")} AS post_score,
       {_numeric_attribute("CommentCount")} AS comment_count,
       CASE WHEN regexp_full_match(created, '{_TIMESTAMP_PATTERN}') AND created >= '0001'
            THEN try_cast(created AS TIMESTAMP) END AS created_at,
       {_decoded_attribute("Title")} AS title, {_decoded_attribute("Body")} AS body
FROM (SELECT *, {_numeric_attribute("Id")} AS post_id, {_text("CreationDate")} AS created
      FROM ({_scan("posts")}) WHERE is_row AND post_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY file_name DESC, record DESC) = 1"""

LOADED_BADGES = f"""
SELECT {_numeric_attribute("Id")} AS award_id, {_numeric_attribute("UserId")} AS user_id, {_text("Name")} AS badge_name
FROM ({_scan("badges")}) WHERE is_row AND user_id IS NOT NULL AND badge_name IS NOT NULL"""

LOADED_CATALOG = f"""
SELECT * FROM (
    SELECT {_numeric_attribute("Id")} AS catalog_id, {_text("Name")} AS badge_name,
           {_numeric_attribute("Type")} AS badge_type, {_numeric_attribute("Colour")} AS colour
    FROM ({_scan("catalog")}) WHERE is_row)
WHERE COLUMNS(*) IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY badge_name ORDER BY catalog_id DESC, colour DESC, badge_type DESC) = 1"""

ENRICHED_BADGES = shared.join_badge_catalog(f"({LOADED_BADGES})", f"({LOADED_CATALOG})")

UNPROFILED_USERS = shared.excluded_users(
    f"({LOADED_USERS})", f"({LOADED_POSTS})", ENRICHED_BADGES
)

INFLATED_COUNTS = f"""
SELECT user_id, count(*) FILTER (kind IS NULL) AS post_count,
       count(post_id) - count(DISTINCT post_id) AS surplus_posts, count(kind) AS scored_count,
       count(award_id) - count(DISTINCT award_id) AS surplus_awards
FROM (SELECT post_id, owner_user_id AS user_id FROM ({LOADED_POSTS})
      UNION ALL BY NAME SELECT * FROM ({ENRICHED_BADGES}) WHERE is_scored)
WHERE user_id IS NOT NULL GROUP BY user_id HAVING surplus_posts + surplus_awards > 0"""

_ATTRIBUTE_PATTERN = """'[ \\t]([A-Za-z0-9_]+)="([^"]*)"'"""

ATTRIBUTE_PROFILE = f"""
WITH records AS (
    SELECT *, count(*) OVER (PARTITION BY dump, file_name) AS in_file,
           regexp_extract_all(record, {_ATTRIBUTE_PATTERN}, 1) AS names,
           regexp_extract_all(record, {_ATTRIBUTE_PATTERN}, 2) AS texts
    FROM ({_RECORDS}) WHERE is_row),
firsts AS (
    SELECT *, texts[list_position(names, attribute)] AS text
    FROM (SELECT *, unnest(list_distinct(names)) AS attribute FROM records))
SELECT dump, file_name, attribute, count(*) AS record_count,
       any_value(in_file) - count(*) AS missing_count,
       count({_as_number("text")}) AS number_count, max(length(text))::INT AS max_length
FROM firsts GROUP BY ALL"""

DUPLICATE_IDS = f"""
SELECT dump, {_numeric_attribute("Id")} AS record_id, count(*) AS record_count,
       count(DISTINCT record) AS version_count, count(DISTINCT file_name) AS file_count,
       min(line_id) AS first_line_id
FROM ({_RECORDS}) WHERE is_row AND record_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""
