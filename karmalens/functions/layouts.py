"""The ``(key,value)`` text layouts used to exchange stage tables with other programs."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace, rlike, split

from karmalens.schemas import TIER_COLUMNS

TEXT_FIELDS = frozenset({"badge_name"})

_FIELD = re.compile(r"\$(\w+)")
_FIELD_WITH_QUOTES = re.compile(r'("?\$\w+"?)')
_INTEGER = "-?[0-9]++"


@dataclass(frozen=True)
class LineLayout:
    """A line template in which ``$column`` is a placeholder for that column's value."""

    name: str
    template: str

    @property
    def columns(self) -> list[str]:
        """The column names in template order."""
        return _FIELD.findall(self.template)

    def render(self) -> Column:
        """Format a row as a text line. The row must contain the layout's columns."""
        parts = _FIELD.split(self.template)
        return concat(*(part if i % 2 else lit(part) for i, part in enumerate(parts)))

    def fields_in(self, line: Column | str) -> Column:
        """Parse a line into an array of field strings. A non-matching line yields one element.

        A single regex match both validates the line and rewrites it as newline-delimited fields.
        The delimiter is safe because a line cannot contain a newline.
        """
        replacement = "\n".join(f"${{field{i}}}" for i in range(len(self.columns)))
        return split(regexp_replace(line, self._pattern(), replacement), "\n")

    def _pattern(self) -> str:
        parts = _FIELD_WITH_QUOTES.split(self.template)
        body = "".join(
            _build_field_pattern(part, i // 2) if i % 2 else re.escape(part)
            for i, part in enumerate(parts)
        )
        return rf"(?s)\A{body}\z"


def _build_field_pattern(placeholder: str, index: int) -> str:
    column = placeholder.strip('"$')
    value_pattern = f"(?<field{index}>{'.*' if column in TEXT_FIELDS else _INTEGER})"
    if not placeholder.startswith('"'):
        return value_pattern
    if column in TIER_COLUMNS:
        # Legacy exports leave tier counts unquoted for users with a single award.
        return rf'(?<quote{index}>"?){value_pattern}\k<quote{index}>'
    return f'"{value_pattern}"'


# These templates must match the exchange formats exactly. Downstream readers expect the space
# before the comma in name_counts and the unbalanced parenthesis in user_badges_posts.
_USER_TEMPLATE = 'Reputation="$reputation" UpVotes="$up_votes" DownVotes="$down_votes"'
_TIERS_TEMPLATE = (
    'Questions={Bronze="$q_bronze" Silver="$q_silver" Gold="$q_gold"} '
    'Answers={Bronze="$a_bronze" Silver="$a_silver" Gold="$a_gold"}'
)
NAME_COUNTS = LineLayout(
    "name_counts", '(UserId="$user_id" Name="$badge_name" ,$award_count)'
)
TIER_COUNTS = LineLayout("tier_counts", f'(UserId="$user_id",{_TIERS_TEMPLATE})')
TIER_WORDS = LineLayout(
    "tier_words",
    '(UserId="$user_id",Questions Bronze $q_bronze Questions Silver $q_silver '
    "Questions Gold $q_gold Answers Bronze $a_bronze Answers Silver $a_silver "
    "Answers Gold $a_gold)",
)
POST_COUNTS = LineLayout("post_counts", '(UserId="$user_id",PostCount="$post_count")')
USER_BADGES = LineLayout(
    "user_badges", f'(UserId="$user_id",({_USER_TEMPLATE},{_TIERS_TEMPLATE}))'
)
USER_BADGES_POSTS = LineLayout(
    "user_badges_posts",
    f'(UserId="$user_id",(({_USER_TEMPLATE} {_TIERS_TEMPLATE},PostCount="$post_count"))',
)
PROFILES = LineLayout(
    "profiles",
    f'(UserId="$user_id",{_USER_TEMPLATE} {_TIERS_TEMPLATE} PostCount="$post_count" PostRatio="$post_ratio")',
)
DESCRIPTION = LineLayout(
    "description",
    "UserId=$user_id, Reputation=$reputation PostCount=$post_count PostRatio=$post_ratio "
    "UpVotes=$up_votes DownVotes=$down_votes "
    "Questions={Bronze=$q_bronze Silver=$q_silver Gold=$q_gold} "
    "Answers={Bronze=$a_bronze Silver=$a_silver Gold=$a_gold}",
)

# Keys that legacy exports use in place of a user ID to store totals of invalid records.
SENTINEL_KEYS = ("UserId=BASECASE", "AccountId Missing", 'UserId=""', "NoQA", "0nope")

STAGE_LAYOUTS = {
    layout.name: layout
    for layout in (
        NAME_COUNTS,
        TIER_COUNTS,
        TIER_WORDS,
        POST_COUNTS,
        USER_BADGES,
        USER_BADGES_POSTS,
        PROFILES,
    )
}


def is_sentinel(line: Column | str) -> Column:
    """Check whether a line has a sentinel key."""
    keys_pattern = "|".join(re.escape(key) for key in SENTINEL_KEYS)
    return rlike(line, lit(rf"\A\((?:{keys_pattern}),"))
