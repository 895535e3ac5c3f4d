"""Format conversations as training text with a loss mask.

A template defines a finite-state machine whose states are the roles. Each turn is a transition
that is validated against the template and emits the segments of its target state. Turns are
processed in parallel chunks, so no single task has to format an entire conversation.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    expr,
    lag,
    lit,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    struct,
    url_encode,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

START_STATE = None
TURNS_PER_CHUNK = 256

_UNKNOWN_ROLE = "@"
_SUMMARY_BATCH_SIZE = 4096
_SUMMARY_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "in_order": pa.bool_(),
    }
)


class Role(NamedTuple):
    """A role's label, its allowed previous states, and whether its text counts toward the loss."""

    label: str
    follows: tuple[str | None, ...]
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``opening``, the role label, ``separator``, the text and ``closing``.

    Text is escaped by doubling backslashes and inserting a backslash after the first character of
    any opening or closing delimiter. This prevents message content from injecting a turn boundary.
    """

    roles: Mapping[str, Role]
    opening: str
    separator: str
    closing: str
    loss_on_closing: bool = False

    def __post_init__(self) -> None:
        if any(
            len(delim.strip()) < 2 or "\\" in delim
            for delim in (self.opening, self.closing)
        ):
            raise ValueError(
                "opening and closing need two visible characters and no backslash"
            )
        if any(
            self.closing.startswith(self.closing[i:])
            for i in range(1, len(self.closing))
        ):
            raise ValueError("the closing must not end with its own beginning")
        if not re.match(r"[^\w@%+*.-]", self.separator):
            raise ValueError(
                "the separator must start with a character that no label can hold"
            )
        labels = {
            role.label
            for role in self.roles.values()
            if re.fullmatch(r"\w+", role.label)
        }
        if len(labels) < len(self.roles):
            raise ValueError("labels must be single words and differ from each other")

    def escape(self, text: Column) -> Column:
        """Escape backslashes and turn delimiters in the text."""
        delimiters = (self.opening.strip(), self.closing.strip())
        pattern = "|".join(
            f"(?<=\\Q{delim[0]}\\E)(?=\\Q{delim[1:]}\\E)" for delim in delimiters
        )
        return regexp_replace(replace(text, lit("\\"), lit("\\\\")), pattern, r"\\")

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse ``escape``."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def parse(self, formatted: str) -> tuple[list[tuple[str, str]], str]:
        """Parse formatted text into complete ``(role, text)`` turns and the unparsed remainder."""
        label_to_name = {role.label: name for name, role in self.roles.items()}
        *complete_turns, remainder = formatted.split(self.closing)
        turns = []
        for turn in complete_turns:
            label, _, text = turn.removeprefix(self.opening).partition(self.separator)
            name = (
                unquote_plus(label[1:])
                if label.startswith(_UNKNOWN_ROLE)
                else label_to_name[label]
            )
            turns.append((name, self.unescape(text)))
        return turns, remainder


ROLE_HEADER_TEMPLATE = ChatTemplate(
    roles={
        "system": Role("System", follows=(START_STATE,)),
        "user": Role("User", follows=(START_STATE, "system", "assistant")),
        "assistant": Role("Assistant", follows=("user", "tool"), loss=True),
        "tool": Role("Tool", follows=("assistant", "tool")),
    },
    opening="### ",
    separator=": ",
    closing="</turn>\n",
)


def format_chats(
    turns_df: DataFrame, template: ChatTemplate = ROLE_HEADER_TEMPLATE
) -> DataFrame:
    """Expand each row of ``conv_id``, ``turn``, ``role`` and ``text`` into three segments.

    Returns ``conv_id``, zero-based ``position``, ``text``, ``loss`` and ``in_order``. Concatenating
    the texts by position gives the formatted conversation. A turn with an invalid transition is
    still emitted, with ``in_order`` false, and the state machine continues from its role.

    Rows are ordered by turn (nulls last), role and text; duplicate rows are kept as separate turns.
    Null roles and texts are treated as empty, and rows with a null id form one conversation. An
    unknown role is URL-encoded with an ``@`` prefix and always has ``in_order`` false.
    """
    role = col("role")
    label = concat(lit(_UNKNOWN_ROLE), url_encode(role))
    is_allowed = has_loss = lit(False)
    for name, state in template.roles.items():
        label = when(role == name, state.label).otherwise(label)
        has_loss |= (role == name) & lit(state.loss)
        for prev_state in state.follows:
            is_allowed |= (role == name) & col("state").eqNullSafe(prev_state)

    def build_segment(text: Column, loss: Column) -> Column:
        return struct(text.alias("text"), loss.alias("loss"))

    segments = array(
        build_segment(
            concat(lit(template.opening), label, lit(template.separator)), lit(False)
        ),
        build_segment(template.escape(col("text")), has_loss),
        build_segment(lit(template.closing), has_loss & lit(template.loss_on_closing)),
    )
    exploded_df = _add_turn_states(turns_df).select(
        "conv_id",
        "index",
        is_allowed.alias("in_order"),
        posexplode(segments).alias("part", "it"),
    )
    position = (col("index") * 3 + col("part")).alias("position")
    return exploded_df.select("conv_id", position, "it.text", "it.loss", "in_order")


def summarize_formatted_chats(
    segments_df: DataFrame, template: ChatTemplate = ROLE_HEADER_TEMPLATE
) -> DataFrame:
    """Parse and summarize each formatted conversation so it can be audited against its source.

    ``turns_sha256`` hashes the role and text of every parsed turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss mask. Hashing is
    sequential, so a single task reads each conversation, but it buffers only one turn at a time.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        summaries = (
            _summarize_conversation(*group, template)
            for group in groupby(rows, itemgetter(0))
        )
        while summary_batch := list(islice(summaries, _SUMMARY_BATCH_SIZE)):
            yield pa.record_batch([*map(list, zip(*summary_batch))], _SUMMARY_SCHEMA)

    sorted_df = segments_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    projected_df = sorted_df.select("conv_id", "text", "loss", "in_order")
    return projected_df.mapInArrow(
        summarize_partition, from_arrow_schema(_SUMMARY_SCHEMA)
    )


def _add_turn_states(turns_df: DataFrame) -> DataFrame:
    """Add each turn's ``index`` within its conversation and the ``state`` preceding it."""
    chunked_df = turns_df.select(
        "conv_id",
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
        struct("conv_id", expr(f"turn div {TURNS_PER_CHUNK} AS number")).alias(
            "stretch"
        ),
    )
    chunk_stats_df = (
        chunked_df.select("stretch", "turn", "role")
        .groupBy("stretch")
        .agg(
            count("*").alias("turns"),
            F.max(struct("turn", "role"))["role"].alias("last_role"),
        )
    )
    conv_window = Window.partitionBy("stretch.conv_id").orderBy(
        asc_nulls_last("stretch.number")
    )
    entry_states_df = chunk_stats_df.select(
        "stretch",
        lag("last_role").over(conv_window).alias("entry_state"),
        (F.sum("turns").over(conv_window) - col("turns")).alias("earlier_turns"),
    )
    chunk_window = Window.partitionBy("stretch").orderBy("turn", "role", "text")
    return chunked_df.join(entry_states_df, "stretch").withColumns(
        {
            "index": col("earlier_turns") + row_number().over(chunk_window) - 1,
            "state": coalesce(lag("role").over(chunk_window), "entry_state"),
        }
    )


def _summarize_conversation(
    conv_id: int | None, segments: Iterable[tuple], template: ChatTemplate
) -> tuple:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    buffer, all_in_order = "", True
    for _, text, loss, in_order in segments:
        formatted_chars += len(text)
        all_in_order &= in_order
        if loss:
            loss_text = template.unescape(text)
            loss_chars += len(loss_text)
            loss_digest.update(loss_text.encode())
        parsed_turns, buffer = template.parse(buffer + text)
        for role, content in parsed_turns:
            n_turns += 1
            turns_digest.update(f"{role}\n{content}\n".encode())
    turns_hex = turns_digest.hexdigest()
    loss_hex = loss_digest.hexdigest()
    return (
        conv_id,
        n_turns,
        turns_hex,
        loss_chars,
        loss_hex,
        formatted_chars,
        all_in_order,
    )
