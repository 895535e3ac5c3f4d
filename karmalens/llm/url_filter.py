"""Allow or block URLs by the longest matching rule.

Rules are stored in a trie keyed by reversed host labels, then path segments. The trie is broadcast,
so matching a URL takes one traversal and pages are never shuffled. Rule lists too large for one
trie are applied in chunks, and each URL keeps its best match so far.
"""

from collections.abc import Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    lit,
    regexp_extract,
    size,
    split,
    translate,
)
from pyspark.sql.pandas.types import from_arrow_type

from karmalens.llm.portions import iter_hash_chunks, search_indexes_sequentially
from karmalens.session import create_local_df

# Every Python worker holds the trie in memory, at a few hundred bytes per node.
MAX_TRIE_NODES = 2_000_000

_VERDICTS = ("allow", "block")
_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Matches are compared field by field and the greatest wins; "block" sorts after "allow".
_MATCH_TYPE = pa.struct(
    {
        "length": pa.int32(),
        "verdict": pa.string(),
        "host_length": pa.int32(),
        "rule": pa.string(),
    }
)

# Reserved trie keys. Host labels and path segments never contain a slash, so these cannot collide.
_PATHS_KEY = "/paths"
_RULES_KEY = "/rules"


class Rule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[Rule] | DataFrame,
    default: str = "allow",
    trie_nodes: int = MAX_TRIE_NODES,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, best matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path
    continues up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. The rule
    with the longest combined host and path wins; ties go to block rules, then to the longer host.
    If no rule matches, the rule is null and the verdict is ``default``. Rows are evaluated
    independently, so null IDs and duplicate rows are preserved.

    ``rules`` may be a DataFrame with the fields of ``Rule``, in which a null path is treated as
    empty and a null host matches nothing. ``trie_nodes`` sets the size of each broadcast trie and
    does not affect the result.
    """
    _validate_verdict(default)
    if not isinstance(rules, DataFrame):
        rules = create_local_df(
            pages.sparkSession, rules, "verdict string, host string, path string"
        )
    rules = rules.select("verdict", _lower_ascii(col("host")).alias("host"), "path")
    rules = rules.dropna(subset="host").fillna({"path": ""})
    nodes_per_rule = size(split("host", r"\.")) + size(split("path", "/")) + 2
    tries = map(_build_trie, iter_hash_chunks(rules, nodes_per_rule, trie_nodes))

    url = coalesce("url", lit(""))
    parsed = pages.select(
        "page_id",
        _lower_ascii(regexp_extract(url, _HOST_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_PATH_PATTERN, 2).alias("path"),
        lit(None).cast(from_arrow_type(_MATCH_TYPE)).alias("best"),
    )
    matched = search_indexes_sequentially(parsed, tries, _with_best_match)
    verdict = coalesce("best.verdict", lit(default)).alias("verdict")
    return matched.select("page_id", "host", "path", "best.rule", verdict)


def _with_best_match(parsed: DataFrame, trie: Broadcast) -> DataFrame:
    @arrow_udf(from_arrow_type(_MATCH_TYPE))
    def find_best_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        return pa.array(
            [max(_find_matching_rules(trie.value, *url), default=None) for url in urls],
            _MATCH_TYPE,
        )

    return parsed.withColumn("best", greatest("best", find_best_match("host", "path")))


def _build_trie(rules: Sequence[tuple[str, str, str]]) -> dict:
    """Build a nested-dict trie, storing each rule's last path segment as a prefix to match."""
    root: dict = {}
    for verdict, host, path in rules:
        _validate_verdict(verdict)
        *segments, prefix = path.split("/")
        node = root
        for key in (
            *reversed(host.split(".")),
            _PATHS_KEY,
            *segments,
            _RULES_KEY,
            len(prefix),
        ):
            node = node.setdefault(key, {})
        node.setdefault(prefix, []).append(
            (len(host + path), verdict, len(host), host + path)
        )
    return root


def _find_matching_rules(
    root: dict, host: str, path: str
) -> Iterator[tuple[int, str, int, str]]:
    segments = path.split("/")
    host_node = root
    for label in reversed(host.split(".")):
        if (host_node := host_node.get(label)) is None:
            return
        path_node = host_node.get(_PATHS_KEY)
        for segment in segments:
            if path_node is None:
                break
            for length, rules_by_prefix in path_node.get(_RULES_KEY, {}).items():
                yield from rules_by_prefix.get(segment[:length], ())
            path_node = path_node.get(segment)


def _validate_verdict(verdict: str) -> None:
    if verdict not in _VERDICTS:
        raise ValueError(f"a verdict must be one of {_VERDICTS}, not {verdict!r}")


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
