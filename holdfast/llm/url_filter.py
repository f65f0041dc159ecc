"""URL allowlist and blocklist matching using a broadcast trie."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import UnusableDataError
from holdfast.llm.frames import sanitize_text, with_arrow_columns
from holdfast.llm.passes import iter_row_blocks, fold_blocks
from holdfast.operators.small_tables import create_local_df
from holdfast.schemas import STRING, build_schema

ALLOW = "allow"
BLOCK = "block"
# Maximum rule text per trie. Each Python worker holds a copy, using up to 40x this much memory.
MAX_TRIE_CHARS = 8 * 2**20

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or any subdomain whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def precedence(self) -> tuple[int, int, bool]:
        """Sort key that prefers the longest rule, then the longest host, then block over allow."""
        return len(self.name), len(self.host), self.verdict == BLOCK


_RULE_SCHEMA = build_schema(**dict.fromkeys(UrlRule._fields, STRING))


def create_rules_df(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Create a DataFrame from rules defined in code."""
    return create_local_df(spark, rules, _RULE_SCHEMA).coalesce(1)


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    return F.translate(
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)


def _highest_precedence_rule(rules: Iterable[UrlRule | None]) -> UrlRule | None:
    return max(filter(None, rules), key=lambda rule: rule.precedence, default=None)


@dataclass(slots=True)
class _Node:
    """A trie node whose edges are host labels or path segments with their trailing slash.

    A rule may end mid-segment, so rules are keyed by the part of their path after the last slash.
    """

    children: dict[str, "_Node"] = field(default_factory=dict)
    rules: dict[str, UrlRule] = field(default_factory=dict)
    tail_lengths: tuple[int, ...] = ()


class RuleTrie:
    """Rules indexed by reversed host labels, then path segments. Lookup is linear in URL length."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]) -> None:
        self._root = _Node()
        for rule in map(UrlRule._make, rules):
            if rule.verdict not in (ALLOW, BLOCK) or not rule.host or "/" in rule.host:
                raise UnusableDataError(
                    f"{rule} needs a host and the verdict {ALLOW} or {BLOCK}"
                )
            self._add(rule._replace(host=rule.host.encode().lower().decode()))

    def _add(self, rule: UrlRule) -> None:
        *segments, tail = rule.path.split("/")
        node = self._root
        for edge in [
            *reversed(rule.host.split(".")),
            *[segment + "/" for segment in segments],
        ]:
            node = node.children.setdefault(edge, _Node())
        node.rules[tail] = _highest_precedence_rule([rule, node.rules.get(tail)])
        node.tail_lengths = tuple({*node.tail_lengths, len(tail)})

    def longest_match(self, host: str, path: str) -> UrlRule | None:
        """Return the matching rule with the highest precedence, or None if no rule matches."""
        return _highest_precedence_rule(self._fitting(host, path))

    def _fitting(self, host: str, path: str) -> Iterator[UrlRule]:
        segments = path.split("/")
        host_node = self._root
        for label in reversed(host.split(".")):
            if (host_node := host_node.children.get(label)) is None:
                return
            node = host_node
            for segment in segments:
                for length in node.tail_lengths:
                    if rule := node.rules.get(segment[:length]):
                        yield rule
                if (node := node.children.get(segment + "/")) is None:
                    break


def _with_best_rule(pages: DataFrame, trie: Broadcast) -> DataFrame:
    """Update each page's ``rule`` if this trie has a match with higher precedence."""

    def match_batch(paths: pa.Array, hosts: pa.Array, current_rules: pa.Array) -> list:
        new_matches = map(
            trie.value.longest_match, hosts.to_pylist(), paths.to_pylist()
        )
        current_matches = (
            rule and UrlRule(**rule) for rule in current_rules.to_pylist()
        )
        return [list(map(_highest_precedence_rule, zip(current_matches, new_matches)))]

    input_cols = [F.col(name) for name in ("path", "host", "rule")]
    return with_arrow_columns(
        pages, input_cols, f"rule {_RULE_SCHEMA.simpleString()}", match_batch
    )


def with_url_verdict(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_trie_chars: int = MAX_TRIE_CHARS,
) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, the best matching ``rule`` and its ``verdict``.

    ``rules`` has the columns of ``UrlRule``; a null path is treated as empty. A rule list too large
    for one trie is split across several. If no rule matches, ``rule`` is null and the verdict is
    ``default``. A null URL, or one without ``://``, has an empty host and path. A port or username
    remains part of the host. There is no shuffle, so data skew across hosts does not affect
    performance.

    All rows are returned, including duplicates. Input columns are preserved unless an added column
    of the same name overwrites them. An empty input produces an empty output.
    """
    url = sanitize_text("url")
    initial_cols = {
        "host": url_host(url),
        "path": url_path(url),
        "rule": F.lit(None).cast(_RULE_SCHEMA),
    }
    clean_rules_df = rules.select(
        *[sanitize_text(name).alias(name) for name in _RULE_SCHEMA.names]
    )
    tries = map(
        RuleTrie,
        iter_row_blocks(
            clean_rules_df, F.length(F.concat("host", "path")), max_trie_chars
        ),
    )
    matched_df = fold_blocks(
        pages.drop("verdict").withColumns(initial_cols), tries, _with_best_rule
    )
    rule_name = F.concat("rule.host", "rule.path")
    verdict = F.coalesce("rule.verdict", F.lit(default))
    return matched_df.withColumns({"rule": rule_name, "verdict": verdict})
