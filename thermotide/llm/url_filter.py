"""Allow or block URLs by looking up the longest matching rule in a broadcast trie.

A rule consists of a host and a path prefix. It matches URLs on that host or any subdomain whose path
starts with the prefix. The trie is keyed by the host labels in reverse order, then the path segments.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotide.llm.batches import apply_in_batches, broadcast
from thermotide.llm.columns import text_or_empty, expand_struct
from thermotide.operators.joins import lookup_join

# Memory limit for the broadcast trie in each Python worker, and the estimated size of one node.
TRIE_BYTES = 256 * 1024**2
_NODE_BYTES = 300

_VERDICTS = ("allow", "block")
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class RuleTrie:
    """Trie of URL rules, stored as nested dictionaries.

    Path segment keys end in a slash and host labels never contain one, so they cannot collide. Each
    rule is stored under ``None`` at its last complete segment, keyed by the remaining path suffix.
    """

    def __init__(self, rules: Iterable[tuple[str, str, str]]) -> None:
        self._root: dict = {}
        self._longest_rest = 0
        for host, path, verdict in rules:
            *segments, suffix = path.split("/")
            node = self._root
            for key in (
                *reversed(host.split(".")),
                *(segment + "/" for segment in segments),
            ):
                node = node.setdefault(key, {})
            node.setdefault(None, {})[suffix] = (
                len(host + path),
                len(host),
                host + path,
                verdict,
            )
            self._longest_rest = max(self._longest_rest, len(suffix))

    def longest_match(self, host: str, path: str) -> tuple[str | None, str | None]:
        """Return the longest matching rule and its verdict, or ``(None, None)`` if none matches."""
        return max(self._matches(host, path), default=(0, 0, None, None))[2:]

    def _matches(self, host: str, path: str) -> Iterator[tuple[int, int, str, str]]:
        segments, host_node = path.split("/"), self._root
        for label in reversed(host.split(".")):
            node = host_node = host_node.get(label)
            if host_node is None:
                return
            for segment in segments:
                if rules := node.get(None):
                    ends = range(min(len(segment), self._longest_rest) + 1)
                    yield from (
                        rules[segment[:end]] for end in ends if segment[:end] in rules
                    )
                if (node := node.get(segment + "/")) is None:
                    break


def with_verdicts(
    pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow"
) -> DataFrame:
    """Add or replace ``host``, ``path``, the best matching ``rule`` (or null) and its ``verdict``.

    ``rules`` has columns ``host``, ``path`` and ``verdict`` (allow or block). The longest rule takes
    precedence, with ties broken by the longer host, then block over allow. Unmatched URLs get the
    ``default`` verdict. Rules without a host are ignored, and a null path matches every path.

    The host is parsed from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lower-cased. The path runs from there to the next ``?`` or ``#``. Both are empty if the URL is
    null or has no ``://``. Rows are evaluated independently. Matching falls back to a join if the
    trie would exceed ``TRIE_BYTES``.
    """
    entries = rules.select(
        _lower(text_or_empty("host")).alias("host"),
        text_or_empty("path").alias("path"),
        "verdict",
    ).filter(F.col("host") != "")
    rule = F.concat("host", "path")
    rule_bytes = _NODE_BYTES * (
        F.regexp_count(rule, F.lit("[./]")) + 3
    ) + 2 * F.octet_length(rule)
    is_valid = F.coalesce(F.col("verdict").isin(*_VERDICTS), F.lit(False))
    estimated_bytes, n_invalid = entries.agg(
        F.sum(rule_bytes), F.count_if(~is_valid)
    ).first()
    if n_invalid or default not in _VERDICTS:
        raise ValueError("A verdict must be 'allow' or 'block'.")
    entries = entries.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))

    host, path = (
        F.regexp_extract(text_or_empty(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    parsed_df = expand_struct(
        pages, F.struct(_lower(host).alias("host"), path.alias("path"))
    )
    match_rules = (
        _match_in_trie if (estimated_bytes or 0) <= TRIE_BYTES else _match_by_join
    )
    return match_rules(parsed_df, entries).withColumn(
        "verdict", F.coalesce("verdict", F.lit(default))
    )


def _lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _UPPER.lower())


def _match_in_trie(located: DataFrame, entries: DataFrame) -> DataFrame:
    broadcast_trie = broadcast(located.sparkSession, RuleTrie(entries.collect()))

    def match_batch(urls: pa.Array) -> pa.Array:
        hosts, paths = (column.to_pylist() for column in urls.flatten())
        matches = map(broadcast_trie.value.longest_match, hosts, paths)
        return pa.array(
            matches, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    match = apply_in_batches(
        match_batch, F.struct("host", "path"), "rule string, verdict string"
    )
    return expand_struct(located, match)


def _match_by_join(located: DataFrame, entries: DataFrame) -> DataFrame:
    """Match rules by joining on each URL's host suffixes and path prefixes.

    Equivalent to the trie lookup. URLs are expanded only up to the maximum rule depth.
    """
    labels = F.split("host", r"\.")
    segments = F.split("path", "/")
    max_labels, max_segments = entries.agg(
        F.max(F.size(labels)), F.max(F.size(segments))
    ).first()
    rule = F.concat("host", "path")
    rule_nodes = entries.select(
        labels.alias("labels"),
        F.slice(segments, 1, F.size(segments) - 1).alias("segments"),
        F.col("path").alias("prefix"),
        F.struct(F.length(rule), F.length("host"), rule.alias("rule"), "verdict").alias(
            "match"
        ),
    )

    def explode_depths(parts: Column, max_depth: int) -> Column:
        return F.explode(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(max_depth))))

    url_nodes = (
        located.select("host", "path")
        .distinct()
        .withColumn("height", explode_depths(labels, max_labels))
        .withColumn("depth", explode_depths(segments, max_segments))
        .withColumn("labels", F.slice(labels, -F.col("height"), F.col("height")))
        .withColumn("segments", F.slice(segments, 1, F.col("depth") - 1))
    )
    matches = url_nodes.join(rule_nodes, ["labels", "segments"]).filter(
        F.startswith("path", "prefix")
    )
    best_matches = matches.groupBy("host", "path").agg(F.max("match").alias("match"))
    best_matches = best_matches.select("host", "path", "match.rule", "match.verdict")
    return lookup_join(
        located.drop("rule", "verdict"), best_matches, ["host", "path"], "left"
    )
