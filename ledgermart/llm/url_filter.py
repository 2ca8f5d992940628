"""URL allowlist and blocklist matching using a broadcast trie of host labels and path segments.

A lookup traverses the host labels from right to left, then the path segments under each matching
host that has rules. Lookup cost depends on the URL length rather than the number of rules, and the
pages are never shuffled.
"""

import re
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermart.llm.groups import unpack_row
from ledgermart.llm.tasks import map_chunks
from ledgermart.session import BROADCAST_BYTES, get_setting

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_USERINFO_AND_PORT = r"(?s)^.*@|\.?(:\d*)?\z"
_FULL_SEGMENT = re.compile(r"[^/]*/")
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_MATCH = pa.struct([("rule", pa.string()), ("verdict", pa.string())])

# Trie nodes are dicts keyed by host label or path segment, plus two sentinel keys: _PATHS holds a
# host's path trie, and _ENDINGS holds the rules whose prefix ends within the next path segment.
_PATHS, _ENDINGS = 0, 1


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""


def apply_url_rules(
    pages: DataFrame,
    rules: Iterable[Rule],
    url_column: str = "url",
    *,
    default: str = ALLOW,
    bare_host: bool = True,
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` (its host and path, or null) and ``verdict``.

    The host follows the first ``://`` and is lowercased (ASCII only). ``bare_host`` strips the
    userinfo, port and trailing dot, which could otherwise bypass a rule. The path ends before ``?``
    or ``#``. A null URL, or one without ``://``, gets an empty host and path and the ``default``.

    The longest matching rule wins, with ties broken by longer host, then block over allow. Rows are
    evaluated independently, including duplicates. The total rule text must fit the broadcast limit.
    """
    spark, rules = pages.sparkSession, list(rules)
    if {default, *(rule.verdict for rule in rules)} - {ALLOW, BLOCK}:
        raise ValueError(f"A verdict is either {ALLOW} or {BLOCK}.")
    size_bytes = sum(len(f"{rule.host}{rule.path}".encode()) for rule in rules)
    if size_bytes > get_setting(spark, BROADCAST_BYTES):
        raise ValueError(
            f"The rules take {size_bytes} bytes, which is more than {BROADCAST_BYTES}."
        )
    trie = spark.sparkContext.broadcast(_build_trie(rules))

    def match_urls(urls: pa.Array) -> pa.Array:
        best_matches = (
            max(_iter_matching_rules(trie.value, url), default=None)
            for url in urls.to_pylist()
        )
        return pa.array((match and match[1:] for match in best_matches), _MATCH)

    host, path = _host_and_path(url_column, bare_host)
    parsed_df = pages.select(
        F.struct("*").alias("row"), host.alias("host"), path.alias("path")
    )
    match = map_chunks(
        F.concat("host", "path"), match_urls, "rule string, verdict string"
    )
    return unpack_row(
        parsed_df.withColumn("match", match),
        host="host",
        path="path",
        rule="match.rule",
        verdict=F.coalesce("match.verdict", F.lit(default)),
    )


def _host_and_path(url_column: str, bare_host: bool) -> tuple[Column, Column]:
    url = F.coalesce(url_column, F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    if bare_host:
        host = F.regexp_replace(host, _USERINFO_AND_PORT, "")
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _build_trie(rules: list[Rule]) -> dict:
    root: dict = {}
    for verdict, host, path in rules:
        if not host or "/" in host or path[:1] not in ("", "/"):
            raise ValueError(f"{host!r} and {path!r} are not a host and a path.")
        host, node = host.translate(_LOWER_CASE), root
        for key in (*reversed(host.split(".")), _PATHS, *_FULL_SEGMENT.findall(path)):
            node = node.setdefault(key, {})
        segment_prefix = path.rpartition("/")[2]
        rules_by_prefix = node.setdefault(_ENDINGS, {}).setdefault(
            len(segment_prefix), {}
        )
        match = ((len(host + path), len(host), verdict == BLOCK), host + path, verdict)
        rules_by_prefix[segment_prefix] = max(
            match, rules_by_prefix.get(segment_prefix, match)
        )
    return root


def _iter_matching_rules(node: dict, host_and_path: str) -> Iterator[tuple]:
    """Yield ``(precedence, rule, verdict)`` for every rule matching the concatenated host and path."""
    host, slash, relative_path = host_and_path.partition("/")
    for label in reversed(host.split(".")):
        if (node := node.get(label)) is None:
            return
        if _PATHS in node:
            yield from _iter_path_matches(
                node[_PATHS], (slash + relative_path).split("/")
            )


def _iter_path_matches(node: dict, segments: list[str]) -> Iterator[tuple]:
    for segment in segments:
        for prefix_length, rules_by_prefix in node.get(_ENDINGS, {}).items():
            if segment[:prefix_length] in rules_by_prefix:
                yield rules_by_prefix[segment[:prefix_length]]
        if (node := node.get(segment + "/")) is None:
            return
