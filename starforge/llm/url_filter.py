"""Allow and block lists for URLs, matched through one trie.

A rule names a host and a path prefix, such as ``example.com`` and ``/en/``. It fits its
host and every subdomain, when the URL's path starts with the rule's path. Of all rules
that fit, the longest (host and path together) decides; of an allow and a block entry for
the same host and path, the block entry decides. URLs that no rule fits get ``default``.

The trie runs over the host's labels from the last to the first, then over the path's
segments, so a lookup costs the length of the URL, however many rules there are. It is
broadcast; ``MAX_RULES`` bounds its size.

A URL that is null or has no ``://`` has an empty host and path and so fits no rule. Rows
are judged one by one: repeated rows stay, and an empty table gives an empty result. Only
the id and URL columns are read, so other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rules in one trie; each takes about 1 KB in every Python worker.
MAX_RULES = 500_000


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


def build_trie(rules: Iterable[Rule]) -> dict:
    """Nested dictionaries; the key None holds the rules that end at a node, by the start of the next segment."""
    root: dict = {}
    for n, rule in enumerate(rules):
        if n >= MAX_RULES:
            raise ValueError(f"more than {MAX_RULES} rules: too many to broadcast")
        *segments, start = rule.path.split("/")
        node = root
        for key in [*reversed(rule.host.split(".")), *("/" + s for s in segments)]:
            node = node.setdefault(key, {})
        ends = node.setdefault(None, {})
        if rule.verdict == "block" or start not in ends:
            ends[start] = (rule.host + rule.path, rule.verdict)
    return root


def longest_rule(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """(rule as text, verdict) of the longest rule that fits."""
    best = None
    segments = path.split("/")
    at_host: dict | None = trie
    for label in reversed(host.split(".")):
        at_host = at_host.get(label)
        if at_host is None:
            break
        node = at_host
        for segment in segments:
            ends = node.get(None)
            if ends:
                for n in range(len(segment), -1, -1):
                    found = ends.get(segment[:n])
                    if found:
                        if best is None or len(found[0]) >= len(best[0]):
                            best = found
                        break
            node = node.get("/" + segment)
            if node is None:
                break
    return best


def judge_urls(pages: DataFrame, rules: Iterable[Rule], id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """(id, host, path, rule, verdict) for every row; ``rule`` is null where none fits."""
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in parts:
            found = [longest_rule(trie.value, h, p) or (None, default) for h, p in zip(hosts, paths)]
            yield pd.DataFrame(found, columns=["rule", "verdict"])

    def part(group: int):
        return F.coalesce(F.regexp_extract(url_col, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))

    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    split = pages.select(F.col(id_col), F.translate(part(1), upper, lower).alias("host"), part(2).alias("path"))
    return split.withColumn("found", judge("host", "path")).select(id_col, "host", "path", "found.rule", "found.verdict")
