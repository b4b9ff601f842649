"""Secrets in texts: known key formats, and strings that look random.

``KNOWN`` finds three formats: values assigned to a password-like name, access keys and
long hexadecimal strings. To these the scan adds runs of characters that look random:
for each character class in ``CLASSES`` a window moves over the class's longer runs, its
character counts kept up to date step by step, and the parts where the window's Shannon
entropy reaches the class's threshold become spans of kind ``entropy``. Strings on the
allow list, and parts that known formats cover from end to end, are left out; a part that
reaches beyond them is listed whole, so these spans may overlap.

Spans are in code points, the end exclusive. A null text counts as empty and has no spans.
Rows are scanned one by one, whole, whatever their length; repeated rows stay. Only the id
and text columns are read, so other columns may have any name.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names whose assigned values are secrets. A value counts from 12 characters on.
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ASSIGNED_HINTS = ("passw", "secret", "token", "apikey", "api_key")
MIN_VALUE = 12
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")
SPANS = "array<struct<kind:string,start:int,end:int>>"


class CharacterClass(NamedTuple):
    runs: re.Pattern
    needed: tuple[re.Pattern, ...]
    window: int
    bits: float


#: Ordinary words stay below these thresholds: a run needs letters and digits mixed.
CLASSES = (
    CharacterClass(re.compile(r"[0-9A-F]{24,}"), (re.compile("[0-9]"), re.compile("[A-F]")), 24, 3.2),
    CharacterClass(re.compile(r"[A-Za-z0-9+/_=-]{20,}"), (re.compile("[0-9]"),), 20, 3.8),
)

#: Random by nature, yet public: UUIDs, and names of files, pages or packages with words in them.
ALLOWED = (
    re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),
    re.compile(r"/?([a-z]+|[0-9]+)([/_=+-]+([a-z]+|[0-9]+))*/?"),
)

_C_LOG_C = [0.0] + [c * math.log2(c) for c in range(1, 65)]


def random_parts(run: str, window: int, bits: float) -> Iterator[tuple[int, int]]:
    """The parts of ``run`` that windows of at least ``bits`` of entropy cover."""
    counts: dict[str, int] = {}
    total = 0.0  # of c * log2(c) over the window's character counts c
    most = window * (math.log2(window) - bits)
    begin = end = None
    for i, ch in enumerate(run):
        c = counts.get(ch, 0)
        counts[ch] = c + 1
        total += _C_LOG_C[c + 1] - _C_LOG_C[c]
        if i >= window:
            c = counts[run[i - window]]
            counts[run[i - window]] = c - 1
            total -= _C_LOG_C[c] - _C_LOG_C[c - 1]
        if i >= window - 1 and total <= most:
            start = i - window + 1
            if end is not None and start > end:
                yield begin, end
                begin = None
            begin, end = (start if begin is None else begin), i + 1
    if begin is not None:
        yield begin, end


def joined(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same stretches in order, with those that overlap or touch made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], end)
        else:
            out.append((start, end))
    return out


def find_secrets(text: str, allowed: tuple[re.Pattern, ...] = ALLOWED) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then in the order of ``KINDS``."""
    spans = [("hex", *m.span()) for m in HEX.finditer(text)]
    spans += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    lowered = text.lower()
    if any(hint in lowered for hint in ASSIGNED_HINTS):
        spans += [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= MIN_VALUE]
    random = []
    for runs, needed, window, bits in CLASSES:
        for m in runs.finditer(text):
            if all(n.search(m[0]) for n in needed) and not any(a.fullmatch(m[0]) for a in allowed):
                random += [(m.start() + start, m.start() + end) for start, end in random_parts(m[0], window, bits)]
    if random:
        known = joined(s[1:] for s in spans)
        for start, end in joined(random):
            before = bisect_right(known, start, key=lambda k: k[0])
            if not before or known[before - 1][1] < end:
                spans.append(("entropy", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) for every row."""

    @F.pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t or "")] for t in texts])

    return docs.select(F.col(id_col), scan(F.col(text_col)).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: str, mark: str = "[SECRET]") -> str:
    """The text with every secret replaced by ``mark``; secrets that overlap are replaced as one."""
    out, done = [], 0
    for _, start, end in find_secrets(text):
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join(out) + text[done:]


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns with the secrets in ``text_col`` replaced; null texts stay null."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: t if t is None else redact(t))

    return docs.withColumn(text_col, clean(F.col(text_col)))
