"""Byte-level BPE: token ids of whole texts and back, as a reduction over a tree of halves.

A vocabulary ranks byte strings. A text is first cut into matches of a split pattern (words, numbers,
signs, white space), and tokens never cross a match. A match that is a token itself stays whole. In any
other, neighbouring parts whose union has the lowest rank merge, leftmost first, until none can.

That result is built from halves. A match is halved until its parts are short, each part is encoded, and
neighbours are joined on the way up. Only the tokens around the joint can change: a window around it is
encoded anew and doubled on either side until its outer tokens stay apart from those outside. This is a proof, not
a guess: a sequence of tokens is what BPE gives for its bytes if every two neighbours, encoded on their
own, stay as they are, since then no merge can ever cross a border between them. So joining is associative,
however a text is halved. Above the matches, and for decoding, joining is concatenation.

Halving at powers of two keeps the halves of periodic strings in step, so that windows stay short, and a
match of a million letters takes about as long as many short ones.

Ids are held as binary columns of little-endian unsigned 32-bit numbers, the form of token files. A null
text counts as empty and has no ids. Rows are encoded one by one, whole; repeated rows stay, and an empty
table gives an empty result. Only the named columns are read, so other columns may have any name.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cuts a text into words with the space before them, numbers, signs, white space and English endings.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MATCH = regex.compile(SPLIT_PATTERN)
#: A space before anything but white space always begins a match, whatever is around it.
WORD_BEGIN = re.compile(r" (?=\S)")
#: Bytes of a part that isn't halved further.
SHORT = 8
#: Bytes up to which looking through all pairs is quicker than keeping them in a heap.
FEW = 64
NEVER = 1 << 62
#: Short parts, and pairs of tokens, that a worker remembers with their joined tokens.
JOINED = 60_000
#: Stretches between spaces that a worker remembers with their ids: 50 to 80 MB.
REMEMBERED = 300_000
#: Tokens decoded at a time; the pieces are then joined.
DECODED = 100_000
#: Bytes of results that a worker holds before it passes them on.
HELD = 1 << 20


def read_ranks(lines: list[str]) -> dict[bytes, int]:
    """The vocabulary from lines that hold a token in base 64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, filter(None, map(str.strip, lines)))}


def merge_few(data: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """As ``merge``, quicker for a few bytes."""
    parts = [data[i : i + 1] for i in range(len(data))]
    near = [ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
    while near and (lowest := min(near)) < NEVER:
        i = near.index(lowest)
        parts[i] += parts.pop(i + 1)
        near.pop(i)
        if i < len(near):
            near[i] = ranks.get(parts[i] + parts[i + 1], NEVER)
        if i:
            near[i - 1] = ranks.get(parts[i - 1] + parts[i], NEVER)
    return parts


def merge(data: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The tokens of ``data`` from its single bytes on: the pair of lowest rank merges first, then the leftmost."""
    n = len(data)
    if n <= FEW:
        return merge_few(data, ranks)
    ends = list(range(1, n + 1))  # of the part that begins at each place
    before = list(range(-1, n))
    pairs = [(ranks[pair], i, i + 2) for i in range(n - 1) if (pair := data[i : i + 2]) in ranks]
    heapq.heapify(pairs)
    while pairs:
        _, start, end = heapq.heappop(pairs)
        middle = ends[start]
        if not start < middle < end or ends[middle] != end:
            continue  # one of the two has merged with another since
        ends[start], ends[middle] = end, 0
        if end < n:
            before[end] = start
            if (union := data[start : ends[end]]) in ranks:
                heapq.heappush(pairs, (ranks[union], start, ends[end]))
        if start and (union := data[before[start] : end]) in ranks:
            heapq.heappush(pairs, (ranks[union], before[start], end))
    tokens, at = [], 0
    while at < n:
        tokens.append(data[at : ends[at]])
        at = ends[at]
    return tokens


class Encoder(dict):
    """Ids, as bytes, of stretches of text with a space before them, which is left out of the key."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.ids = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.short = lru_cache(JOINED)(lambda data: merge(data, ranks))
        self.pair = lru_cache(JOINED)(lambda a, b: merge(a + b, ranks))

    def apart(self, a: bytes, b: bytes) -> bool:
        """Whether two tokens stay as they are beside each other."""
        return self.pair(a, b) == [a, b]

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """The tokens of two neighbouring stretches together."""
        tokens, back, on = self.pair(left[-1], right[0]), 1, 1
        while True:
            open_left = back < len(left) and not self.apart(left[-back - 1], tokens[0])
            open_right = on < len(right) and not self.apart(tokens[-1], right[on])
            if not (open_left or open_right):
                return left[:-back] + tokens + right[on:]
            back, on = back << open_left, on << open_right
            tokens = merge(b"".join(left[-back:] + right[:on]), self.ranks)

    def tokens(self, data: bytes) -> list[bytes]:
        """The tokens of a stretch of bytes, from those of its halves."""
        if len(data) <= SHORT:
            return self.short(data)
        half = 1 << (len(data) - 1).bit_length() - 1
        return self.join(self.tokens(data[:half]), self.tokens(data[half:]))

    def match_ids(self, match: str) -> bytes:
        data = match.encode()
        return self.ids.get(data) or b"".join(map(self.ids.__getitem__, self.tokens(data)))

    def __missing__(self, stretch: str) -> bytes:
        matches = MATCH.findall(" " + stretch)
        if len(matches) == 1:
            ids = self.match_ids(matches[0])
        else:
            ids = b"".join([self[m[1:]] if m[0] == " " and len(m) > 1 else self.match_ids(m) for m in matches])
        if len(self) < REMEMBERED:
            self[stretch] = ids
        return ids

    def encode(self, text: str) -> bytes:
        first, *others = WORD_BEGIN.split(text)
        return b"".join(map(self.match_ids, MATCH.findall(first))) + b"".join(map(self.__getitem__, others))


def decode(ids: bytes | pa.Buffer, tokens: list[bytes]) -> bytes:
    """The bytes of all tokens in turn; ``tokens`` has the byte string of each id."""
    numbers = np.frombuffer(ids, "<u4")
    return b"".join(b"".join(map(tokens.__getitem__, numbers[i : i + DECODED].tolist())) for i in range(0, len(numbers), DECODED))


def passed_on(results: Iterable[bytes | None]) -> Iterator[pa.Array]:
    """The results in arrays of about ``HELD`` bytes, so that a worker never holds those of all its rows at once."""
    held, size = [], 0
    for result in results:
        held.append(result)
        size += len(result or b"")
        if size >= HELD:
            yield pa.array(held, pa.binary())
            held, size = [], 0
    if held:
        yield pa.array(held, pa.binary())


def vocabulary(docs: DataFrame, path: str):
    """The file's lines, shared with all tasks; a vocabulary has a fixed size, about 1 MB."""
    return docs.sparkSession.sparkContext.broadcast([row[0] for row in docs.sparkSession.read.text(path).collect()])


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, token_ids) for every row."""
    lines = vocabulary(docs, ranks_path)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(read_ranks(lines.value))
        for texts in batches:
            yield from passed_on(encoder.encode(text.as_py() or "") for text in texts)

    return docs.select(F.col(id_col), encode(F.col(text_col)).alias("token_ids"))


def decoded(docs: DataFrame, ranks_path: str, ids_col: str = "token_ids") -> Column:
    """A column with the bytes that a column of ids stands for; null ids give null."""
    lines = vocabulary(docs, ranks_path)

    @F.arrow_udf("binary")
    def decode_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranks = read_ranks(lines.value)
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        for column in batches:
            yield from passed_on(decode(ids.as_buffer(), tokens) if ids.is_valid else None for ids in column)

    return decode_all(F.col(ids_col))
