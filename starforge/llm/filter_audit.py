"""What quality filters cost, alone and in every order: counts of kept, removed and doubly rejected texts.

``FILTERS`` lists the filters. Four look at a text alone. The fifth rejects a text that another with a
smaller id equals, and needs all texts to meet:

1. A sample of texts gives prefixes, each as long as it takes to tell it from the sample before it, that
   part the texts into ranges. Where many texts begin alike, the whole texts' checksums part a range further.
   The number of these groups grows with the data, so that each fits into memory.
2. Each task judges its texts, and keeps one of those that are equal, the one with the smallest id. The
   others are settled and go on without their text, so a text with a billion copies is sent once per task.
3. Each group's texts go into a compressed trie, whose edges hold stretches of text, with the smallest id
   at the node where a text ends. A text whose node holds a smaller id than its own is a copy.

Every text then is a bit mask of the filters that it fails, and all orders follow from the number of texts
with each mask.

Words are runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
A null text counts as empty, so it equals other null and empty texts. Rows that share an id aren't copies of
each other; a null id counts as larger than all others. An empty table gives an empty result. Only the named
columns are read, so other columns may have any name.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate, permutations
from math import ceil, factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A letter and what fails it; a filter's bit is its place in this list.
FILTERS = {
    "A": "fewer than 200 words",
    "B": "fewer distinct words than half of all words",
    "C": "more than one character in fifty from A to Z",
    "D": "one of the signs # $ % & * |",
    "E": "equal to a text with a smaller id",
}
COPY = 1 << list(FILTERS).index("E")
FEWEST_WORDS = 200
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SIGNS = re.compile(rb"[#$%&*|]")

#: Texts whose beginnings are sampled, about; and characters read of each.
SAMPLE, BEGINNING = 10_000, 1_000
#: Bytes of text that a group holds, about, and that a task compares before it sends them on.
GROUP_BYTES, COMPARED_BYTES = 16 << 20, 32 << 20


def text_failures(text: bytes, n_chars: int) -> int:
    """The bits of the filters that a text fails by itself."""
    words = text.split()  # bytes are parted at ASCII white space only
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return ((len(words) < FEWEST_WORDS) | (100 * len(set(words)) < 50 * len(words)) << 1
            | (100 * capitals > 2 * n_chars) << 2 | (SIGNS.search(text) is not None) << 3)


def common_length(a: bytes, b: bytes, at: int = 0) -> int:
    """How many bytes of ``a`` stand at place ``at`` of ``b``."""
    low, high = 0, len(a)
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if b.startswith(a[:middle], at) else (low, middle - 1)
    return low


class TextTrie:
    """Texts by shared beginnings, with the smallest id of each.

    A node is a dict from an edge's first byte to the edge's whole stretch of text and the node at its end;
    under ``LEAST`` it has the smallest id of the text that ends there.
    """

    LEAST = -1

    def __init__(self) -> None:
        self.root: dict = {}

    def node(self, text: bytes) -> dict:
        """The node at which ``text`` ends, made if need be."""
        node, at = self.root, 0
        while at < len(text):
            edge = node.get(text[at])
            if edge is None:
                edge = node[text[at]] = [text[at:], {}]
            elif not text.startswith(edge[0], at):
                label, end = edge
                n = common_length(label, text, at)
                edge[:] = label[:n], {label[n]: [label[n:], end]}
            at += len(edge[0])
            node = edge[1]
        return node

    def add(self, text: bytes, order: tuple) -> dict:
        node = self.node(text)
        node[self.LEAST] = min(order, node.get(self.LEAST, order))
        return node


class Ranges:
    """Groups of texts by their beginnings, from a sample of these; each range has one or more groups."""

    def __init__(self, sample: list[bytes], groups: int) -> None:
        sample = sorted(sample)
        self.splitters: list[bytes] = []
        ranges = min(groups, len(sample))
        for i in range(1, ranges):
            at = i * len(sample) // ranges
            if sample[at - 1] != sample[at]:
                self.splitters.append(sample[at][: common_length(sample[at - 1], sample[at]) + 1])
        held = [0] * (len(self.splitters) + 1)
        for beginning in sample:
            held[bisect_right(self.splitters, beginning)] += 1
        self.parts = [max(1, ceil(groups * n / max(1, len(sample)))) for n in held]
        *self.first, self.groups = accumulate(self.parts, initial=0)

    def group(self, text: bytes) -> int:
        at = bisect_right(self.splitters, text)
        return self.first[at] + zlib.crc32(text) % self.parts[at]


def text_ranges(docs: DataFrame, id_col: str, text_col: str) -> Ranges:
    """Ranges in which each group holds ``GROUP_BYTES``, about; at least four for each shuffle partition."""
    rows = docs.count()
    share = min(1.0, SAMPLE / max(1, rows))
    some = docs.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_003)) < F.lit(share * 1_000_003))
    sample = some.select(F.substring(F.coalesce(text_col, F.lit("")), 1, BEGINNING).cast("binary").alias("text"),
                         F.octet_length(text_col).alias("size")).limit(2 * SAMPLE).collect()
    size = sum(r["size"] or 0 for r in sample) / max(1, len(sample)) * rows
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return Ranges([bytes(r["text"]) for r in sample], max(4 * partitions, ceil(size / GROUP_BYTES)))


def failed_filters(docs: DataFrame, part_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, part, failed) for every row; ``failed`` has the bits of the filters that the text fails, null parts are empty."""
    ranges = text_ranges(docs, id_col, text_col)
    text = F.coalesce(text_col, F.lit(""))
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                         text.cast("binary").alias("text"), F.char_length(text).alias("n_chars"))
    id_type = source.schema["id"].dataType.simpleString()
    judged_names = ["id", "part", "failed", "group", "text"]
    arrow_types = [None, pa.string(), pa.int32(), pa.int64(), pa.binary()]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row of equal texts keeps its text and goes to its group; the others are spread evenly."""
        waiting: dict[bytes, tuple] = {}
        size = 0

        def batch_of(rows: list[tuple], types: list) -> pa.RecordBatch:
            columns = zip(*rows) if rows else [()] * len(types)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=judged_names)

        types = arrow_types
        for batch in batches:
            types = [batch.column(0).type, *arrow_types[1:]]
            out = []
            for id_, part, text, n_chars in zip(*(column.to_pylist() for column in batch.columns)):
                known = waiting.get(text)
                if known is None:
                    waiting[text] = id_, part, text_failures(text, n_chars)
                    size += len(text)
                elif known[0] == id_:
                    out.append((id_, part, known[2], ranges.group(text), text))
                else:
                    first, other = known, (id_, part, known[2])
                    if (id_ is None, id_) < (known[0] is None, known[0]):
                        first, other = other, first
                        waiting[text] = first
                    out.append((other[0], other[1], other[2] | COPY, zlib.crc32(str(other[0]).encode()) % ranges.groups, None))
                if size > COMPARED_BYTES:
                    yield batch_of([(*row, ranges.group(text), text) for text, row in waiting.items()], types)
                    waiting, size = {}, 0
            yield batch_of(out, types)
        if waiting:
            yield batch_of([(*row, ranges.group(text), text) for text, row in waiting.items()], types)

    def flag_copies(group: pa.Table) -> pa.Table:
        trie, ends = TextTrie(), []
        ids, texts = group.column("id").to_pylist(), group.column("text").to_pylist()
        orders = [(id_ is None, id_) for id_ in ids]
        for order, text in zip(orders, texts):
            ends.append(None if text is None else trie.add(text, order))
        failed = [bits | COPY * (end is not None and end[trie.LEAST] < order)
                  for bits, order, end in zip(group.column("failed").to_pylist(), orders, ends)]
        return pa.table([group.column("id"), group.column("part"), pa.array(failed, pa.int32())], names=["id", "part", "failed"])

    judged = source.mapInArrow(judge, f"id {id_type}, part string, failed int, group long, text binary")
    found = judged.groupBy("group").applyInArrow(flag_copies, f"id {id_type}, part string, failed int")
    return found.select(F.col("id").alias(id_col), "part", "failed")


def order_effects() -> list[tuple]:
    """For each mask of failed filters, and each place of each order, what happens to a text with that mask.

    (failed, filter_order, step, kept, removed, redundant, unique, shapley): the last is in how many orders the
    filter at this place is the one that removes the text.
    """
    rows = []
    bits = {letter: 1 << i for i, letter in enumerate(FILTERS)}
    for failed in range(1 << len(FILTERS)):
        for order in permutations(FILTERS):
            gone = False
            for step, letter in enumerate(order, 1):
                fails = bool(failed & bits[letter])
                removed, redundant = fails and not gone, fails and gone
                gone = gone or fails
                share = factorial(len(FILTERS)) // failed.bit_count() if fails else 0
                rows.append((failed, "".join(order), step, int(not gone), int(removed), int(redundant),
                             int(failed == bits[letter]), share))
    return rows


def audit_orders(failed: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts of texts for every part, every order of the filters and every step of it, zeros included.

    ``labels`` has ``quality`` and ``toxic``, 1 or 0, for some ids; of repeated ids the larger value counts.
    """
    labels = labels.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    counts = failed.join(labels, id_col, "left").groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("bad"))
    effects = failed.sparkSession.createDataFrame(
        order_effects(), "failed int, filter_order string, step int, kept int, removed int, redundant int, only int, share int")

    def total(count: str, effect: str) -> Column:
        return F.sum(F.col(count) * F.col(effect))

    # the effects' number depends on that of the filters only
    return counts.join(F.broadcast(effects), "failed").groupBy("part", "filter_order", "step").agg(
        total("n", "kept").alias("kept"), total("n", "removed").alias("removed"), total("n", "redundant").alias("redundant"),
        total("n", "only").alias("unique_fails"), total("good", "removed").alias("good_lost"),
        total("bad", "removed").alias("toxic_lost"), total("n", "share").alias("shapley"))
