"""Periodic runs of words in texts: stretches that repeat themselves at once, at least twice over.

A run is a stretch of consecutive words in which words ``period`` apart are equal, at least two
periods and ``min_length`` words long, which no word beside it extends. Its period is the smallest
that the stretch has.

Runs are caught as words are appended. Every completed block of words whose length and place are
multiples of a power of two becomes a catcher: it waits for its own words to come back at certain
distances, and is dropped once the last of them has passed. The distances of one block length begin
at about twice that length and end at twice the next one's, so a word meets two or three catchers of
each length, and any repetition, wherever it lies, holds a whole block that catches it. A catch
starts a suffix comparison, which goes back to where the two copies begin to agree and on to where
they cease to; if that makes a square, it belongs to the run of that extent and period.

What happens at one word doesn't depend on what was caught at another, so the steps of all words are
done at once, one block length after the other, on arrays that hold many texts behind each other.
Words are compared by 64-bit hashes; blocks by hashes made from those of their halves. The work for
a text of n words is of the order n * log(n), whatever its words.

Words are runs of characters other than space, tab, line feed, vertical tab, form feed and carriage
return; case counts. A null text counts as empty; a text without words has no runs. Texts are read one
by one, whole; repeated rows stay, and an empty table gives an empty result. Only the id and text
columns are read, so other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNS = "array<struct<start:long,length:long,period:long>>"
MIN_LENGTH = 12
#: Words of the texts that are searched together; a longer text is searched alone.
BLOCK_WORDS = 200_000
#: Suffix comparisons step over blocks of 1, 8, 64, ... words.
STEP_BITS = 3


def joined_halves(halves: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all blocks of ``2 * length`` words, from those of ``length`` words."""
    x = halves[:-length] * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x += halves[length:]
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


def agreeing(hashes: list[np.ndarray], first: np.ndarray, second: np.ndarray, back: bool) -> np.ndarray:
    """How many words from ``first`` on equal those from ``second`` on, or with ``back`` those before them."""
    done = np.zeros(len(first), np.int64)
    for step in reversed(range(len(hashes))):
        blocks, length = hashes[step], 1 << STEP_BITS * step
        moving = np.arange(len(first))
        while len(moving):
            at = done[moving]
            a, b = (first[moving] - at - length, second[moving] - at - length) if back else (first[moving] + at, second[moving] + at)
            inside = (a >= 0) & (b < len(blocks))
            same = inside & (blocks[np.where(inside, a, 0)] == blocks[np.where(inside, b, 0)])
            moving = moving[same]
            done[moving] += length
    return done


def catches(blocks: np.ndarray, length: int, distances: range) -> tuple[np.ndarray, np.ndarray]:
    """(place, distance) of every catcher of this length whose words come back at one of the distances.

    Catchers next to each other with equal distances are in the same repetition: only the first is given.
    """
    last = len(blocks) - distances[0]
    if last <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    padded = np.concatenate([blocks[distances[0] :], np.zeros(len(distances) - 1 + length, np.uint64)])
    ahead = sliding_window_view(padded, len(distances))[0:last:length]
    catcher, offset = np.nonzero(ahead == blocks[0:last:length, None])
    place, distance = catcher * length, offset + distances[0]
    inside = place + distance < len(blocks)
    place, distance = place[inside], distance[inside]
    order = np.lexsort((place, distance))
    place, distance = place[order], distance[order]
    new = np.ones(len(place), bool)
    new[1:] = (np.diff(place) != length) | (np.diff(distance) != 0)
    return place[new], distance[new]


def unknown(place: np.ndarray, distance: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Which catches aren't just multiples of a period of one of these runs that holds them whole."""
    runs = runs[np.argsort(runs[:, 0], kind="stable")]
    ends = runs[:, 0] + runs[:, 1]
    furthest = np.maximum.accumulate(np.where(ends == np.maximum.accumulate(ends), np.arange(len(runs)), 0))
    at = np.searchsorted(runs[:, 0], place, side="right") - 1
    around = furthest[np.maximum(at, 0)]
    return (at < 0) | (ends[around] < place + 2 * distance) | (distance % runs[around, 2] != 0)


def watches(longest: int, min_length: int) -> Iterator[tuple[int, range]]:
    """(block length, distances) that find every run in texts of up to ``longest`` words.

    Two copies at distance q agree in max(q, min_length - q) words at least, and hold a whole block if
    that is twice its length less one.
    """
    by_length: dict[int, list[int]] = {}
    for q in range(1, min(min_length, longest // 2 + 1)):
        by_length.setdefault(1 << (((max(q, min_length - q) + 1) // 2).bit_length() - 1), []).append(q)
    for length, some in by_length.items():
        begin = some[0]
        for q, after in zip(some, [*some[1:], None]):
            if after != q + 1:
                yield length, range(begin, q + 1)
                begin = after
    begin = min_length
    while begin <= longest // 2:
        length = 1 << (((begin + 1) // 2).bit_length() - 1)
        yield length, range(begin, min(4 * length - 1, longest // 2 + 1))
        begin = 4 * length - 1


def find_runs(words: np.ndarray, longest: int, min_length: int = MIN_LENGTH) -> np.ndarray:
    """Rows (start, length, period) of all runs in an array of word hashes, by start and period.

    ``longest`` is the length of the longest text in the array. Texts have to be parted by hashes that
    occur only once.
    """
    found = [np.zeros((0, 3), np.int64)]
    blocks, length = words, 1
    hashes = [words]
    while 2 * length < len(words) and 2 * length <= longest:
        blocks = joined_halves(blocks, length)
        length *= 2
        if (length.bit_length() - 1) % STEP_BITS == 0:
            hashes.append(blocks)
    blocks, length = words, 1
    for size, distances in sorted(watches(longest, min_length), key=lambda w: (w[0], w[1][0])):
        while length < size and len(blocks) > length:
            blocks = joined_halves(blocks, length)
            length *= 2
        if length < size:
            break
        place, distance = catches(blocks, size, distances)
        if len(place) and len(known := np.concatenate(found)):
            new = unknown(place, distance, known)
            place, distance = place[new], distance[new]
        if len(place):
            before = agreeing(hashes, place, place + distance, back=True)
            after = agreeing(hashes, place, place + distance, back=False)
            extent = before + after + distance
            square = extent >= np.maximum(2 * distance, min_length)
            found.append(np.stack([place - before, extent, distance], axis=1)[square])
    runs = np.unique(np.concatenate(found), axis=0)  # by start, length, period
    smallest = np.ones(len(runs), bool)  # a stretch with a period also has its multiples
    smallest[1:] = np.any(np.diff(runs[:, :2], axis=0) != 0, axis=1)
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that a run holds after its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def search(texts: list[bytes], min_length: int) -> Iterator[tuple[np.ndarray, bytes]]:
    """(runs, collapsed text) of each text."""
    done = 0
    while done < len(texts):
        split, total = [], 0
        while done < len(texts) and (not split or total < BLOCK_WORDS):
            split.append(texts[done].split())  # bytes are parted at ASCII white space only
            total += len(split[-1]) + 1
            done += 1
        ends = np.cumsum([len(words) + 1 for words in split])
        hashes = np.zeros(total, np.uint64)
        for end, words in zip(ends.tolist(), split):
            hashes[end - 1 - len(words) : end - 1] = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        hashes[ends - 1] = np.arange(1, len(ends) + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        runs = find_runs(hashes, max(map(len, split)), min_length)
        firsts = np.searchsorted(runs[:, 0], np.append(0, ends))
        for i, words in enumerate(split):
            own = runs[firsts[i] : firsts[i + 1]]
            if len(own):
                own = own - [ends[i] - len(words) - 1, 0, 0]
                words = collapse(words, own)
            yield own, b" ".join(words)


def periodic_runs(docs: DataFrame, min_length: int = MIN_LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, runs, collapsed) for every row.

    ``runs`` are ordered by start and then period; starts are word numbers from 0. ``collapsed`` is the text
    with one period left of each run, its words joined by single spaces.
    """
    source = docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    schema = f"`{id_col}` {source.schema[0].dataType.simpleString()}, runs {RUNS}, collapsed string"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(search(batch.column(1).to_pylist(), min_length))
            rows = np.concatenate([np.zeros((0, 3), np.int64), *(runs for runs, _ in found)])
            ends = np.cumsum([0, *(len(runs) for runs, _ in found)]).astype(np.int32)
            spans = pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(3)], names=["start", "length", "period"])
            texts = pa.array([text for _, text in found], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends), spans), texts], names=[id_col, "runs", "collapsed"])

    return source.mapInArrow(find, schema)
