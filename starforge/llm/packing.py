"""Training sequences of power-of-two lengths, each cut from one document.

A document's token ids, with an end-of-text id after them, are cut into pieces whose
lengths are the powers of two that sum to its length (as many of the longest as fit, then
the binary digits of the rest, longest first). Every piece is a sequence of its own, so no
sequence crosses documents and none needs padding. Sequences of one length form a bucket,
from which batches are read; ``write_buckets`` stores each bucket in a folder.

A null or empty text has the end-of-text id alone. Rows are cut one by one: a repeated row
gives its own sequences, and an empty table gives none. Only the id and text columns are
read, so other columns may have any name.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words, and as many chunks, whose ids a worker remembers: 100 to 200 MB. Later ones are encoded each time.
REMEMBERED = 700_000
#: Control characters that Python takes for white space and tokenizers don't.
SEPARATORS = re.compile(r"[\x1c-\x1f]")
#: Chunks of Latin letters, digits and signs.
LATIN = re.compile(r"[!-~\xa1-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f]+")
#: How tokenizers of this kind part such a chunk, once lower-cased: endings, words, single digits, runs of signs.
PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
PROBE = "It's the 42nd \u00c9t\u00e9, we'll_see: na\u00efve (A-Z)... don't!"


class WordIds(dict):
    """Token ids, as bytes of little-endian 32-bit numbers, of chunks of text without white space.

    For tokenizers that drop white space and never join text across it, the ids of a text
    are those of its chunks in turn. Most words repeat, so few reach the tokenizer. Where
    its rules for Latin text aren't those of ``PARTS``, it gets every new chunk whole.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.words: dict[str, bytes] = {}
        self.parted = True
        self.parted = self.encode(PROBE) == self._whole(PROBE)
        self.clear()

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            as_bytes = word if word.isascii() else self.to_bytes(word)[0][0]
            ids = pack("<%dI" % len(found := self.tokenizer.model.tokenize(as_bytes)), *[x.id for x in found])
            if len(self.words) < REMEMBERED:
                self.words[word] = ids
        return ids

    def __missing__(self, chunk: str) -> bytes:
        if self.parted and LATIN.fullmatch(chunk) and "<|" not in chunk:  # of special tokens
            lowered = chunk.lower()
            ids = self.words.get(lowered) or b"".join(map(self._word, PARTS.findall(lowered)))
        else:
            ids = self._whole(chunk)
        if len(self) < REMEMBERED:
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return self._whole(text) if SEPARATORS.search(text) else b"".join(map(self.__getitem__, text.split()))


def piece_lengths(n: int, longest: int) -> list[int]:
    """Powers of two up to ``longest`` that sum to n, in descending order."""
    return [longest] * (n // longest) + [1 << b for b in reversed(range(longest.bit_length())) if n % longest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer_path: str, longest: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: id, start, length, ids_crc32, doc_tokens, token_ids, sequence_id and offset.

    ``tokenizer_path`` is read on the executors. ``longest`` is a power of two.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("the longest length has to be a power of two")
    source = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    id_type = source.schema[0].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, start long, length long, ids_crc32 long, doc_tokens long, token_ids array<int>"
    names = [id_col, "start", "length", "ids_crc32", "doc_tokens", "token_ids"]
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordIds(tokenizer_path)
        for batch in batches:
            rows, starts, lengths, sums, totals, ids = [], [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                data = encoder.encode(text.as_py() or "") + end
                ids.append(data)
                at, n = 0, len(data) // 4
                for length in piece_lengths(n, longest):
                    piece = data[4 * at : 4 * (at + length)]
                    rows.append(row)
                    starts.append(at)
                    lengths.append(length)
                    sums.append(zlib.crc32(piece))
                    totals.append(n)
                    at += length
            ends = np.cumsum([0, *lengths], dtype=np.int32)  # the pieces follow each other without gaps
            columns = [batch.column(0).take(pa.array(rows, pa.int64())),
                       *(pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals)),
                       pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    pieces = source.mapInArrow(cut, schema)
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))


def ids_checksum(token_ids: Column) -> Column:
    """CRC-32 of each sequence's ids as little-endian 32-bit numbers, to compare with ``ids_crc32``."""

    @F.arrow_udf("long")
    def checksum(sequences: pa.Array) -> pa.Array:
        ids = sequences.flatten().to_numpy().astype("<i4", copy=False)
        ends = np.cumsum(sequences.value_lengths().to_numpy()).tolist()
        return pa.array([zlib.crc32(ids[a:b]) for a, b in zip([0, *ends], ends)], pa.int64())

    return checksum(token_ids)


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Store the sequences with one folder per length, for readers that batch equal lengths."""
    pieces.write.partitionBy("length").parquet(path)
