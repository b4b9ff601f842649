"""Training texts that hold passages of a benchmark, found by spaced seeds.

A mask looks at some of a few consecutive words and ignores the rest, so a seed (the hash
of the words it looks at) survives a changed word at an ignored position. All seeds of the
benchmark items are joined with all seeds of the training texts. Around every hit, the item
and the text are laid side by side, and one of the windows of item words that hold the hit has
to agree in at least four fifths of its words. However three words of a window are changed, a
mask fits in between, so no such passage is missed.

Texts are cut into overlapping stretches first, so that the work is linear in a text's length.
Every window of item words fits into a stretch.

Everything is DataFrame expressions. The benchmark's seeds, each with the item words near it, are
broadcast in blocks of a bounded size, each block compared with all texts, so a larger benchmark
takes more passes, not more memory; the texts are never shuffled.

Words are runs of letters and digits, lower-cased. Null and empty texts match nothing, nor do
items with fewer words than the shortest mask spans. Repeated rows give repeated ids, reported
once. An empty table on either side gives an empty result. Only the named columns are read, so other columns may have any name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 1: the word counts, 0: it is ignored.
MASKS = ("11011", "1100101")
#: Item words that are compared at a time, and the share that has to agree.
WINDOW, AGREEMENT = 15, 0.8
SHORTEST = min(map(len, MASKS))
#: Words before a hit that a window with it can begin at.
BEFORE = WINDOW - SHORTEST
#: A text's stretches begin so many words apart and overlap by a window.
STRETCH = 64
#: Item words whose seeds are broadcast at once, about 500 bytes each.
BLOCK_WORDS = 60_000


def words(text: Column) -> Column:
    """Hashes of the text's words."""
    found = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")), " ")
    return F.transform(found, lambda w: F.xxhash64(w))


def seed(tokens: Column, at: Column, mask: int) -> Column:
    kept = [i for i, c in enumerate(MASKS[mask]) if c == "1"]
    return F.xxhash64(F.lit(mask), *[F.get(tokens, at + i) for i in kept])


def nearby(tokens: Column, at: Column) -> Column:
    """The words of all windows that hold place ``at``; places outside are null."""
    return F.transform(F.sequence(F.lit(-BEFORE), F.lit(WINDOW - 1)), lambda i: F.get(tokens, at + i))


def item_seeds(items: DataFrame) -> DataFrame:
    """(item, compared, near, seed) for every item, mask and position."""
    found = []
    for n, mask in enumerate(MASKS):
        long_enough = items.where(F.size("item_words") >= len(mask))
        placed = long_enough.withColumn("item_at", F.explode(F.sequence(F.lit(0), F.size("item_words") - len(mask))))
        found.append(placed.select("item", F.least(F.size("item_words"), F.lit(WINDOW)).alias("compared"),
                                   nearby(F.col("item_words"), F.col("item_at")).alias("near"),
                                   seed(F.col("item_words"), F.col("item_at"), n).alias("seed")))
    return reduce(DataFrame.unionAll, found)


def text_seeds(texts: DataFrame) -> DataFrame:
    """The texts' rows for every stretch, position and mask: with ``at`` and ``seed``.

    The outer forms keep Spark from adding filters that would compute every array twice. They give a null
    for a text without seeds, which equals no item's seed.
    """
    begins = F.sequence(F.lit(1), F.size("words"), F.lit(STRETCH))
    stretches = F.transform(begins, lambda i: F.slice("words", i, STRETCH + WINDOW))
    texts = texts.select("id", F.explode_outer(stretches).alias("words"))
    starts = F.when(F.size("words") >= SHORTEST, F.sequence(F.lit(0), F.size("words") - SHORTEST))
    seeds = F.flatten(F.transform(starts, lambda i: F.array(*[seed(F.col("words"), i, n) for n in range(len(MASKS))])))
    texts = texts.select("id", "words", F.posexplode_outer(seeds).alias("nth", "seed"))
    return texts.select("id", "words", "seed", F.floor(F.col("nth") / len(MASKS)).cast("int").alias("at"))


def agreeing(words: Column, at: Column, near: Column) -> Column:
    """The most words in which the text and the item agree in one window around a hit."""
    same = [F.when(F.get(words, at + i - BEFORE) == F.get(near, F.lit(i)), 1 << i).otherwise(0) for i in range(BEFORE + WINDOW)]
    windows = F.transform(F.array(reduce(Column.__add__, same)), lambda bits: F.greatest(
        *[F.bit_count(bits.bitwiseAND((1 << WINDOW) - 1 << i)) for i in range(BEFORE + 1)]))
    return F.get(windows, F.lit(0))


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id, item, agreeing, compared): every text that holds a passage of an item, with the best window."""
    items = benchmark.select(F.col(item_col).alias("item"), words(F.col(item_text_col)).alias("item_words"))
    n_words = items.agg(F.sum(F.size("item_words"))).first()[0] or 0
    blocks = max(1, -(-n_words // BLOCK_WORDS))
    items = item_seeds(items)
    texts = docs.select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("words"))
    texts = text_seeds(texts)
    found = []
    for block in range(blocks):
        some = items.where(F.pmod("seed", F.lit(blocks)) == block) if blocks > 1 else items
        hits = texts.join(F.broadcast(some), "seed")  # at most the seeds of about BLOCK_WORDS words
        found.append(hits.select("id", "item", agreeing(F.col("words"), F.col("at"), F.col("near")).alias("agreeing"), "compared"))
    held = reduce(DataFrame.unionAll, found).where(F.col("agreeing") >= AGREEMENT * F.col("compared"))
    best = held.groupBy("id", "item").agg(F.max(F.struct("agreeing", "compared")).alias("best"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "best.agreeing", "best.compared")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no passage of the benchmark."""
    found = find_contamination(docs, benchmark, id_col, text_col).select(id_col).distinct()
    return docs.join(found, id_col, "left_anti").select(docs.columns)
