"""Byte-level tokens, filter orders and periodic runs on small rows, against other ways to get them. All texts are made up."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm import byte_bpe, filter_audit, queries, repeats

SCHEMA = "doc_id long, text string, source string, id string, part string, failed string, group int, runs int, start int"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], queries.BYTE_RANKS)


def documents(spark, texts, sources=("a", None, "b")):
    """Documents with ids in no order; the columns after the third clash with inner names."""
    ids = list(range(len(texts)))
    random.Random(0).shuffle(ids)
    return spark.createDataFrame([(i, texts[i], sources[i % len(sources)], "x", "y", "z", 1, 2, 3) for i in ids], SCHEMA)


@pytest.fixture(scope="module")
def encoder():
    with open(RANKS) as lines:
        return byte_bpe.Encoder(byte_bpe.read_ranks(list(lines)))


@pytest.fixture(scope="module")
def reference(encoder):
    import tiktoken

    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})


ODD_TEXTS = [None, "", " ", "  a", "a  b\n\n c \t", "it's we'll 'tis 'r e", "Été 中文字 🙂🙂 x\x1cy <|endoftext|>", "12345 ²³ ½", " a 　b"]


def test_tokens_equal_those_of_the_reference_encoder(encoder, reference):
    rng = random.Random(1)
    pool = ["a", "b", "aa", "the", "ing", " ", "  ", "\n", "1", "12", "é", "ß", "中", "'s", "'", "!", "?!", "🙂", "Ж", "\t"]
    texts = ["".join(rng.choices(rng.sample(pool, rng.choice([2, 4, 20])), k=rng.choice([1, 9, 60, 300]))) for _ in range(3000)]
    texts += ["a" * 30_003, "abc" * 9_001, "".join(rng.choices("abcdefghij", k=30_000))]
    for text in texts + [t or "" for t in ODD_TEXTS]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == reference.encode_ordinary(text)


def test_tokens_decode_to_the_text(spark, reference):
    rows = byte_bpe.encode_texts(documents(spark, ODD_TEXTS * 2), RANKS)
    for r in rows.withColumn("back", byte_bpe.decoded(rows, RANKS)).collect():
        text = (ODD_TEXTS * 2)[r["doc_id"]] or ""
        assert bytes(r["back"]).decode() == text
        assert np.frombuffer(bytes(r["token_ids"]), "<u4").tolist() == reference.encode_ordinary(text)


def test_results_of_long_texts_are_passed_on_in_small_arrays(spark):
    results = [b"x" * 300_000, None, b""] * 20
    arrays = list(byte_bpe.passed_on(iter(results)))
    assert [r for a in arrays for r in a.to_pylist()] == results
    assert max(a.nbytes for a in arrays) < byte_bpe.HELD + 400_000
    texts = ["word " * 60_000, None, "a b"] * 8  # one batch gives several arrays
    rows = byte_bpe.encode_texts(documents(spark, texts).coalesce(1), RANKS)
    back = rows.select("doc_id", byte_bpe.decoded(rows, RANKS).alias("back")).collect()
    assert {r["doc_id"]: bytes(r["back"]).decode() for r in back} == {i: t or "" for i, t in enumerate(texts)}


def brute_force_audit(texts, sources, labels):
    counts = Counter()
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 re.search(r"[#$%&*|]", text) is not None, any((other or "") == text for other in texts[:i])]
        counts[sources[i % len(sources)] or "", frozenset(x for x, f in zip("ABCDE", fails) if f), labels.get(i, (None, None))] += 1
    found, shapley = {}, Counter()
    for part in {key[0] for key in counts}:
        own = [(*key[1:], n) for key, n in counts.items() if key[0] == part]
        for order in permutations("ABCDE"):
            for at, letter in enumerate(order):
                removed = [(label, n) for fails, label, n in own if letter in fails and not fails & set(order[:at])]
                shapley[part, letter] += sum(n for _, n in removed)
                found[part, "".join(order), at + 1] = [
                    sum(n for fails, _, n in own if not fails & set(order[: at + 1])), sum(n for _, n in removed),
                    sum(n for fails, _, n in own if letter in fails and fails & set(order[:at])),
                    sum(n for fails, _, n in own if fails == {letter}),
                    sum(n for label, n in removed if label[0] == 1), sum(n for label, n in removed if label[1] == 1)]
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in found.items()}


@pytest.mark.parametrize("limits", [(filter_audit.GROUP_BYTES, filter_audit.COMPARED_BYTES), (500, 0), (500, 3_000)])
def test_filter_orders_equal_brute_force(spark, monkeypatch, limits):
    monkeypatch.setattr(filter_audit, "GROUP_BYTES", limits[0])
    monkeypatch.setattr(filter_audit, "COMPARED_BYTES", limits[1])
    rng = random.Random(2)
    texts = [None, "", "", " ", "A B", "a b #", "a b"]
    for _ in range(60):
        words = [rng.choice("abcdefghij") * rng.randint(1, 30) for _ in range(rng.choice([3, 150, 250, 400]))]
        text = rng.choice(["", "The same beginning of many texts. ", "THE LAW "]) + " ".join(words)
        texts += [text] * rng.choice([1, 1, 2, 40]) + [text + rng.choice([" ", "|", " é"])]
    rng.shuffle(texts)
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, len(texts), 3)}
    table = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int")
    failed = filter_audit.failed_filters(documents(spark, texts), "source")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit_orders(failed, table).collect()}
    assert got == brute_force_audit(texts, ("a", None, "b"), labels)


def test_rows_that_share_an_id_are_no_copies_of_each_other(spark):
    docs = spark.createDataFrame([(1, "x"), (1, "x"), (2, "x"), (None, "x"), (None, "y")], "doc_id long, text string")
    got = filter_audit.failed_filters(docs.withColumn("source", F.lit("s")), "source").collect()
    assert sorted((r["doc_id"] or 0, r["failed"] >= filter_audit.COPY) for r in got) == [
        (0, False), (0, True), (1, False), (1, False), (2, True)]


def brute_force_runs(words, shortest):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - q:
            begin = i
            while i < len(words) - q and words[i] == words[i + q]:
                i += 1
            if i - begin + q >= max(2 * q, shortest):
                found.setdefault((begin, i - begin + q), q)
            i += 1
    return sorted((begin, length, q) for (begin, length), q in found.items())


def test_periodic_runs_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", "a", "a " * 11, "a " * 12, "A a " * 6, "a\x1cb " * 12, "a b " * 12]
    for _ in range(150):
        words = [str(rng.randrange(rng.choice([1, 2, 3, 50]))) for _ in range(rng.choice([12, 40, 150, 300]))]
        for _ in range(rng.randint(0, 3)):
            at, period = rng.randrange(len(words)), rng.randint(1, 40)
            for i in range(at, min(len(words), at + rng.randint(1, 4 * period))):
                words[i] = words[at + (i - at) % period]
        texts.append(" ".join(words))
    for r in repeats.periodic_runs(documents(spark, texts)).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]] or "")
        runs = brute_force_runs(words, 12)
        assert [tuple(run) for run in r["runs"]] == runs
        gone = {i for begin, length, q in runs for i in range(begin + q, begin + length)}
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_long_texts_of_one_word_take_a_moment():
    runs, collapsed = next(repeats.search([b"a " * 300_000 + b"b" + b" a" * 300_000], 12))
    assert runs.tolist() == [[0, 300_000, 1], [300_001, 300_000, 1]] and collapsed == b"a b a"


@pytest.mark.parametrize("apply", [
    lambda docs: byte_bpe.encode_texts(docs, RANKS), repeats.periodic_runs,
    lambda docs: filter_audit.audit_orders(filter_audit.failed_filters(docs, "source"), docs.selectExpr("doc_id", "1 quality", "1 toxic")),
], ids=["tokens", "runs", "filters"])
def test_empty_tables_give_empty_results(spark, apply):
    assert apply(spark.createDataFrame([], SCHEMA)).count() == 0
