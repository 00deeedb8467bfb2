"""Removed passages against a byte-by-byte count, on texts made up for the test."""

import random
import time

import numpy as np
import pytest

from curvelab.llm.repeated_passages import drop_repeated_passages, repeated_digits


def expected(rows, window):
    """(what is left, removed, spans) of each row, from every window of every text."""
    first = {}
    data = [((1 << 62) if i is None else i, (t or "").encode()) for i, t in rows]
    for i, t in data:
        for p in range(len(t) - window + 1):
            first[t[p : p + window]] = min(first.get(t[p : p + window], i), i)
    out = []
    for i, t in data:
        gone = bytearray(len(t))
        for p in range(len(t) - window + 1):
            if first[t[p : p + window]] < i:
                gone[p : p + window] = b"\1" * window
        spans = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        out.append((i, len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(out)


def corpus(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice(["ab", "élan", "the ", "xyz", " ", "lorem", "zz", "q"])
    passages = ["".join(word() for _ in range(n)) for n in (3, 8, 20, 60)]
    rows = [(i, "".join(rng.choice([word(), rng.choice(passages)]) for _ in range(rng.randint(0, 40)))) for i in range(60)]
    rows += [(70 + i, rows[5][1]) for i in range(6)] + [(4, "same id " * 5), (4, "same id " * 9), (90, None), (91, "")]
    return rows + [(None, rows[8][1]), (92, "ab" * 3000), (93, "ab" * 2000 + "c")]


@pytest.mark.parametrize("window,block", [(50, 1 << 20), (50, 2000), (9, 3000), (3, 500)])
def test_against_every_window(spark, window, block):
    rows = corpus(window)
    df = drop_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string"), window, block_bytes=block)
    got = sorted(((1 << 62) if r[0] is None else r[0], r.n_bytes, r.n_removed, r.n_spans, bytes(r.text)) for r in df.collect())
    assert got == expected(rows, window)


def test_other_columns_and_whole_characters(spark):
    passage = "é" * 30 + "common passage of the two"
    rows = [(1, "a" + passage, 7, "x"), (2, "bé" + passage[1:] + "ü", None, "y"), (3, None, 1, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, N_BYTES int, `odd name` string")
    out = drop_repeated_passages(docs, 50, whole_characters=True)
    assert out.columns == ["doc_id", "text", "odd name", "n_bytes", "n_removed", "n_spans"]
    got = {r.doc_id: (r.text, r["odd name"]) for r in out.collect()}
    assert got == {1: ("a" + passage, "x"), 2: ("bü", "y"), 3: ("", None)}


def test_empty_table(spark):
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


@pytest.mark.parametrize("blocks", [3, 20_000])
def test_repeated_digits_take_no_longer_from_many_blocks(blocks):
    rng = np.random.default_rng(blocks)
    digit, size = rng.integers(0, 300_000, 200_000).astype(np.uint64), np.bincount(rng.integers(0, blocks, 200_000), minlength=blocks)
    began = time.process_time()
    got = repeated_digits(digit, size)
    assert time.process_time() - began < 2  # a lookup in all digits for each of 20,000 blocks takes minutes
    several = np.bincount(digit.astype(np.int64))[digit.astype(np.int64)] > 1
    assert [x.tolist() for x in got] == [d[s].tolist() for d, s in zip(np.split(digit, np.cumsum(size)[:-1]), np.split(several, np.cumsum(size)[:-1]))]
