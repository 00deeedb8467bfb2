"""Targets against the step-by-step rule; the mixture against its targets."""

import random

import pytest

from curvelab.llm.source_mixture import mix_sources, word_count


def expected_targets(sizes, weights=(5, 2, 1), budget=1.5, repeats=2):
    total = budget * sum(sizes.values())
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    full = set()
    while True:
        open_ = [s for s in names if s not in full]
        rest = total - sum(repeats * sizes[s] for s in full)
        target = {s: repeats * sizes[s] if s in full else rest * weight[s] / sum(weight[o] for o in open_) for s in names}
        over = {s for s in open_ if target[s] > repeats * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("block", [7, 4096])
def test_mixture(spark, block):
    rng = random.Random(3)
    rows = [(i, rng.choice(["b", "a", None, "é", "zz", "a"]), rng.randint(0, 60)) for i in range(400)]
    rows += [(1000, "big", 30_000), (1001, "none", 0), (5, "a", 20), (5, "a", 20), (None, "b", 9)]
    sizes = {}
    for _, s, n in rows:
        sizes[s] = sizes.get(s, 0) + n
    docs, mixture = mix_sources(spark.createDataFrame(rows, "doc_id bigint, source string, size bigint"), block_words=block)
    got = docs.collect()
    target = expected_targets(sizes)
    taken = {}
    for r in got:
        taken[r.source] = taken.get(r.source, 0) + r.taken
        assert 0 <= r.taken <= 2 * r.size and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(target[r.source])
    assert len(got) == len(rows)
    assert all(taken[s] == pytest.approx(target[s], abs=1.01) for s in sizes)
    pieces = mixture.collect()
    assert sum(p.words for p in pieces) == sum(taken.values())
    slots = {}
    for p in pieces:
        slots[p.slot] = slots.get(p.slot, 0) + p.words
    assert max(slots.values()) <= block and len(slots) == sum(-(-t // block) for t in taken.values())
    again = mix_sources(spark.createDataFrame(rows[::-1], "doc_id bigint, source string, size bigint"), block_words=block)[0]
    key = lambda r: (str(r.doc_id), str(r.source), r.size, r.taken)
    assert sorted(map(key, again.collect())) == sorted(map(key, got))


def test_empty_and_wordless(spark):
    empty = spark.createDataFrame([], "doc_id bigint, source string, size bigint, taken int")
    docs, mixture = mix_sources(empty)
    assert docs.collect() == [] and mixture.collect() == []
    docs, mixture = mix_sources(spark.createDataFrame([(1, "a", 0)], "doc_id bigint, source string, size bigint"))
    assert [r.taken for r in docs.collect()] == [0] and mixture.collect() == []


def test_other_columns_come_back(spark):
    rows = [(7, 1, "a", 10, "x", None), (8, 2, "b", 10, "y", 3)]
    docs = spark.createDataFrame(rows, "k int, doc_id bigint, source string, size bigint, `_row` string, block int")
    mixed = mix_sources(docs)[0]
    assert mixed.columns == [*docs.columns, "source_size", "target", "taken"]
    assert sorted(tuple(r)[:6] for r in mixed.collect()) == rows


def test_word_count(spark):
    texts = [(None,), ("",), (" \t\n ",), ("a  b\x0bc\r\nd",), ("no break space",)]
    rows = spark.createDataFrame(texts, "text string").select(word_count("text").alias("n")).collect()
    assert [r.n for r in rows] == [0, 0, 0, 4, 2]
