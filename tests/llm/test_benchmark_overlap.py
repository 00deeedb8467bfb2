"""Benchmark windows against a scan of every position; texts are made up."""

import random
import re

import pytest

from curvelab.llm.benchmark_overlap import find_benchmark_text

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").encode().lower())


def expected(docs, items, window):
    out = []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            w = words(item)
            n = min(window, len(w))
            for a in range(len(w) - n + 1 if n else 0):
                for p in range(len(own) - n + 1):
                    if own[p : p + n] == w[a : a + n]:
                        hit |= set(range(p, p + n))
                        found |= {str(item_id)} if item_id is not None else set()
        out.append((str(doc_id), len(own), len(hit), sorted(found)))
    return sorted(out)


def tables(seed):
    rng = random.Random(seed)
    vocabulary = ["the", "Été", "x1", "of", "And", "löst", "q", "sum"]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.choice([1, 3, 9, 10, 11, 25]) if i % 4 else 14)) for i in range(3, 15)]
    items = [(i, t) for i, t in items if len(words(t)) > 2] + [(40, None), (41, " .! "), (None, "alpha beta gamma"), (3, "same id other text"), (42, "alpha beta gamma")]
    docs = []
    for i in range(40):
        docs.append((i, f"{text(rng.randint(0, 80))} {rng.choice(items)[1] or ''} {text(rng.randint(0, 9))}"))
    return docs + [(50, None), (51, ""), (52, "alphabeta gamma"), (53, "ALPHA-beta\tgamma"), (53, "ALPHA-beta\tgamma")], items


@pytest.mark.parametrize("window,size", [(10, 1 << 20), (10, 150), (4, 1 << 20)])
def test_against_every_position(spark, window, size):
    docs, items = tables(window)
    found = find_benchmark_text(
        spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"),
        window, benchmark_bytes=size,
    )
    rows = found.collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, r.item_ids) for r in rows) == expected(docs, items, window)
    assert all(sum(b - a for a, b in zip(r.hit_words[::2], r.hit_words[1::2])) == r.n_hit for r in rows)


def test_empty_tables_and_clashing_names(spark):
    docs = spark.createDataFrame([(1, "a b c", 5)], "doc_id bigint, text string, N_HIT int")
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert [(r.n_words, r.n_hit, r.item_ids) for r in find_benchmark_text(docs, none).collect()] == [(3, 0, [])]
    assert find_benchmark_text(docs.where("false"), none).collect() == []


def test_very_long_word_and_text(spark):
    item = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, "z" * 600_000 + " " + item), (2, "filler " * 100_000 + item)], "doc_id bigint, text string")
    found = find_benchmark_text(docs, spark.createDataFrame([(7, item)], "item_id bigint, text string"))
    assert sorted((r.doc_id, r.n_hit) for r in found.collect()) == [(1, 12), (2, 12)]
