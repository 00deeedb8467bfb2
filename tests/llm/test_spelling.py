"""Spelling groups against comparing every pair of words."""

import random

import pytest
from pyspark.sql import functions as F

from curvelab.llm.spelling import group_spellings, near_words, text_words


def edits(word, letters):
    """Every other word that one edit away from ``word`` spells."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    out = {a + c + b for a, b in cuts for c in letters}
    out |= {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    return out - {word}


def expected(counts, ratio=2):
    letters, out = set("".join(counts)), {}
    forms = {}
    for word, n in counts.items():
        near = [w for w in edits(word, letters) if w in counts]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best is not None and counts[best] >= ratio * n else None
        out[word] = (len(near), n)
    rows = []
    for word, (n_near, n) in out.items():
        root = word
        while forms[root] is not None:
            root = forms[root]
        form = forms[word]
        rows.append((word, form, root, n, n_near, None if form is None else counts[form]))
    return sorted(rows)


def test_against_all_pairs(spark):
    rng = random.Random(5)
    base = ["".join(rng.choice("abcé") for _ in range(rng.randint(5, 9))) for _ in range(60)]
    words = set(base) | {"aaaaa", "aaaaaa", "aaaaaaa", "abaaaa", "ñandú", "nandú", "ababab", "bababa", "e" * 3000, "e" * 3001}
    words |= {rng.choice(sorted(edits(w, "abcé"))) for w in base for _ in range(4)}
    counts = {w: rng.choice([3, 3, 4, 6, 7, 12, 25, 50]) for w in words if len(w) >= 5}
    rows = [(w,) for w, n in counts.items() for _ in range(n)]
    rows += [("rare",)] * 9 + [("twice",)] * 2 + [(None,)] * 5 + [("",)] * 5
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "word string").withColumn("n", F.lit("another column")).withColumn("root", F.lit(1))
    got = group_spellings(table).collect()
    assert sorted((r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in got) == expected(counts)
    assert any(r.form and r.root != r.form for r in got)


def test_every_near_pair_both_ways(spark):
    rng = random.Random(8)
    words = sorted({"".join(rng.choice("ab") for _ in range(rng.randint(1, 7))) for _ in range(300)})
    got = near_words(spark.createDataFrame([(w, len(w)) for w in words], "word string, n bigint")).collect()
    assert sorted((r.word, r.near) for r in got) == sorted((w, v) for w in words for v in edits(w, "ab") if v in set(words))
    assert all((r.n, r.near_n) == (len(r.word), len(r.near)) for r in got)


def test_words_of_texts(spark):
    texts = [("Ärger, ÉTÉ; don't x2y\nSTRASSE",), ("",), (None,), ("12 .. 北京",)]
    got = [r[0] for r in spark.createDataFrame(texts, "text string").select(text_words(F.col("text"))).collect()]
    assert got == [["Ärger", "ÉtÉ", "don", "t", "x", "y", "strasse"], [], None, []]


def test_nothing_to_group(spark):
    assert group_spellings(spark.createDataFrame([], "word string")).collect() == []
    alone = group_spellings(spark.createDataFrame([("alone",)] * 3, "word string")).collect()
    assert [tuple(r) for r in alone] == [("alone", None, "alone", 3, 0, None)]
    with pytest.raises(ValueError):
        group_spellings(spark.createDataFrame([], "word string"), ratio=1)
