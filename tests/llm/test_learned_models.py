"""Quality and language models on texts made up for the test."""

import random

import numpy as np
import pytest

from curvelab.llm.language import codewords, learn_languages, predict_language
from curvelab.llm.quality import fit_additive_model, learn_quality, score_quality


def texts(kind, n, seed):
    rng = random.Random(seed)
    parts = {"en": "the of and ing tion er with that", "de": "der und ein sch keit für ung ver", "fr": "les une eau que ment ère ou aux"}[kind].split()
    word = lambda: "".join(rng.choice(parts) for _ in range(rng.randint(1, 3)))
    return [" ".join(word() for _ in range(rng.randint(30, 200))) + "." for _ in range(n)]


def test_languages(spark):
    rows = [(i, t, lang) for k, lang in enumerate(("en", "de", "fr")) for i, t in enumerate(texts(lang, 60, k))]
    rows += [(900, "?", None), (901, None, "en"), (902, "", "en")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = learn_languages(docs)
    fresh = [(t, lang) for k, lang in enumerate(("en", "de", "fr")) for t in texts(lang, 30, 10 + k)]
    odd = [(None, "und"), ("", "und"), ("12 ... !", "und"), ("THE AND THAT WITH " * 5000, "en")]
    found = predict_language(spark.createDataFrame(fresh + odd, "text string, want string"), model).collect()
    assert all(r.lang_pred == r.want and 0 <= r.score <= 1 for r in found)
    broken = spark.createDataFrame([(bytearray(("THE AND THAT WITH " * 50).encode() + b"\xff\xe9"),), (bytearray(b"\xff 12"),)], "text binary")
    found = predict_language(broken.selectExpr("cast(text as string) as text"), model, keep_text=False).collect()
    assert [r.lang_pred for r in found] == ["en", "und"]
    nothing = learn_languages(docs.where("false"))
    assert {r.lang_pred for r in predict_language(docs, nothing).collect()} == {"und"}
    one = learn_languages(docs.where("lang = 'de'"))
    assert {r.lang_pred for r in predict_language(docs.where("lang = 'en' and text > ' '"), one).collect()} == {"de"}


@pytest.mark.parametrize("classes", [2, 4, 6, 20])
def test_codewords_differ(classes):
    code = codewords(classes)
    assert code.shape[0] == classes
    apart = [(code[a] != code[b]).sum() for a in range(classes) for b in range(a)]
    assert min(apart) >= (1 if classes == 2 else 2 if classes < 20 else 10)


def test_quality(spark):
    good = texts("en", 150, 1)
    rng = random.Random(2)
    bad = [" ".join([w] * rng.randint(20, 90)) for w in rng.sample(" ".join(good).split(), 75)] + [t.upper().replace(" ", "!! ") for t in good[:75]]
    rows = [(i, t, int(i < 150)) for i, t in enumerate(good + bad)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score int")
    labels = docs.selectExpr("doc_id", "score as quality").where("doc_id % 3 > 0")
    labels = labels.union(spark.createDataFrame([(1, None), (None, 1), (7777, 0), (2, 1)], labels.schema))
    model = learn_quality(docs, labels)
    found = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    held_out = [(found[i], y) for i, _, y in rows if i % 3 == 0]
    assert np.mean([(s >= 0.5) == y for s, y in held_out]) >= 0.97
    odd = spark.createDataFrame([(None,), ("",), ("word " * 200_000,)], "text string")
    assert all(0 <= r.score <= 1 for r in score_quality(odd, model).collect())
    untaught = learn_quality(docs, labels.where("false"))
    assert {r.score for r in score_quality(odd, untaught).collect()} == {0.5}


def test_pairs_learn_what_single_features_cannot():
    x = np.random.default_rng(0).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    assert np.mean((fit_additive_model(x, y).scores(x) > 0.5) == y) > 0.95
    assert np.mean((fit_additive_model(x, y, n_pairs=0).scores(x) > 0.5) == y) < 0.7
