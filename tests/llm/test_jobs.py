"""What the jobs learn from, and the digests they return, on tables made up for the test."""

import hashlib
import os
import zlib

import pytest

from curvelab.llm import jobs
from tests.llm.test_learned_models import texts


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).repartition(2).write.parquet(os.path.join(folder, f"{name}.parquet"))


def held_out(doc_id, folds, fold):
    return zlib.crc32(str(doc_id).encode()) % folds == fold


@pytest.fixture(scope="module")
def rows():
    good = texts("en", 90, 1)
    bad = [t.upper().replace(" ", "!! ") for t in texts("de", 90, 2)]
    return [(i, t, "en" if i < 90 else "de", int(i < 90)) for i, t in enumerate(good + bad)]


def test_scores_ignore_held_out_labels(spark, rows, tmp_path):
    scores = []
    for flip in (False, True):
        folder = str(tmp_path / str(flip))
        write(spark, folder, "documents", [(i, t, lang, "web") for i, t, lang, _ in rows], "doc_id bigint, text string, lang string, source string")
        labels = [(i, 1 - y if flip and held_out(i, 3, 1) else y) for i, _, _, y in rows]
        write(spark, folder, "labels", labels, "doc_id bigint, quality int")
        scores.append({r.doc_id: (r.held_out, r.score, r.predicted) for r in jobs.score_documents(spark, folder).collect()})
    assert scores[0] == scores[1]
    assert all(h == held_out(i, 3, 1) and p == (s >= 0.5) for i, (h, s, p) in scores[0].items())
    right = [scores[0][i][2] == y for i, _, _, y in rows if held_out(i, 3, 1)]
    assert sum(right) / len(right) > 0.95


def test_languages_ignore_held_out_documents(spark, rows, tmp_path):
    found = []
    for change in (False, True):
        folder = str(tmp_path / str(change))
        docs = [(i, t, "xx" if change and held_out(i, 5, 0) else lang) for i, t, lang, _ in rows]
        write(spark, folder, "documents", docs, "doc_id bigint, text string, lang string")
        found.append({r.doc_id: (r.held_out, r.lang_pred, r.score) for r in jobs.detect_languages(spark, folder).collect()})
    assert found[0].keys() == found[1].keys()
    for i, _, lang, _ in rows:
        (held, name, score), (_, again, score_again) = found[0][i], found[1][i]
        assert held == held_out(i, 5, 0) and name == again == lang and score == pytest.approx(score_again)


def test_digests_of_what_is_left_and_found(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten eleven twelve"
    docs = [(1, f"A {passage}."), (2, f"Bé {passage}!"), (3, None)]
    write(spark, str(tmp_path), "documents", docs, "doc_id bigint, text string")
    write(spark, str(tmp_path), "benchmark", [("b", passage), ("a", "Eleven, twelve"), ("c", "not there")], "item_id string, text string")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    left = {r.doc_id: tuple(r)[1:] for r in jobs.remove_repeated_passages(spark, str(tmp_path)).collect()}
    # the space before the passage is shared too
    assert left == {1: (65, 0, 0, sha(docs[0][1])), 2: (67, 63, 1, sha("Bé!")), 3: (0, 0, 0, sha(""))}
    found = {r.doc_id: tuple(r)[1:] for r in jobs.benchmark_contamination(spark, str(tmp_path)).collect()}
    assert found == {1: (13, 12, 2, sha("a,b"), True), 2: (13, 12, 2, sha("a,b"), True), 3: (0, 0, 0, sha(""), False)}


def test_tokens_and_whitened_components(spark, tmp_path):
    write(spark, str(tmp_path), "documents", [(1, "Hello  world"), (2, None)], "doc_id bigint, text string")
    got = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in jobs.tokenize_documents(spark, str(tmp_path)).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    assert got[2] == (0, nothing, nothing) and got[1][0] == 3 and got[1][2] == hashlib.sha256(b"Hello  world").hexdigest()
    write(spark, str(tmp_path), "embeddings", [(i, [i / 7, i * i / 50, 0.5]) for i in range(20)] + [(99, None)], "vec_id bigint, embedding array<float>")
    rows = jobs.whiten_embeddings(spark, str(tmp_path)).collect()
    assert len(rows) == 60 and {r.n for r in rows} == {20} and max(r.identity_error for r in rows) < 1e-9
