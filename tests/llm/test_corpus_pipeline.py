"""The pipeline's stages on small and odd tables."""

from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_mixture_takes_whole_documents_whatever_their_ids(spark, tmp_dir):
    # three sources of equal size: the first is wanted most and comes twice
    text = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    rows = [(None, text("a", 40), "en", "a", 1), (None, text("b", 60), None, "a", 1), (3, text("c", 50), "en", "b", 1), (3, text("d", 50), "en", "b", 1)]
    rows += [(7, text("e", 50), "en", None, 1)] * 2 + [(8, None, None, None, None), (9, "  ", "en", "b", 2)]
    mixed = corpus_pipeline.mixed_sources(spark, spark.createDataFrame(rows, SCHEMA), tmp_dir)
    words = Counter()
    for r in mixed.collect():
        assert len(r.text.split()) == r.n_words
        words[r.source] += r.n_words
    # 450 words by weights 5, 2, 1; at most 200 of a source, the rest shared again
    assert words["a"] == 200 and 165 <= words["b"] <= 167 and 82 <= words[None] <= 84


def test_mixture_is_written_in_its_order(spark, tmp_dir):
    # made-up documents of one block each; source a is wanted most and comes twice
    rows = [(i, " ".join(f"{name}{i}" for _ in range(4096)), "en", name, 1) for name in "abc" for i in range(8)]
    corpus_pipeline.mixed_sources(spark, spark.createDataFrame(rows, SCHEMA), tmp_dir).write.parquet(f"{tmp_dir}/mixed")
    mixed = spark.read.parquet(f"{tmp_dir}/mixed").orderBy("slot").collect()
    assert [r.slot for r in mixed] == list(range(len(mixed))) and len(mixed) >= 35
    assert all({r.source for r in mixed[i:i + 12]} == {"a", "b", "c"} for i in (0, 12, 24))
    begins = {(r.source, r.doc_id, r.copy): r.slot for r in mixed}
    assert all(begins["a", i, 1] < begins["a", i, 2] for i in range(8))


def test_whole_pipeline_keeps_one_of_each_clean_text(spark, tmp_dir):
    names = ["river", "stone", "market", "garden", "winter", "teacher", "bridge", "window", "harbour", "letter", "forest", "kitchen"]
    text = lambda k: ". ".join(" ".join(names[(k * 7 + i * j + j) % 12] + str((k * i + j) % 89) for j in range(1, 9)) for i in range(1, 15)) + "."
    noise = "!!! $$$ ### " * 60
    rows = [(i, text(i), "en", "web", 1) for i in range(20)] + [(100 + i, text(i), "en", "web", 1) for i in range(5)]
    rows += [(200 + i, noise + str(i), "en", "web", 1) for i in range(20)] + [(300, None, None, None, None), (None, text(50), None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_dir}/documents.parquet")
    labels = [(i, 1) for i in range(20)] + [(200 + i, 0) for i in range(20)]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{tmp_dir}/labels.parquet")
    item = [("q1", " ".join(text(3).split()[20:40]))]
    spark.createDataFrame(item, "item_id string, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    result = corpus_pipeline.run(spark, tmp_dir).collect()
    assert {r.doc_id for r in result} == {None, *range(20)} - {3}
