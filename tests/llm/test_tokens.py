"""Tokens against the tiktoken library, and tables after appends and edits."""

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from curvelab.llm import tokens


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def vocabulary(request):
    return tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], request.param))


@pytest.fixture(scope="module")
def library(vocabulary):
    ids = tokens._encoder(vocabulary).ids
    return tiktoken.Encoding("test", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ids, special_tokens={})


def some_texts():
    rng = random.Random(2)
    signs = ["a", "b", "the", "ing", " ", "  ", "\n", "\t", "'s", "'ll", "é", "ß", "北京", "🙂", "1", "2026", "...", "<|endoftext|>", "\u200b", "\x1c", "\u00a0", "İ", "²"]
    return [
        None, "", " ", "\n\n \n", "Hello, world!  It's fine. ", "<|endoftext|>", "x" * 30_000, " " * 5000 + "y", "ab" * 9000, "na" * 3000 + "n",
        *["".join(rng.choice(signs) for _ in range(rng.randint(1, 60))) for _ in range(400)],
    ]


def test_same_as_the_library_and_back(spark, vocabulary, library):
    texts = some_texts()
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "id int, text string, Tokens string").repartition(3)
    got = tokens.decode_tokens(tokens.encode_texts(docs, vocabulary), vocabulary).collect()
    assert len(got) == len(texts)
    for r in got:
        text = texts[r.id] or ""
        assert np.frombuffer(r.tokens, "<u4").tolist() == library.encode_ordinary(text), repr(text[:80])
        assert (r.text, r.n_tokens, bytes(r.decoded)) == (texts[r.id], len(r.tokens) // 4, text.encode())


def test_bytes_that_are_not_utf8_and_empty_tables(spark, vocabulary, library):
    docs = spark.createDataFrame([(bytearray(b"ok \xff\xfe then"),)], "text binary").select(F.col("text").cast("string").alias("text"))
    row = tokens.encode_texts(docs, vocabulary, keep_text=False).first()
    assert np.frombuffer(row.tokens, "<u4").tolist() == library.encode_ordinary("ok �� then")
    none = tokens.encode_texts(docs.where("false"), vocabulary)
    assert tokens.decode_tokens(none, vocabulary).collect() == []


def test_appends_and_edits(vocabulary, library):
    encoder, rng = tokens._encoder(vocabulary), random.Random(4)
    draw = lambda most: "".join(rng.choice(["in", "ter", "nation", "al", "e", "s", "a", "un", "é", "st"]) for _ in range(rng.randint(0, most))).encode()

    def whole(data):
        table = [-1]
        encoder.extend(table, data)
        return table

    data, table = b"", [-1]
    for _ in range(60):
        data += draw(6)
        encoder.extend(table, data)
        assert table == whole(data)
    assert encoder.walk_back(table) == library._encode_single_piece(data)
    for _ in range(300):
        start = rng.randint(0, len(data))
        data, table = encoder.replace(table, data, start, min(len(data), start + rng.randint(0, 9)), draw(3))
        assert table == whole(data)


def test_ranks_without_a_gap():
    with pytest.raises(ValueError):
        tokens._encoder(b"YQ== 1\n")
    with pytest.raises(ValueError):
        tokens._encoder(b"YQ== 0\n")
