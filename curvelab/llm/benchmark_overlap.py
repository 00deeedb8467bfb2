"""Find benchmark passages inside documents.

The search is Wu and Manber's for many patterns at once, over words in place
of characters.  A table says for each pair of neighbouring words how far the
search may move ahead because no pattern has that pair nearer to its end.  Only
where it says zero are the patterns that end in this pair fetched from their
bucket and compared word by word.  Patterns of different length are searched
for separately, since a search moves by less than its shortest pattern.

Texts of a batch are searched side by side: each step moves one position in
every stretch of text by its own distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvelab.llm.blocks import block_count, byte_column, small_batches, without
from curvelab.llm.words import HASH_FACTOR, word_hashes
from curvelab.session import scratch_path

#: Bytes of benchmark text that one search holds in memory.
BENCHMARK_BYTES = 4 << 20
_STRETCH = 64


class Patterns:
    """Patterns of one length, given by their first word in ``words``."""

    def __init__(self, length: int, first: np.ndarray, item: np.ndarray, words: np.ndarray):
        self.length, self.block = length, min(2, length)
        last = self._pair(words, first + length - 1)
        order = np.argsort(last, kind="stable")
        self.first, self.item, self.last = first[order], item[order], last[order]
        self.bits = min(24, max(10, int(8 * length * len(first)).bit_length()))
        self.shift = np.full(1 << self.bits, length - self.block + 1, np.uint8 if length < 255 else np.int64)
        for place in range(self.block - 1, length):
            np.minimum.at(self.shift, self._slot(self._pair(words, first + place)), length - 1 - place)

    def _pair(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        return words[at] if self.block == 1 else words[at - 1] * np.uint64(HASH_FACTOR) + words[at]

    def _slot(self, pair: np.ndarray) -> np.ndarray:
        return ((pair ^ (pair >> np.uint64(29))) * np.uint64(HASH_FACTOR)) >> np.uint64(64 - self.bits)

    def search(self, words: np.ndarray, row: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first word in the texts, pattern) wherever all words agree."""
        at = np.arange(self.length - 1, len(words), _STRETCH)
        stop = np.minimum(at + _STRETCH, len(words))
        ends = []
        while len(at):
            step = self.shift[self._slot(self._pair(words, at))]
            ends.append(at[step == 0])
            at = at + np.maximum(step, 1)
            go = at < stop
            at, stop = at[go], stop[go]
        if not ends:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        end = np.concatenate(ends)
        end = end[row[end] == row[end - self.length + 1]]
        pair = self._pair(words, end)
        low, high = np.searchsorted(self.last, pair, "left"), np.searchsorted(self.last, pair, "right")
        times = high - low
        pattern = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
        begin = np.repeat(end, times) - self.length + 1
        for place in range(self.length):
            same = words[begin + place] == known[self.first[pattern] + place]
            begin, pattern = begin[same], pattern[same]
        return begin, pattern


class Benchmark:
    """The windows of some benchmark items, ready to be searched for."""

    def __init__(self, texts: list[str | None], window: int):
        data, offsets = byte_column(pa.array(texts, pa.string()))
        text, start, end, self.words, row = word_hashes(data, offsets)
        self.spelled = [text[a:b].tobytes() for a, b in zip(start, end)]
        count = np.bincount(row, minlength=len(texts))
        head = np.cumsum(count) - count
        self.patterns = []
        for length in np.unique(np.minimum(count[count > 0], window)):
            items = np.flatnonzero(np.minimum(count, window) == length)
            each = count[items] - length + 1
            first = np.repeat(head[items], each) + np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
            self.patterns.append(Patterns(int(length), first, np.repeat(items, each), self.words))

    def occurrences(self, data: np.ndarray, offsets: np.ndarray):
        """(row and word number of the first word, length, item) of each
        occurrence, and the number of words of each row."""
        text, start, end, words, row = word_hashes(data, offsets)
        count = np.bincount(row, minlength=len(offsets) - 1)
        found = [np.zeros((4, 0), np.int64)]
        for p in self.patterns:
            begin, pattern = p.search(words, row, self.words)
            same = [
                all(text[start[b + k] : end[b + k]].tobytes() == self.spelled[f + k] for k in range(p.length))
                for b, f in zip(begin.tolist(), p.first[pattern].tolist())
            ]
            begin, pattern = begin[same], pattern[same]
            number = begin - (np.cumsum(count) - count)[row[begin]]
            found.append(np.stack([row[begin], number, np.full(len(begin), p.length), p.item[pattern]]))
        return np.concatenate(found, axis=1), count


def _merged(begin: np.ndarray, end: np.ndarray) -> tuple[list[int], int]:
    """Overlapping ranges joined, as a flat list, and what they cover."""
    order = np.argsort(begin, kind="stable")
    begin, reach = begin[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(np.append(True, begin[1:] > reach[:-1]))
    begin, end = begin[new], reach[np.append(new[1:], len(reach)) - 1]
    return np.stack([begin, end], 1).ravel().tolist(), int((end - begin).sum())


def find_benchmark_text(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    benchmark_bytes: int = BENCHMARK_BYTES,
) -> DataFrame:
    """Mark the words of each document that belong to a benchmark item.

    Words are runs of digits, letters a to z after lowering A to Z, and
    characters beyond ASCII.  Each run of ``window`` words of an item counts;
    an item with fewer words counts as a whole, one without words not at all.

    Returns the rows of ``docs`` with ``n_words``, ``n_hit`` (words inside an
    occurrence), ``hit_words`` (first word and end of each covered range, in
    turn) and ``item_ids`` (distinct ids with an occurrence, as strings in
    order).  A NULL text has no words.  An item without id still marks words.
    Input columns named like an added one are replaced.

    Benchmarks of any size work: items are searched for in groups of about
    ``benchmark_bytes``, each in its own pass over the documents.  Between passes
    only what was found is written, by the digest of the text it was found in.
    """
    docs = without(docs, "n_words", "n_hit", "hit_words", "item_ids")
    schema = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes)
    added = "n_words bigint, n_hit bigint, hit_words array<bigint>, item_ids array<string>"
    groups = block_count(items, F.octet_length(item_text), benchmark_bytes)
    names, kinds = zip(*(c.split() for c in added.split(", ")))
    nothing = [F.lit(None).cast(kind).alias(name) for name, kind in zip(names, kinds)]

    def search(rows: DataFrame, group: int, columns: str) -> DataFrame:
        """Add what the items of one group hit to what the rows already hold."""
        asked = items.where(F.pmod(F.xxhash64(item_text), F.lit(groups)) == group).select(
            F.col(item_id).cast("string"), F.col(item_text).cast("string")
        ).collect()
        benchmark = Benchmark([r[1] for r in asked], window)
        return rows.mapInArrow(_searched([r[0] for r in asked], benchmark, text_col), f"{columns}, {added}")

    if groups == 1:
        return search(docs.select("*", *nothing), 0, schema)
    folder, digest = scratch_path(docs.sparkSession, "benchmark_hits"), F.sha2(F.col(text_col).cast("binary"), 256).alias("_digest")
    texts = docs.select(text_col, digest, *nothing)
    for group in range(groups - 1):
        hits = search(texts, group, f"`{text_col}` string, _digest string").where("n_hit > 0")
        hits.select("_digest", "hit_words", "item_ids").write.parquet(f"{folder}/group={group}")
    # A text that repeats was searched each time, with the same result.
    once = docs.sparkSession.read.parquet(folder).dropDuplicates(["_digest", "group"])
    known = once.groupBy("_digest").agg(*[F.flatten(F.collect_list(c)).alias(c) for c in ("hit_words", "item_ids")])
    joined = docs.select("*", digest).join(known, "_digest", "left")
    return search(joined.select(*[F.col(f"`{c}`") for c in docs.columns], *nothing[:2], "hit_words", "item_ids"), groups - 1, schema)


def _searched(ids: list[str | None], benchmark: Benchmark, text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col):
            (row, number, length, item), count = benchmark.occurrences(*byte_column(batch[text_col]))
            spans = [x or [] for x in batch["hit_words"].to_pylist()]
            found = [set(x or ()) for x in batch["item_ids"].to_pylist()]
            hit = [0] * len(count)
            order = np.argsort(row, kind="stable")
            edge = np.searchsorted(row[order], np.arange(len(count) + 1))
            for r in range(len(count)):
                own = order[edge[r] : edge[r + 1]]
                if len(own) or spans[r]:
                    old = np.array(spans[r], np.int64).reshape(-1, 2)
                    begin = np.append(old[:, 0], number[own])
                    spans[r], hit[r] = _merged(begin, np.append(old[:, 1], number[own] + length[own]))
                    found[r] |= {ids[i] for i in np.unique(item[own])} - {None}
            new = {
                "n_words": pa.array(count, pa.int64()),
                "n_hit": pa.array(hit, pa.int64()),
                "hit_words": pa.array(spans, pa.list_(pa.int64())),
                "item_ids": pa.array([sorted(x) for x in found], pa.list_(pa.string())),
            }
            yield pa.record_batch([new.get(c, None) if c in new else batch[c] for c in batch.schema.names], names=batch.schema.names)

    return run


def item_digest(item_ids: Column) -> Column:
    """SHA-256 of the ids, joined by commas."""
    return F.sha2(F.array_join(item_ids, ",").cast("binary"), 256)
