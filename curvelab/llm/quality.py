"""Score text quality with a generalised additive model.

The score of a text is the sum of one table entry per feature and one per pair
of features.  Shallow trees learn the tables: round after round, each feature
in turn (then each pair) corrects what all tables together still get wrong.
Scoring looks up and adds, for all texts of a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvelab.llm.blocks import byte_column, small_batches, without
from curvelab.llm.words import HASH_FACTOR, word_hashes

#: Labelled texts that the model learns from, at most.
TRAINING_ROWS = 20_000
BINS = 64
PAIR_BINS = 16

FEATURES = (
    "log_words", "word_length", "distinct_words", "distinct_pairs", "repeated_word", "top_word",
    "upper_case", "symbols", "symbol_runs", "digits", "white_space", "sentence_ends", "lines", "longest_word",
)


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of :data:`FEATURES` per text; zeros for an empty one."""
    rows, size = len(offsets) - 1, np.diff(offsets)
    _, start, end, words, row = word_hashes(data, offsets)
    count = np.bincount(row, minlength=rows)
    many, length = np.maximum(count, 1), np.maximum(size, 1)

    def share(mask: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(mask, dtype=np.int64))
        return total[offsets[1:]] - total[offsets[:-1]]

    def distinct(values: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((values, of))
        values, of = values[order], of[order]
        head = np.flatnonzero(np.append(True, (values[1:] != values[:-1]) | (of[1:] != of[:-1]))[: len(of)])
        most = np.zeros(rows, np.int64)
        np.maximum.at(most, of[head], np.diff(np.append(head, len(of))))
        return np.bincount(of[head], minlength=rows), most

    same_row = row[1:] == row[:-1]
    pairs = (words[1:] * np.uint64(HASH_FACTOR) + words[:-1])[same_row]
    unique, most = distinct(words, row)
    unique_pairs, _ = distinct(pairs, row[1:][same_row])
    repeated = np.bincount(row[1:][same_row & (words[1:] == words[:-1])], minlength=rows)
    longest = np.zeros(rows, np.int64)
    np.maximum.at(longest, row, end - start)
    upper = (data >= 65) & (data <= 90)
    lower = (data >= 97) & (data <= 122)
    digit = (data >= 48) & (data <= 57)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    symbol = ~(upper | lower | digit | space) & (data < 128)
    run = np.append(False, symbol[1:] & symbol[:-1])[: len(data)]
    letters = np.maximum(share(upper | lower), 1)
    return np.stack([
        np.log1p(count), np.bincount(row, end - start, rows) / many, unique / many, unique_pairs / np.maximum(count - 1, 1),
        repeated / many, most / many, share(upper) / letters, share(symbol) / length, share(run) / length,
        share(digit) / length, share(space) / length, share(data == 46) / many, share(data == 10) / many, np.log1p(longest),
    ], axis=1)


@dataclass
class AdditiveModel:
    """Cut points per feature, a start value and the learned tables."""

    cuts: list[np.ndarray]
    pair_cuts: list[np.ndarray]
    start: float = 0.0
    tables: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))

    def bins(self, x: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
        return np.stack([np.searchsorted(c, x[:, k], "right") for k, c in enumerate(cuts)])

    def scores(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        if not len(self.tables):
            return 1 / (1 + np.exp(-total))
        for table, at in zip(self.tables, self.bins(x, self.cuts)):
            total += table[at]
        coarse = self.bins(x, self.pair_cuts)
        for table, (a, b) in zip(self.pair_tables, self.pairs):
            total += table[coarse[a] * PAIR_BINS + coarse[b]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _step(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + 1.0)


def _gain(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient**2 / (weight + 1.0)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Steps of a tree that splits the bins of one feature ``depth`` times."""
    g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    if depth and len(g):
        gain = _gain(g, w) + _gain(gradient.sum() - g, weight.sum() - w)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > _gain(gradient.sum(), weight.sum()) + 1e-9:
            return np.concatenate([_tree(x, y, depth - 1) for x, y in ((gradient[:cut], weight[:cut]), (gradient[cut:], weight[cut:]))])
    return np.full(len(gradient), _step(gradient.sum(), weight.sum()))


def _quarters(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of both features of a pair, its gain and steps."""
    g, w = (x.reshape(PAIR_BINS, PAIR_BINS).cumsum(0).cumsum(1) for x in (gradient, weight))
    parts = []
    for x in (g, w):
        a, left, top, total = x[:-1, :-1], x[:-1, -1:], x[-1:, :-1], x[-1, -1]
        parts.append(np.stack([a, left - a, top - a, total - left - top + a]))
    gain = _gain(*parts).sum(0)
    i, k = np.unravel_index(int(gain.argmax()), gain.shape)
    step = _step(parts[0][:, i, k], parts[1][:, i, k])
    side = (np.arange(PAIR_BINS) > i)[:, None] * 2 + (np.arange(PAIR_BINS) > k)[None, :]
    return float(gain[i, k]), step[side].ravel()


def fit_additive_model(x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.15, n_pairs: int = 6) -> AdditiveModel:
    """Learn to tell ``y`` 1 from 0; without both, the score is constant."""
    if not len(y):
        return AdditiveModel([], [])
    cut = lambda n: [np.unique(np.quantile(c, np.linspace(0, 1, n + 1)[1:-1])) for c in x.T]
    model = AdditiveModel(cut(BINS), cut(PAIR_BINS))
    rate_one = (y.sum() + 0.5) / (len(y) + 1)
    model.start = float(np.log(rate_one / (1 - rate_one)))
    model.tables = np.zeros((x.shape[1], BINS))
    fine, coarse = model.bins(x, model.cuts), model.bins(x, model.pair_cuts)
    total = np.full(len(y), model.start)

    def error() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        return y - p, p * (1 - p)

    def sums(at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.bincount(at, v, n) for v in error())

    for _ in range(rounds):
        for k, at in enumerate(fine):
            step = rate * _tree(*sums(at, BINS))
            model.tables[k] += step
            total += step[at]
    places = {p: coarse[p[0]] * PAIR_BINS + coarse[p[1]] for p in combinations(range(x.shape[1]), 2)}
    gains = {p: _quarters(*sums(at, PAIR_BINS**2))[0] for p, at in places.items()}
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:n_pairs]
    model.pair_tables = np.zeros((len(model.pairs), PAIR_BINS**2))
    for _ in range(rounds // 3):
        for k, p in enumerate(model.pairs):
            step = rate * _quarters(*sums(places[p], PAIR_BINS**2))[1]
            model.pair_tables[k] += step
            total += step[places[p]]
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit the model on ``labels`` (``doc_id``, ``quality`` 0 or 1).

    At most ``max_rows`` labelled documents are read, those with the smallest
    hash of their id, so the choice is even and repeatable.  NULL labels are
    left out; of contradicting labels the lower counts.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("_quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "_text"):
            x = text_features(*byte_column(batch["_text"]))
            yield pa.record_batch([batch["doc_id"], batch["_quality"], pa.array(list(x), pa.list_(pa.float64()))], names=["doc_id", "_quality", "x"])

    # ``chosen`` has at most max_rows rows of two numbers
    learned = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", F.col("_quality").cast("int"), "_text")
    rows = learned.mapInArrow(run, f"doc_id {dict(texts.dtypes)['doc_id']}, _quality int, x array<double>").collect()
    rows.sort(key=lambda r: (r.doc_id, r.x))
    return fit_additive_model(np.array([r.x for r in rows]).reshape(-1, len(FEATURES)), np.array([r._quality for r in rows], float))


def score_quality(docs: DataFrame, model: AdditiveModel, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """The rows of ``docs`` with ``score``, from 0 to 1; higher is better.

    Every text gets a score, an empty or NULL one that of a text without words.
    ``keep_text`` false leaves the text column out.
    """
    docs = without(docs, "score")
    kept = [c for c in docs.columns if keep_text or c != text_col]
    kinds = dict(docs.dtypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col):
            score = model.scores(text_features(*byte_column(batch[text_col])))
            yield pa.record_batch([*[batch[c] for c in kept], pa.array(score)], names=[*kept, "score"])

    return docs.mapInArrow(run, ", ".join([*[f"`{c}` {kinds[c]}" for c in kept], "score double"]))
