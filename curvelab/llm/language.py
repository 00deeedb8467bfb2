"""Tell the language of a text with error-correcting output codes.

Each language has a codeword of bits.  For each bit a binary classifier over
letter trigrams says on which side a text lies.  A text gets the language whose
codeword disagrees least with all bits, weighted by how well each bit keeps the
languages apart; a wrong bit is outvoted by the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvelab.llm.blocks import byte_column, small_batches, without

SLOTS = 4096
UNKNOWN = "und"
_SHARPNESS = 12.0

_folded = np.full(256, 32, np.uint8)
_folded[97:123] = _folded[65:91] = np.arange(97, 123)
_folded[128:] = np.arange(128, 256)


def trigram_shares(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How a text's trigrams spread over :data:`SLOTS` hash slots, per text.

    Everything but letters and characters beyond ASCII counts as a space;
    trigrams with two spaces in a row are left out.
    """
    rows = len(offsets) - 1
    text = _folded[data]
    total = np.zeros((rows, SLOTS), np.float32)
    wide = text.astype(np.uint32)
    gram = (wide[:-2] << 16) | (wide[1:-1] << 8) | wide[2:]
    slot = (gram * np.uint32(2654435761)) >> np.uint32(20)
    real = ~((text[1:-1] == 32) & ((text[:-2] == 32) | (text[2:] == 32)))
    for r in range(rows):
        a, b = offsets[r], offsets[r + 1] - 2
        if b > a:
            count = np.bincount(slot[a:b][real[a:b]], minlength=SLOTS)
            total[r] = count / max(1, count.sum())
    return total


def codewords(classes: int, seed: int = 0) -> np.ndarray:
    """One row of +1 and -1 per class: all splits of up to six classes, for
    more the best of many random codes."""
    if classes < 2:
        return np.zeros((classes, 0), int)
    if classes <= 6:
        splits = np.arange(1, 1 << (classes - 1))
        return np.array([[1 if k == 0 or not s >> (k - 1) & 1 else -1 for s in splits] for k in range(classes)]).reshape(classes, -1)
    rng, best, widest = np.random.default_rng(seed), None, -1
    for _ in range(200):
        code = rng.choice([-1, 1], (classes, 15 * int(np.ceil(np.log2(classes)))))
        code = code[:, np.abs(code.sum(0)) < classes]
        apart = (code.shape[1] - code @ code.T) // 2 + np.eye(classes, dtype=int) * code.shape[1]
        if apart.min() > widest:
            best, widest = code, apart.min()
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    bits: np.ndarray
    weights: np.ndarray

    def decode(self, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest language of each text and the share of belief in it."""
        if len(self.languages) == 1:
            return np.zeros(len(shares), int), np.ones(len(shares))
        margin = shares @ self.bits * _SHARPNESS
        loss = np.logaddexp(0, -margin[:, None, :] * self.code[None]) @ self.weights
        belief = np.exp(loss.min(1, keepdims=True) - loss)
        return loss.argmin(1), 1 / belief.sum(1)


def fit_language_model(languages: list[str], profiles: np.ndarray) -> LanguageModel:
    """From the mean trigram shares of each language."""
    code = codewords(len(languages))
    if not code.size:
        return LanguageModel(languages, code, np.zeros((SLOTS, 0), np.float32), np.zeros(0))
    smooth = profiles + 1e-5
    logs = [np.log(smooth[code[:, b] > 0].mean(0)) - np.log(smooth[code[:, b] < 0].mean(0)) for b in range(code.shape[1])]
    bits = np.stack(logs, 1).astype(np.float32)
    # the mean loss of each bit on the languages' own profiles
    loss = np.logaddexp(0, -(profiles @ bits) * code * _SHARPNESS).mean(0)
    weights = np.exp(-loss)
    return LanguageModel(languages, code, bits, weights / weights.sum() * 4 * np.log2(len(languages)))


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from every row of ``docs`` with a language and a text.

    Each task sums the trigram shares of its texts per language, so what comes
    back does not grow with the rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in small_batches(batches, "_text"):
            shares = trigram_shares(*byte_column(batch["_text"]))
            for r, lang in enumerate(batch["_lang"].to_pylist()):
                sums.setdefault(lang, np.zeros(SLOTS))
                sums[lang] += shares[r]
        for lang, total in sums.items():
            yield pa.record_batch([pa.array([lang], pa.string()), pa.array([total], pa.list_(pa.float64()))], names=["lang", "shares"])

    rows = (
        docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
        .select(F.col(lang_col).cast("string").alias("_lang"), F.col(text_col).cast("binary").alias("_text"))
        .mapInArrow(run, "lang string, shares array<double>")
        .select("lang", F.posexplode("shares").alias("slot", "share"))
        .groupBy("lang", "slot").agg(F.sum("share").alias("share"))
        .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("slot", "share"))).alias("shares"))
        .orderBy("lang").collect()
    )
    profiles = np.array([[s.share for s in r.shares] for r in rows]).reshape(-1, SLOTS)
    return fit_language_model([r.lang for r in rows], profiles / np.maximum(profiles.sum(1, keepdims=True), 1e-9))


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", keep_text: bool = True, unsure: float = 0.6) -> DataFrame:
    """The rows of ``docs`` with ``lang_pred``, ``score`` (0 to 1) and
    ``ambiguous`` (a score below ``unsure``).

    A text that is NULL or has no letter is ``und`` with score 0, as is every
    text if the model has learned no language.
    """
    docs = without(docs, "lang_pred", "score", "ambiguous")
    kept = [c for c in docs.columns if keep_text or c != text_col]
    kinds = dict(docs.dtypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col):
            data, ends = byte_column(batch[text_col])
            letters = (any(map(str.isalpha, data[a:b].tobytes().decode("utf-8", "replace"))) for a, b in zip(ends, ends[1:]))
            known = np.fromiter(letters, bool, len(ends) - 1) & bool(model.languages)
            names, score = np.full(len(known), UNKNOWN, object), np.zeros(len(known))
            if known.any():
                best, belief = model.decode(trigram_shares(data, ends))
                names[known] = np.array(model.languages, object)[best[known]]
                score[known] = belief[known]
            yield pa.record_batch(
                [*[batch[c] for c in kept], pa.array(names, pa.string()), pa.array(score), pa.array(score < unsure)],
                names=[*kept, "lang_pred", "score", "ambiguous"],
            )

    return docs.mapInArrow(run, ", ".join([*[f"`{c}` {kinds[c]}" for c in kept], "lang_pred string, score double, ambiguous boolean"]))
