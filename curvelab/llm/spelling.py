"""Groups the spellings of a word around the most frequent one.

Two words are near if one inserted, deleted or replaced character turns one
into the other.  The letters of a word, repeated ones numbered (e1, e2, ...),
are a set, and the sets of two near words differ in at most two members.  So
with all possible members dealt to ``PARTS`` parts, the sets agree in all parts
but two at most.  A word gets one signature for each choice of parts that may
differ, and near words share at least one.  Such an edit also leaves the first
or the last half of a word as it was, which is part of the signature and keeps
apart words that merely have the same letters.  Words are joined on equal
signatures, and their edit distance is then computed.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvelab.session import cut_lineage

PARTS = 4
#: Latin letters, with the accented ones of Western Europe.
WORD_PATTERN = "[A-Za-zÀ-ÿ]+"
#: How a word may share a signature: with one of its own length, or with one
#: that is a character longer or shorter.
_SAME, _SHORTER, _LONGER = 0, 1, 2


def text_words(text: Column) -> Column:
    """The words of a text in order, A to Z in lower case; NULL for NULL."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.regexp_extract_all(F.translate(text, upper, upper.lower()), F.lit(WORD_PATTERN), F.lit(0))


def _letter_parts(word: Column) -> Column:
    """The numbered letters of a word as one hash for each part they are dealt to."""
    def numbered(letter: Column) -> Column:
        times = F.char_length(word) - F.char_length(F.replace(word, letter, F.lit("")))
        return F.transform(F.sequence(F.lit(1), times), lambda i: F.xxhash64(letter, i))

    members = F.flatten(F.transform(F.array_distinct(F.split(word, "")), numbered))
    none = F.lit(0).cast("bigint")
    return F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda part: F.aggregate(
        F.filter(members, lambda m: F.pmod(m, F.lit(PARTS)) == part), none, lambda a, m: a.bitwiseXOR(m)
    ))


def _signatures(word: Column, parts: Column) -> Column:
    """An array of (``signature``, ``role``) for a word."""
    size = F.char_length(word)
    out = []
    for role, open_parts, length in ((_SAME, 2, size), (_SHORTER, 1, size), (_LONGER, 1, size - 1)):
        middle = F.floor(length / 2).cast("int")
        halves = (F.substring(word, F.lit(1), middle), F.substring(word, size - length + middle + 1, size))
        for choice in itertools.combinations(range(PARTS), open_parts):
            kept = [parts[i] for i in range(PARTS) if i not in choice]
            for side, half in enumerate(halves):
                label = F.lit(f"{choice} {side}")
                out.append(F.struct(F.xxhash64(label, length, half, *kept).alias("signature"), F.lit(role).alias("role")))
    return F.array(*out)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (``word``, ``n``; no word twice) that are one edit
    apart, each pair both ways: ``word``, ``n``, ``near``, ``near_n``."""
    marked = words.select("word", "n", _letter_parts(F.col("word")).alias("parts")).select(
        "word", "n", F.explode(_signatures(F.col("word"), F.col("parts"))).alias("s")
    ).select("s.*", "word", "n")
    a, b = marked.alias("a"), marked.alias("b")
    same = (F.col("a.role") == _SAME) & (F.col("b.role") == _SAME) & (F.col("a.word") < F.col("b.word"))
    longer = (F.col("a.role") == _SHORTER) & (F.col("b.role") == _LONGER)
    pairs = a.join(b, (F.col("a.signature") == F.col("b.signature")) & (same | longer)).where(
        F.levenshtein("a.word", "b.word", 1) == 1
    )
    sides = [F.struct(F.col(f"{x}.word").alias("word"), F.col(f"{x}.n").alias("n"), F.col(f"{y}.word").alias("near"), F.col(f"{y}.n").alias("near_n")) for x, y in ("ab", "ba")]
    once = pairs.select(*[side.alias(f"_{i}") for i, side in enumerate(sides)]).distinct()
    return once.select(F.explode(F.array("_0", "_1")).alias("p")).select("p.*")


def _with_roots(forms: DataFrame) -> DataFrame:
    """``forms`` (``word``, ``form``, ...) with ``root``, the last of the forms
    that follow from a word.  Every round doubles the steps taken."""
    forms = cut_lineage(forms.withColumn("root", F.coalesce("form", "word")))
    steps = forms.where("form is not null").select("word", "root")
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        steps = cut_lineage(steps.join(ahead, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")))
        if steps.where("moved").isEmpty():
            break
        steps = steps.drop("moved")
    last = steps.select("word", F.col("root").alias("_root"))
    return forms.join(last, "word", "left").withColumn("root", F.coalesce("_root", "root")).drop("_root")


def group_spellings(words: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """The spelling that each word of a corpus is probably meant to be.

    ``words`` has a column ``word`` with one row per occurrence; NULLs are
    ignored and other columns may be there.  Words of at least ``min_length``
    characters that occur ``min_count`` times or more are compared.  The
    ``form`` of a word is its most frequent near word (of equally frequent ones
    the first in code-point order), if that occurs ``ratio`` times as often or
    more, else NULL.  ``root`` is where the chain of forms ends, the word itself
    if it has none.  Returns ``word``, ``form``, ``root``, ``n`` (occurrences),
    ``n_near`` (near words) and ``form_n`` (occurrences of the form).
    """
    if ratio < 2:
        raise ValueError("a form must occur at least twice as often, or forms could run in a circle")
    counted = words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    kept = cut_lineage(counted.where(F.col("n") >= min_count))
    best = near_words(kept).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("_best")
    )
    often = -F.col("_best.n") >= ratio * F.col("n")
    forms = kept.join(best, "word", "left").select(
        "word", F.when(often, F.col("_best.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"), F.when(often, -F.col("_best.n")).alias("form_n"),
    )
    return _with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")
