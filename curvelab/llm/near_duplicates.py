"""Group near-duplicate documents by fingerprints that differ in few bits.

A fingerprint has 64 bits.  A bit is set if it is set in over half of the
hashes of the document's shingles, so similar texts get similar fingerprints.

Fingerprints at a distance of at most two bits agree in at least six of their
eight bytes.  An inverted index lists the fingerprints that hold given bytes at
given positions; each pair in a list tallies the positions whose bytes it
shares, and pairs that reach the guaranteed number are compared bit by bit.
One byte per list entry would leave lists that hold a fixed share of all
fingerprints, so entries join half of the positions: of four groups of two
bytes, two bits leave at least two groups equal, hence six entries a
fingerprint cover every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curvelab.llm.components import connected_components
from curvelab.session import cut_lineage

#: Lists longer than this are linked through shared neighbours instead.
LONG_LIST = 2048
_SEED = 42


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The fingerprint of a text; words are separated by ASCII white space."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    end = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    start = np.append(0, end[:-1] + 1)
    width = min(shingle, len(words))
    count, digest, seed = len(words) - width + 1, xxhash.xxh64_intdigest, _SEED
    spans = zip(start[:count].tolist(), end[width - 1 :].tolist())
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in spans), "<u8", count)
    total = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 14):
        part = hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        total += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.uint16)
    return int(np.packbits(2 * total > count, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = 3, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``fingerprint``, as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch["_text"]], np.uint64)
            yield pa.record_batch([*[batch[c] for c in keep], pa.array(prints.view(np.int64))], names=[*keep, "fingerprint"])

    kinds = dict(docs.dtypes)
    schema = ", ".join([*[f"`{c}` {kinds[c]}" for c in keep], "fingerprint bigint"])
    return docs.select(*[F.col(f"`{c}`") for c in keep], F.col(text_col).cast("binary").alias("_text")).mapInArrow(run, schema)


def links_in_list(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Pairs that connect whatever is within ``max_bits`` in one list."""
    sorted_prints = np.sort(prints).view(np.uint64)
    differ = sorted_prints[:, None] ^ sorted_prints[None, :]
    shared = (differ.view(np.uint8).reshape(*differ.shape, 8) == 0).sum(2, dtype=np.uint8)
    near = shared >= 8 - max_bits
    near[near] = np.bitwise_count(differ[near]) <= max_bits
    label = np.arange(len(prints))
    while True:
        lower = np.where(near, label, len(label)).min(1)
        if (lower == label).all():
            break
        label = lower
    names = sorted_prints.view(np.int64).tolist()
    return [(names[i], names[k]) for i, k in enumerate(label) if i != k]


def fingerprint_links(prints: DataFrame, max_bits: int = 2, long_list: int = LONG_LIST) -> DataFrame:
    """Edges (a, b) that connect the distinct ``fingerprint`` values within
    ``max_bits`` (0, 1 or 2) of each other; not every such pair is an edge."""
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    groups = [0xFFFF << 16 * k for k in range(4)]
    masks = [a | b for a, b in combinations(groups, 2)]
    signed = lambda x: F.lit(x - (1 << 64) if x >> 63 else x).cast("bigint")
    entries = F.array(*[F.struct(F.lit(k).alias("places"), F.col("fingerprint").bitwiseAND(signed(m)).alias("bytes")) for k, m in enumerate(masks)])
    index = prints.select("fingerprint", F.explode(entries).alias("entry"))
    long = index.groupBy("entry").count().where(F.col("count") > long_list).select("entry")
    lists = (
        index.join(long, "entry", "left_anti").groupBy("entry")
        .agg(F.collect_list("fingerprint").alias("prints")).where(F.size("prints") > 1).select("prints")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [p for x in batch["prints"] for p in links_in_list(x.values.to_numpy(), max_bits)]
            yield pa.record_batch([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], names=["a", "b"])

    # The members of a long list meet in shared neighbours: at two bits both
    # are one bit from a common value, at one bit they differ in a named bit.
    # No meeting point has more than 65 members, however long the list.
    own, flipped = F.col("fingerprint"), [F.col("fingerprint").bitwiseXOR(signed(1 << k)) for k in range(64)]
    meet = lambda value, bit: F.struct(value.alias("value"), F.lit(bit).alias("bit"))
    points = {
        0: [meet(own, 0)],
        1: [meet(F.least(own, x), k) for k, x in enumerate(flipped)],
        2: [meet(own, 0), *[meet(x, 0) for x in flipped]],
    }[max_bits]
    around = index.join(long, "entry", "left_semi").select("fingerprint").distinct()
    met = around.select("fingerprint", F.explode(F.array(*points)).alias("point"))
    lowest = F.min("fingerprint").over(Window.partitionBy("point"))
    shared = met.select(F.col("fingerprint").alias("a"), lowest.alias("b")).where("a <> b")
    return lists.mapInArrow(link, "a bigint, b bigint").union(shared)


def near_duplicate_groups(
    docs: DataFrame,
    shingle: int = 3,
    max_bits: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    long_list: int = LONG_LIST,
) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns ``id_col``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id that the document can reach over links
    of at most ``max_bits`` differing bits, its own included.  Letters A to Z
    count as lower case.  A text of fewer words than ``shingle`` is one
    shingle; one without words, or NULL, has fingerprint zero.  Rows without
    an id never give a group its id unless no other row is in it.
    """
    prints = cut_lineage(with_fingerprints(docs, shingle, text_col, (id_col,)))
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min(id_col).alias("_first")))
    labelled = _with_component(distinct, max_bits, long_list)
    smallest = labelled.groupBy("_component").agg(F.min("_first").alias("component_id"))
    groups = labelled.join(smallest, "_component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        F.col(f"`{id_col}`"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def _with_component(distinct: DataFrame, max_bits: int, long_list: int) -> DataFrame:
    """Distinct fingerprints with the smallest one they can reach."""
    linked = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits, long_list))
    return distinct.join(linked, distinct.fingerprint == linked.node, "left").select(
        *distinct.columns, F.coalesce("component", "fingerprint").alias("_component")
    )


def one_per_group(
    docs: DataFrame,
    shingle: int = 3,
    max_bits: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    long_list: int = LONG_LIST,
) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: that of smallest id,
    or any one where no row of the group has an id.

    Rows count by id and text together, so texts of different groups stay even
    if they share an id or have none.  Columns ``_row_hash`` and
    ``_row_hash2`` of the input are not returned.
    """
    # A row is known by 96 bits of hash, which are never NULL.
    row = {"_row_hash": F.xxhash64(id_col, text_col), "_row_hash2": F.hash(id_col, text_col)}
    marked = docs.withColumns(row)
    prints = with_fingerprints(marked, shingle, text_col, (id_col, *row))
    which = F.struct(*row)
    pick = lambda value, order: F.coalesce(F.min_by(value, order), F.min(value))
    distinct = cut_lineage(
        prints.groupBy("fingerprint").agg(F.min(id_col).alias("_first"), pick(which, F.col(id_col)).alias("_kept"))
    )
    kept = _with_component(distinct, max_bits, long_list).groupBy("_component").agg(pick(F.col("_kept"), F.col("_first")).alias("_kept"))
    return marked.join(kept.select("_kept.*"), [*row], "left_semi").dropDuplicates([*row]).drop(*row)
