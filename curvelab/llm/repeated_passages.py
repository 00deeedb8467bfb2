"""Remove passages that already occur in an earlier document.

A passage is a string of ``window`` bytes.  Every byte of a document that lies
in a passage which also starts in a document with a smaller id is removed, so
the earliest document keeps the only copy.

The suffixes of all texts are ordered by a radix sort that begins with the most
significant digit and stops at ``window`` bytes.  The suffixes it leaves in one
group are exactly the repeated passages.

* The first digit spreads the suffixes over the cluster.  It is the smallest
  hash of the short strings inside a suffix's first ``window`` bytes, so it
  depends on those bytes alone, and neighbouring suffixes mostly share it.  A
  run of neighbours with one digit travels as a single string.
* A digit that occurs in one place only ends the sort for its suffixes: their
  text is never shuffled.
* The other suffixes are sorted eight bytes at a time inside their bucket.

Documents are dealt into blocks by a hash of their id.  Equal runs of a block
are merged before they leave it, so a passage that a third of all documents
share reaches its bucket once per block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvelab.llm.blocks import binary_array, block_count, byte_column, packed, unpacked, without

BLOCK_BYTES = 4 << 20
_PIECE = 1 << 18
_LOW = np.uint64((1 << 48) - 1)
_NO_ID = np.iinfo(np.int64).max


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def first_digits(text: np.ndarray, window: int) -> np.ndarray:
    """The first digit of the suffix at each position that has ``window`` bytes."""
    h, width, factor = text.astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
    while width * 2 <= max(1, window // 3):
        h = h[:-width] * np.uint64(factor) + h[width:]
        factor, width = factor * factor % (1 << 64), width * 2
    h, span, covered = _mixed(h), window - width + 1, 1
    while covered * 2 <= span:
        h = np.minimum(h[:-covered], h[covered:])
        covered *= 2
    rest = span - covered
    return _mixed(np.minimum(h[: len(h) - rest], h[rest:]))


def digit_runs(text: np.ndarray, offsets: np.ndarray, window: int):
    """Runs of neighbouring suffixes with one first digit.

    Returns for each run its row, the position of its first suffix in
    ``text``, its number of suffixes and its digit.
    """
    found, row, rows = [], 0, len(offsets) - 1
    while row < rows:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _PIECE, "right")) - 1)
        begin, piece = offsets[row], text[offsets[row] : offsets[last]]
        if len(piece) >= window:
            digit = first_digits(piece, window)
            cut = np.zeros(len(digit) + 1, bool)
            cut[1:-1] = digit[1:] != digit[:-1]
            edges = offsets[row : last + 1] - begin
            cut[edges[edges < len(digit)]] = True
            cut[0] = True
            start = np.flatnonzero(cut[:-1])
            stop = np.append(start[1:], len(digit))
            owner = np.searchsorted(edges, start, "right") - 1
            stop = np.minimum(stop, edges[owner + 1] - window + 1)
            real = stop > start
            start, stop, owner = start[real], stop[real], owner[real]
            found.append((owner + row, start + begin, stop - start, digit[start]))
        row = last
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))


def smallest_owner(text: np.ndarray, start: np.ndarray, owner: np.ndarray, window: int) -> np.ndarray:
    """For each suffix the smallest owner of a suffix with the same first
    ``window`` bytes: eight bytes a pass, groups of one leave the sort."""
    result, padded = owner.copy(), np.concatenate([text, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(text) + 1,), "<u8", padded, strides=(1,))
    left, group = np.arange(len(start)), np.zeros(len(start), np.int64)
    for depth in range(0, window, 8):
        digit = eight[start[left] + depth]
        if window - depth < 8:
            digit = digit & np.uint64((1 << 8 * (window - depth)) - 1)
        order = np.lexsort((digit, group))
        left, group, digit = left[order], group[order], digit[order]
        new = np.ones(len(left) + 1, bool)
        new[1:-1] = (group[1:] != group[:-1]) | (digit[1:] != digit[:-1])
        alone = new[:-1] & new[1:]
        group = np.cumsum(new[:-1])
        left, group = left[~alone], group[~alone]
        if not len(left):
            return result
    heads = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    smallest = np.minimum.reduceat(owner[left], heads)
    result[left] = np.repeat(smallest, np.diff(np.append(heads, len(left))))
    return result


def earlier_copies(texts: list[bytes], owner: np.ndarray, digit: np.ndarray, window: int):
    """Which suffixes of each run also occur with a smaller owner.

    Returns (run, first suffix, suffixes) of each maximal stretch.
    """
    numbers: dict[bytes, int] = {}
    variant = np.fromiter((numbers.setdefault(t, len(numbers)) for t in texts), np.int64, len(texts))
    unique = list(numbers)
    first = np.full(len(unique), _NO_ID)
    np.minimum.at(first, variant, owner)
    digits = np.zeros(len(unique), digit.dtype)
    digits[variant] = digit
    size = np.fromiter(map(len, unique), np.int64, len(unique)) - window + 1
    later = np.flatnonzero(owner > first[variant])
    runs, starts, sizes = [later], [np.zeros(len(later), np.int64)], [size[variant[later]]]

    _, place, shared = np.unique(digits, return_inverse=True, return_counts=True)
    mixed = np.flatnonzero(shared[place] > 1)
    if len(mixed):
        text = np.frombuffer(b"".join(unique[v] for v in mixed), np.uint8)
        count = size[mixed]
        base = np.cumsum(count + window - 1) - (count + window - 1)
        head = np.cumsum(count) - count
        inside = np.arange(count.sum()) - np.repeat(head, count)
        own = np.repeat(first[mixed], count)
        covered = smallest_owner(text, np.repeat(base, count) + inside, own, window) < own
        edge = np.diff(np.concatenate([[0], covered.view(np.int8), [0]]))
        edge[head] = covered[head]
        stops = np.zeros(len(covered) + 1, bool)
        stops[1:] = covered & np.append(~covered[1:] | np.isin(np.arange(1, len(covered)), head), True)
        begin, end = np.flatnonzero(edge[:-1] == 1), np.flatnonzero(stops)
        which = mixed[np.searchsorted(head, begin, "right") - 1]
        # every run that owns the variant first gets the variant's stretches
        order = np.flatnonzero(owner == first[variant])
        order = order[np.argsort(variant[order], kind="stable")]
        low = np.searchsorted(variant[order], which, "left")
        times = np.searchsorted(variant[order], which, "right") - low
        at = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
        runs.append(order[at])
        starts.append(np.repeat(inside[begin], times))
        sizes.append(np.repeat(end - begin, times))
    return np.concatenate(runs), np.concatenate(starts), np.concatenate(sizes)


def _block(table: pa.Table):
    """Texts of a block, ids and a row order that does not depend on arrival."""
    text, offsets = byte_column(table["_text"])
    ids = table["_id"].fill_null(_NO_ID).to_numpy()
    view = memoryview(text)
    tie = np.fromiter((xxhash.xxh64_intdigest(view[a:b]) for a, b in zip(offsets[:-1], offsets[1:])), np.uint64, len(ids))
    return text, offsets, ids, np.lexsort((tie, ids))


def _slices(text: np.ndarray, start: np.ndarray, size: np.ndarray, window: int) -> list[bytes]:
    raw = text.tobytes()
    return [raw[a:b] for a, b in zip(start.tolist(), (start + size + window - 1).tolist())]


def _bucket(digit: np.ndarray, buckets: int) -> np.ndarray:
    return ((digit >> np.uint64(40)) * np.uint64(buckets)) >> np.uint64(24)


def _by_bucket(digit: np.ndarray, buckets: int):
    """(bucket, positions) for digits, which need not be sorted."""
    bucket = _bucket(digit, buckets).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.append(True, np.diff(bucket[order]) != 0)) if len(order) else []
    for a, b in zip(edges, [*edges[1:], len(order)]):
        yield int(bucket[order[a]]), order[a:b]


def _rows(names: tuple[str, str], rows: list[tuple[int, bytes]], block: int | None = None) -> pa.Table:
    key, value = names
    columns = {key: pa.array([r[0] for r in rows], pa.int32())}
    if block is not None:
        columns["_block"] = pa.array([block] * len(rows), pa.int32())
    return pa.table(columns | {value: pa.array([r[1] for r in rows], pa.binary())})


def _low_bytes(digit: np.ndarray) -> bytes:
    return np.ascontiguousarray(digit.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def _from_low_bytes(raw: bytes) -> np.ndarray:
    wide = np.zeros((len(raw) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(raw, np.uint8).reshape(-1, 6)
    return wide.reshape(-1).view("<u8")


def repeated_digits(digit: np.ndarray, size: np.ndarray) -> list[np.ndarray]:
    """The digits of each block that occur more than once among those of all
    blocks; ``size`` tells how many of ``digit`` are of each block.

    All blocks share one sort, so the time follows the number of digits, however
    many blocks they come from.
    """
    order = np.argsort(digit, kind="stable")
    same = digit[order[1:]] == digit[order[:-1]]
    several = np.zeros(len(digit), bool)
    several[order[1:][same]] = several[order[:-1][same]] = True
    ends = np.cumsum(size)
    return [digit[a:b][several[a:b]] for a, b in zip((ends - size).tolist(), ends.tolist())]


def drop_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    whole_characters: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove the passages of ``docs`` that occur in a document of smaller id.

    Returns one row per input row: its columns, with ``text_col`` holding what
    is left, and ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed
    runs).  What is left is binary, because a removed run may begin inside a
    character; with ``whole_characters`` a character of which a byte goes is
    removed whole, and the column stays a string.

    NULL texts count as empty and texts shorter than ``window`` lose nothing.
    Rows with the same id do not remove each other's text; rows without an id
    come after all others.  Input columns named like an added one are replaced.
    """
    docs = without(docs, "n_bytes", "n_removed", "n_spans", "_block", "_id", "_text")
    blocks = block_count(docs, F.octet_length(text_col), block_bytes)
    others = [c for c in docs.columns if c != text_col]
    dealt = docs.select(
        F.pmod(F.xxhash64(F.col(id_col).cast("bigint")), F.lit(blocks)).cast("int").alias("_block"),
        F.col(id_col).cast("bigint").alias("_id"),
        F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("_text"),
        *[F.col(f"`{c}`") for c in others],
    ).repartition(blocks, "_block")

    def digits(key, table):
        text, offsets, *_ = _block(table)
        digit = np.unique(digit_runs(text, offsets, window)[3])
        return _rows(("_bucket", "digits"), [(b, _low_bytes(digit[at])) for b, at in _by_bucket(digit, blocks)], key[0].as_py())

    def in_several_blocks(table):
        raw = table["digits"].to_pylist()
        kept = repeated_digits(_from_low_bytes(b"".join(raw)), np.fromiter((len(x) // 6 for x in raw), np.int64, len(raw)))
        return _rows(("_block", "digits"), [(b, _low_bytes(x)) for b, x in zip(table["_block"].to_pylist(), kept) if len(x)])

    def shared_runs(key, left, right):
        rows = []
        if left.num_rows and right.num_rows:
            text, offsets, ids, order = _block(left)
            row, start, size, digit = digit_runs(text, offsets, window)
            shared = np.isin(digit & _LOW, np.concatenate([_from_low_bytes(x) for x in right["digits"].to_pylist()]))
            row, start, size, digit = row[shared], start[shared], size[shared], digit[shared]
            texts, owner = _slices(text, start, size, window), ids[row]
            first: dict[bytes, int] = {}
            for t, o in zip(texts, owner.tolist()):
                if first.get(t, _NO_ID) >= o:
                    first[t] = o
            kept = np.fromiter((first[t] == o for t, o in zip(texts, owner.tolist())), bool, len(texts))
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            at = np.flatnonzero(kept)
            for b, part in _by_bucket(digit[at], blocks):
                p = at[part]
                value = packed(owner[p], place[row[p]].astype(np.int32), start[p] - offsets[row[p]], size[p].astype(np.int32), digit[p].astype(np.uint32), b"".join(texts[i] for i in p))
                rows.append((b, value))
        return _rows(("_bucket", "runs"), rows, key[0].as_py())

    def sorted_bucket(table):
        parts = [unpacked(x) for x in table["runs"].to_pylist()]
        owner, place, start, size, digit = (np.concatenate(x) for x in list(zip(*parts))[:5])
        block = np.repeat(table["_block"].to_numpy(), [len(p[0]) for p in parts])
        text = np.frombuffer(b"".join(p[5] for p in parts), np.uint8)
        length = size.astype(np.int64) + window - 1
        texts = _slices(text, np.cumsum(length) - length, size.astype(np.int64), window)
        run, begin, count = earlier_copies(texts, owner, digit, window)
        order = np.argsort(block[run], kind="stable")
        run, begin, count = run[order], begin[order], count[order]
        edges = np.flatnonzero(np.append(True, np.diff(block[run]) != 0)) if len(run) else []
        rows = [
            (int(block[run[a]]), packed(place[run[a:b]], start[run[a:b]] + begin[a:b], count[a:b]))
            for a, b in zip(edges, [*edges[1:], len(run)])
        ]
        return _rows(("_block", "spans"), rows)

    def removed(left, right):
        text, offsets, ids, order = _block(left)
        row, start, size, digit = digit_runs(text, offsets, window)
        by = np.argsort(digit, kind="stable")
        change = np.zeros(len(text) + 1, np.int32)

        def cover(begin, count):
            np.add.at(change, begin, 1)
            np.add.at(change, begin + count + window - 1, -1)

        if len(by):
            heads = np.flatnonzero(np.append(True, np.diff(digit[by]) != 0))
            owner = ids[row[by]]
            several = np.minimum.reduceat(owner, heads) != np.maximum.reduceat(owner, heads)
            at = by[np.repeat(several, np.diff(np.append(heads, len(by))))]
            if len(at):
                run, begin, count = earlier_copies(_slices(text, start[at], size[at], window), ids[row[at]], digit[at], window)
                cover(start[at[run]] + begin, count)
        for value in right["spans"].to_pylist():
            place, begin, count = unpacked(value)
            cover(offsets[order[place]] + begin, count)
        gone = np.cumsum(change[:-1]) > 0
        if whole_characters and len(gone):
            head = np.flatnonzero((text & 0xC0) != 0x80)
            head = head if len(head) and head[0] == 0 else np.append(0, head)
            gone = np.repeat(np.logical_or.reduceat(gone, head), np.diff(np.append(head, len(text))))
        total = np.append(0, np.cumsum(gone))
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        edge = offsets[:-1][offsets[:-1] < len(text)]
        begins[edge] = gone[edge]
        spans = np.append(0, np.cumsum(begins))
        left_over = binary_array(text[~gone], offsets - total[offsets])
        columns = {c: left[c] for c in others}
        columns[text_col] = left_over.cast(pa.string()) if whole_characters else left_over
        columns["n_bytes"] = pa.array(np.diff(offsets))
        columns["n_removed"] = pa.array(np.diff(total[offsets]))
        columns["n_spans"] = pa.array(np.diff(spans[offsets]).astype(np.int64))
        return pa.table(columns)

    kinds = dict(docs.dtypes)
    schema = ", ".join([*[f"`{c}` {kinds[c]}" for c in others], f"`{text_col}` {'string' if whole_characters else 'binary'}"])
    several = (
        dealt.groupBy("_block").applyInArrow(digits, "_bucket int, _block int, digits binary")
        .groupBy("_bucket").applyInArrow(in_several_blocks, "_block int, digits binary")
    )
    spans = (
        dealt.groupBy("_block").cogroup(several.groupBy("_block"))
        .applyInArrow(shared_runs, "_bucket int, _block int, runs binary")
        .groupBy("_bucket").applyInArrow(sorted_bucket, "_block int, spans binary")
    )
    return (
        dealt.groupBy("_block").cogroup(spans.groupBy("_block"))
        .applyInArrow(removed, f"{schema}, n_bytes bigint, n_removed bigint, n_spans bigint")
        .select(*[F.col(f"`{c}`") for c in docs.columns], "n_bytes", "n_removed", "n_spans")
    )
