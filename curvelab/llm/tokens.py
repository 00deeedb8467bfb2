"""Encodes texts as byte-level BPE tokens of a given vocabulary, and decodes them.

A byte string has one encoding, and that of each of its prefixes ends in one
token.  :class:`PrefixEncoder` stores this last token for every prefix: a token
that ends at a byte is the right one if the prefix before it ends in a token
that merging would leave apart from it.  Walking back from the end gives the
encoding.  The table stays right when bytes are appended, and an edit only
changes the entries near it.
"""

from __future__ import annotations

import base64
import functools
import itertools
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructType

from curvelab.llm.blocks import binary_array, byte_column, small_batches, without

#: How texts are split before merging: English contractions, then letters,
#: digits and other signs with one space before them, then white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Entries that a task remembers before it starts anew; this bounds its memory.
_REMEMBERED = 1 << 19


class PrefixEncoder:
    """The last token of every prefix of a byte string.

    A table has one entry more than the string has bytes; entry i is the last
    token of the first i bytes, and entry 0 is -1.
    """

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.ids = {token: i for i, token in enumerate(tokens)}
        self.sizes = [len(token) for token in tokens]
        self.longest = max(self.sizes)
        if any(bytes([byte]) not in self.ids for byte in range(256)):
            raise ValueError("every single byte must be a token")
        # The automaton takes text, so each byte stands for the character of its number.
        self._ends = ahocorasick.Automaton()
        for i, token in enumerate(tokens):
            self._ends.add_word(token.decode("latin-1"), i)
        self._ends.make_automaton()
        self._apart: dict[tuple[int, int], bool] = {}

    def _merge(self, data: bytes) -> list[bytes]:
        """Merge neighbours into the token of lowest rank until none is left."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranks = [self.ids.get(a + b, len(self.ids)) for a, b in zip(parts, parts[1:])]
            at = min(range(len(ranks)), key=ranks.__getitem__)
            if ranks[at] == len(self.ids):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def stay_apart(self, first: int, second: int) -> bool:
        """Whether two tokens are the encoding of their joined bytes."""
        known = self._apart.get((first, second))
        if known is None:
            if len(self._apart) >= _REMEMBERED:
                self._apart.clear()
            pair = [self.tokens[first], self.tokens[second]]
            known = self._apart[first, second] = self._merge(b"".join(pair)) == pair
        return known

    def extend(self, table: list[int], data: bytes, like: list[int] | None = None, since: int = 0) -> int:
        """Fill ``table``, which holds the entries of some prefix of ``data``,
        for the rest of it.

        With ``like``, the table of a string with the same end as ``data`` from
        byte ``since`` on, this stops where all further entries are those of
        ``like``.  Returns the number of bytes that the table then covers.
        """
        done, same = len(table) - 1, 0
        table.extend([-1] * (len(data) - done))
        shift = 0 if like is None else len(like) - len(table)
        start, sizes, apart, judge = max(0, done - self.longest), self.sizes, self._apart, self.stay_apart
        for end, token in self._ends.iter(data.decode("latin-1"), start):
            end += 1
            if end <= done or table[end] >= 0:
                continue
            begin = end - sizes[token]
            before = table[begin]
            if before < 0:
                right = begin == 0
            else:
                right = apart.get((before, token))
                if right is None:
                    right = judge(before, token)
            if right:
                table[end] = token
                if like is not None and end > since:
                    same = same + 1 if like[end + shift] == token else 0
                    if same == self.longest:
                        del table[end + 1 :]
                        return end
        return len(data)

    def replace(self, table: list[int], data: bytes, start: int, end: int, new: bytes) -> tuple[bytes, list[int]]:
        """``data`` with the bytes from ``start`` to ``end`` replaced by ``new``,
        and its table, computed near the edit only."""
        edited = data[:start] + new + data[end:]
        fresh = table[: start + 1]
        covered = self.extend(fresh, edited, table, start + len(new))
        return edited, fresh + table[covered + 1 + len(data) - len(edited) :] if covered < len(edited) else fresh

    def walk_back(self, table: list[int]) -> list[int]:
        """The encoding that a table holds."""
        out, at = [], len(table) - 1
        while at > 0:
            out.append(table[at])
            at -= self.sizes[table[at]]
        return out[::-1]


def read_vocabulary(path: str) -> bytes:
    """The file of a vocabulary, one base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def _encoder(vocabulary: bytes) -> PrefixEncoder:
    ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, vocabulary.splitlines()) if token)
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError("ranks must run from 0 without a gap")
    return PrefixEncoder([token for _, token in ranked])


class _Pieces:
    """Encodings of the pieces that texts split into, as one array of ids."""

    def __init__(self, encoder: PrefixEncoder):
        self.encoder = encoder
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def add(self, pieces: set[str]) -> None:
        """Encode new pieces in order, so that each begins with the table of
        what it shares with the one before."""
        encoder, ids, ends = self.encoder, [], []
        table, last = [-1], b""
        for number, piece in enumerate(sorted(pieces), len(self.known)):
            data = piece.encode()
            self.known[piece] = number
            token = encoder.ids.get(data)
            if token is not None:
                ids.append(token)
            else:
                shared = 0
                for a, b in zip(last, data):
                    if a != b:
                        break
                    shared += 1
                del table[shared + 1 :]
                encoder.extend(table, data)
                last = data
                ids += encoder.walk_back(table)
            ends.append(len(ids))
        self.ends = np.concatenate([self.ends, np.array(ends, np.int64) + len(self.ids)])
        self.ids = np.concatenate([self.ids, np.array(ids, np.uint32)])

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and how many each has."""
        if len(self.known) > _REMEMBERED:
            self.clear()
        if new := set(pieces) - self.known.keys():
            self.add(new)
        numbers = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        return _gather(self.ids, self.ends[numbers], self.ends[numbers + 1])


def _gather(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of ``values`` in a row, and their sizes."""
    sizes = ends - starts
    before = np.cumsum(sizes) - sizes
    return values[np.repeat(starts - before, sizes) + np.arange(sizes.sum())], sizes


def encode_texts(docs: DataFrame, vocabulary: bytes, keep_text: bool = True) -> DataFrame:
    """``docs`` with the tokens of the whole ``text`` of each row.

    Adds ``tokens``, the ids as little-endian unsigned 32-bit integers, and
    ``n_tokens``; columns of these names are replaced.  Every piece of
    ``SPLIT_PATTERN`` is encoded by itself, and no string stands for a special
    token.  NULL and empty texts have no tokens.  Bytes that are not UTF-8
    count as replacement characters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    docs = without(docs, "tokens", "n_tokens")
    kept = docs if keep_text else without(docs, "text")
    names = kept.columns

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, split = _Pieces(_encoder(shared.value)), regex.compile(SPLIT_PATTERN).findall
        for batch in small_batches(batches, "text"):
            data, offsets = byte_column(batch["text"])
            texts = [split(data[a:b].tobytes().decode("utf-8", "replace")) for a, b in zip(offsets, offsets[1:])]
            ids, sizes = pieces.encode(list(itertools.chain.from_iterable(texts)))
            ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum([len(text) for text in texts])).astype(np.int64)]
            tokens = binary_array(ids.astype("<u4").view(np.uint8), ends * 4)
            yield pa.record_batch([*batch.select(names).columns, tokens, pa.array(np.diff(ends))], names=[*names, "tokens", "n_tokens"])

    return docs.mapInArrow(encode, StructType([*kept.schema.fields]).add("tokens", BinaryType()).add("n_tokens", LongType()))


def decode_tokens(rows: DataFrame, vocabulary: bytes) -> DataFrame:
    """``rows`` with ``decoded``, the bytes that ``tokens`` stand for (see
    :func:`encode_texts`); no bytes for NULL.  An id beyond the vocabulary is an
    error."""
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)
    kept = without(rows, "decoded")
    names = kept.columns

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        spelled = np.frombuffer(b"".join(encoder.tokens), np.uint8)
        ends = np.append(0, np.cumsum(encoder.sizes))
        for batch in small_batches(batches, "tokens"):
            data, offsets = byte_column(batch["tokens"])
            ids = np.frombuffer(data.tobytes(), "<u4").astype(np.int64)
            out, sizes = _gather(spelled, ends[ids], ends[ids + 1])
            yield pa.record_batch([*batch.columns, binary_array(out, np.append(0, np.cumsum(sizes))[offsets // 4])], names=[*names, "decoded"])

    return kept.mapInArrow(decode, StructType([*kept.schema.fields]).add("decoded", BinaryType()))
