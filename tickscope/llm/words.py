"""Words of Arrow text columns as numpy arrays: spans, 64-bit hashes, hashes of word runs.

A word is a run of bytes other than space and 0x09-0x0D; words never cross documents. All
work is vectorised over a batch of texts, in pieces of bounded size, so that neither a long
text nor a large batch needs memory beyond a small multiple of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 16
BATCH_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, PIECE_BYTES + 1)
_DOWN = _powers(_BASE_INVERSE, PIECE_BYTES + 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h *= _STEP
    h ^= h >> np.uint64(29)
    h *= _STEP
    h ^= h >> np.uint64(32)
    return h


@dataclass
class Texts:
    """UTF-8 bytes of several texts, one after the other; text i is data[bounds[i]:bounds[i + 1]]."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Word k is data[start[k]:end[k]]; the words of text i are first[i]:first[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def texts_of(column: pa.Array) -> Texts:
    """The bytes of a string column without copying them; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string()) if not pa.types.is_large_string(column.type) else column
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    if not len(bounds):
        return Texts(raw[:0], np.zeros(1, dtype=np.int64))
    return Texts(raw[bounds[0] : bounds[-1]], bounds - bounds[0])


def pieces(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = BATCH_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut record batches into runs of rows with about ``size`` bytes of text, or one longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        bounds = texts_of(batch.column(text)).bounds
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, side="right")) - 1)
            part = batch.slice(at, to - at)
            yield part, texts_of(part.column(text))
            at = to


def lower(texts: Texts) -> Texts:
    """The same texts with A-Z in lower case."""
    capital = (texts.data - np.uint8(65)) < 26
    return Texts(texts.data + (capital.view(np.uint8) << 5), texts.bounds)


def split_words(texts: Texts) -> Words:
    data, bounds = texts.data, texts.bounds
    solid = (data != 0x20) & ((data - np.uint8(9)) > 4)
    before = np.empty(len(solid), dtype=bool)
    before[:1] = False
    before[1:] = solid[:-1]
    cuts = bounds[:-1][bounds[:-1] < len(solid)]
    before[cuts] = False
    start = np.flatnonzero(solid & ~before)
    after = np.empty(len(solid), dtype=bool)
    after[-1:] = False
    after[:-1] = solid[1:]
    inner = bounds[1:][bounds[1:] > 0]
    after[inner - 1] = False
    end = np.flatnonzero(solid & ~after) + 1
    return Words(start, end, np.searchsorted(start, bounds))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; spans are ordered and may overlap."""
    out = np.empty(len(start), dtype=np.uint64)
    at = 0
    while at < len(start):
        low = start[at]
        to = max(at + 1, int(np.searchsorted(end, low + PIECE_BYTES, side="right")))
        high = end[to - 1]
        n = high - low
        up, down = (_UP, _DOWN) if n <= PIECE_BYTES else (_powers(_BASE, n + 1), _powers(_BASE_INVERSE, 1))
        sums = np.empty(n + 1, dtype=np.uint64)
        sums[0] = 0
        codes = data[low:high].astype(np.uint64)
        codes += np.uint64(1)
        codes *= up[:n]
        np.cumsum(codes, out=sums[1:])
        s = start[at:to] - low
        out[at:to] = (sums[end[at:to] - low] - sums[s]) * down[s]
        at = to
    return mix(out)


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` consecutive values (len - n + 1 of them, none if shorter)."""
    m = len(hashes) - n + 1
    if m <= 0:
        return np.empty(0, dtype=np.uint64)
    out = hashes[:m].copy()
    for k in range(1, n):
        out *= _STEP
        out += hashes[k : k + m]
    return mix(out)


def runs_inside(words: Words, n: int) -> np.ndarray:
    """For each run of ``n`` consecutive words of a batch, whether it lies within one text."""
    m = len(words.start) - n + 1
    inside = np.ones(max(m, 0), dtype=bool)
    if m > 0 and n > 1:
        gone = np.zeros(m + 1, dtype=np.int64)
        cuts = words.first[1:-1]
        np.add.at(gone, np.clip(cuts - n + 1, 0, m), 1)
        np.add.at(gone, np.clip(cuts, 0, m), -1)
        inside = np.cumsum(gone[:-1]) == 0
    return inside


def order_by_value(values: np.ndarray) -> np.ndarray:
    """Positions sorted so that equal values are neighbours, earlier positions first."""
    bits = max(len(values) - 1, 1).bit_length()
    low = np.uint64((1 << bits) - 1)
    packed = np.sort((values & ~low) | np.arange(len(values), dtype=np.uint64))
    order = (packed & low).astype(np.int64)
    near = (packed[1:] ^ packed[:-1]) <= low
    if np.any(near & (values[order[1:]] != values[order[:-1]])):
        return np.argsort(values, kind="stable")
    return order


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, in order; on large arrays far faster than ``np.unique``, which hashes them."""
    ordered = np.sort(values)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)]]


def occurrences(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: does it occur again with its owner, and did it occur earlier there?"""
    key = mix(hashes ^ (owner.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE))
    order = order_by_value(key)
    same = key[order][1:] == key[order][:-1]
    later = np.zeros(len(key), dtype=bool)
    later[order[1:]] = same
    again = later.copy()
    again[order[:-1]] |= same
    return again, later


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in a run of ``length`` that begins at one of ``starts``."""
    change = np.zeros(n + 1, dtype=np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + length, n), -1)
    return np.cumsum(change[:-1]) > 0


def shingles(texts: Texts, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's lower-cased runs of ``n`` words, in order, and where they begin.

    A text of fewer words has its whole word sequence as its only shingle; one without words
    has none. Shingles repeat where their words do.
    """
    words = split_words(texts)
    hashes = hash_spans(lower(texts).data, words.start, words.end)
    sizes = words.counts()
    bounds = np.append(0, np.cumsum(np.where(sizes >= n, sizes - n + 1, sizes > 0)))
    out = np.empty(bounds[-1], dtype=np.uint64)
    long = np.repeat(sizes >= n, np.diff(bounds))
    out[long] = run_hashes(hashes, n)[runs_inside(words, n)]
    for few in range(1, n):
        short = np.flatnonzero(sizes == few)
        if len(short):
            out[bounds[short]] = run_hashes(hashes, few)[words.first[short]]
    return out, bounds


def rolling_hashes(data: np.ndarray, n: int) -> np.ndarray:
    """A hash of each ``n`` consecutive bytes, at every position that has so many."""
    out = np.empty(max(len(data) - n + 1, 0), dtype=np.uint64)
    for at in range(0, len(out), PIECE_BYTES - n):
        piece = data[at : at + PIECE_BYTES - 1].astype(np.uint64)
        piece += np.uint64(1)
        piece *= _UP[: len(piece)]
        sums = np.append(np.uint64(0), np.cumsum(piece))
        to = min(PIECE_BYTES - n, len(out) - at)
        out[at : at + to] = (sums[n : n + to] - sums[:to]) * _DOWN[:to]
    return out
