"""Benchmark items inside documents, by size-partitioned MinHash containment search.

The MinHash of a short item and of a long document have little in common even where the
item is part of the document. So items are partitioned by size, and documents are compared
in overlapping windows that fit each size class: an item that occurs in a text shares a
third or more of some window's shingles, and with HASHES independent minima a match is missed
with a chance of about 3 in a million. Pairs found are verified on the exact shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.llm.tables import read_table
from tickscope.llm.words import pieces, shingles, texts_of

HASHES = 32
#: Shingles per cell; windows are runs of cells.
CELL = 8
MIN_CONTAINMENT = 0.75
#: Items are searched in groups of about this size, so that what tasks hold stays bounded.
ITEMS_AT_ONCE = 20_000

_FACTORS = np.random.default_rng(11).integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FOUND = "doc_id long, item_id long, n_shared long, n_shingles long, containment double"


class ItemIndex:
    """Minima of a group of items, by size class and hash function."""

    def __init__(self, ids: list[int], texts: list[str]) -> None:
        hashes, bounds = shingles(texts_of(pa.array(texts, pa.string())))
        sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        self.items = [(i, s) for i, s in zip(ids, sets, strict=True) if len(s)]
        by_class: dict[int, list[int]] = {}
        for at, (_, own) in enumerate(self.items):
            by_class.setdefault(len(own).bit_length(), []).append(at)
        #: Per size class: cells per window, and per hash function the sorted minima, their items and a filter.
        self.classes = []
        for bits, members in sorted(by_class.items()):
            tables = []
            for factor in _FACTORS:
                low = np.array([(self.items[at][1] * factor).min() for at in members])
                order = np.argsort(low)
                near = np.zeros(1 << 16, dtype=bool)
                near[low >> np.uint64(40) & np.uint64(0xFFFF)] = True
                tables.append((low[order], np.array(members)[order], near))
            self.classes.append((-(-(1 << bits) // CELL) + 1, tables))

    def candidates(self, hashes: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int]]:
        """(text, item) pairs where some window of the text has a minimum of the item."""
        sizes = np.diff(bounds)
        n_cells = -(-sizes // CELL)
        first = np.append(0, np.cumsum(n_cells))
        if not first[-1]:
            return set()
        owner = np.repeat(np.arange(len(sizes)), n_cells)
        cells = bounds[owner] + (np.arange(first[-1]) - first[owner]) * CELL
        found = set()
        for k, factor in enumerate(_FACTORS):
            lows = np.minimum.reduceat(hashes * factor, cells)
            for width, tables in self.classes:
                values, members, near = tables[k]
                window = _window_minima(lows, owner, width)
                at = np.flatnonzero(near[window >> np.uint64(40) & np.uint64(0xFFFF)])
                left = np.searchsorted(values, window[at], side="left")
                right = np.searchsorted(values, window[at], side="right")
                for cell, a, b in zip(at[left < right], left[left < right], right[left < right], strict=True):
                    found.update((int(owner[cell]), int(m)) for m in members[a:b])
        return found


def _window_minima(lows: np.ndarray, owner: np.ndarray, width: int) -> np.ndarray:
    """The minimum over each cell and the ``width - 1`` after it in the same text."""
    out, done = lows, 1
    while done < width:
        step = min(done, width - done)
        grown = out.copy()
        same = owner[step:] == owner[:-step]
        np.minimum(out[:-step], out[step:], out=grown[: len(same)], where=same)
        out, done = grown, done + step
    return out


def _search(docs: DataFrame, index: ItemIndex, min_containment: float) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in pieces(batches):
            hashes, bounds = shingles(texts)
            rows = []
            for text, item in sorted(index.candidates(hashes, bounds)):
                item_id, own = index.items[item]
                shared = int(np.isin(own, hashes[bounds[text] : bounds[text + 1]]).sum())
                if shared >= min_containment * len(own):
                    rows.append((part.column("doc_id")[text].as_py(), item_id, shared, len(own), shared / len(own)))
            if rows:
                names = [f.split()[0] for f in FOUND.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, FOUND)


def find_items(docs: DataFrame, benchmark: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """(doc_id, item_id, n_shared, n_shingles, containment): items with at least
    ``min_containment`` of their distinct five-word shingles in a document.

    Items or documents without words match nothing; an item of fewer than five words matches
    only texts of the same words. Rows without an id are left out; repeated items are reported
    once per id and text, repeated documents each. No items, no rows.
    """
    items = benchmark.where(F.col("item_id").isNotNull()).select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    docs = docs.where(F.col("doc_id").isNotNull())
    groups = max(1, math.ceil(items.count() / ITEMS_AT_ONCE))
    found = []
    for group in range(groups):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        found.append(_search(docs, ItemIndex([r.item_id for r in rows], [r.text for r in rows]), min_containment))
    return reduce(DataFrame.union, found)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
