"""Repeated passages, found by relative Lempel-Ziv parsing against every earlier document.

The corpus is its own reference. Its word windows are indexed in blocks, one per group of
anchors: a window's anchor is the least of its five-word hashes, so equal windows meet in one
block and neighbouring windows mostly stay together. In each block, documents are factored
greedily: a factor starts where a window also starts in a document with a smaller id and grows
as long as the next windows go on at the same place there. Windows across the end of a factor
are looked up on their own, so no match is missed where one factor ends and another begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.llm.blocks import by_bucket, count_buckets, unpack
from tickscope.llm.tables import per_text, read_table
from tickscope.llm.words import hash_spans, pieces, run_hashes, runs_inside, split_words

WINDOW_WORDS = 13
ANCHOR_WORDS = 5
#: Text that a task factors against itself before it sends windows on.
TASK_BYTES = 6 << 20
#: Text per block.
BLOCK_BYTES = 8 << 20

_BLOCKS = "bucket long, window binary, own binary, doc binary, key binary, at binary, found binary"
FACTORS = "key long, start int, length int, source_id long, source_start int"
_FACTOR = np.dtype([("key", "<i8"), ("start", "<i4"), ("length", "<i4"), ("source_id", "<i8"), ("source_start", "<i4")])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    out, done = values, 1
    while done < width:
        step = min(done, width - done)
        out = np.minimum(out[: len(out) - step], out[step:])
        done += step
    return out


def factor(window: np.ndarray, doc: np.ndarray, key: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factors of the windows that also start in a smaller document, and which windows do not.

    Windows come in text order, with the document, the row key and the word they start at.
    """
    if not len(window):
        return np.empty(0, dtype=_FACTOR), np.empty(0, dtype=bool)
    order = np.lexsort((at, doc, window))
    new = np.append(True, window[order][1:] != window[order][:-1])
    source = np.empty(len(window), dtype=np.int64)
    source[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    repeated = doc[source] < doc
    hit = np.flatnonzero(repeated)
    if not len(hit):
        return np.empty(0, dtype=_FACTOR), ~repeated
    src = source[hit]
    goes_on = (
        (key[hit][1:] == key[hit][:-1])
        & (at[hit][1:] == at[hit][:-1] + 1)
        & (key[src][1:] == key[src][:-1])
        & (at[src][1:] == at[src][:-1] + 1)
    )
    first = np.flatnonzero(np.append(True, ~goes_on))
    out = np.empty(len(first), dtype=_FACTOR)
    out["key"], out["start"] = key[hit][first], at[hit][first]
    out["length"] = np.diff(np.append(first, len(hit))) + WINDOW_WORDS - 1
    out["source_id"], out["source_start"] = doc[src][first], at[src][first]
    return out, ~repeated


def _windows(part: pa.RecordBatch, texts) -> dict[str, np.ndarray]:
    words = split_words(texts)
    hashes = hash_spans(texts.data, words.start, words.end)
    inside = np.flatnonzero(runs_inside(words, WINDOW_WORDS))
    owner = words.owner()[inside]
    anchors = _sliding_minimum(run_hashes(hashes, ANCHOR_WORDS), WINDOW_WORDS - ANCHOR_WORDS + 1)
    return {
        "window": run_hashes(hashes, WINDOW_WORDS)[inside],
        "anchor": anchors[inside] if len(inside) else np.empty(0, dtype=np.uint64),
        "doc": part.column("doc_id").to_numpy()[owner],
        "key": part.column("key").to_numpy()[owner],
        "at": (inside - words.first[owner]).astype(np.int32),
    }


def _send(parts: list[dict[str, np.ndarray]], buckets: int) -> pa.RecordBatch:
    """Factor a task's texts against each other; only the earliest copy of a window goes on."""
    whole = {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}
    anchor = whole.pop("anchor")
    found, first = factor(**whole)
    bucket = (anchor[first] % np.uint64(buckets)).astype(np.int64)
    kept = {name: values[first] for name, values in whole.items()}
    rows = []
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b in range(buckets):
        mine = order[cuts[b] : cuts[b + 1]]
        if len(mine):
            key, at = kept["key"][mine], kept["at"][mine]
            runs = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (at[1:] != at[:-1] + 1)))
            rows.append({
                "bucket": b,
                "window": kept["window"][mine].tobytes(),
                "own": np.diff(np.append(runs, len(mine))).astype("<i4").tobytes(),
                "doc": kept["doc"][mine][runs].tobytes(),
                "key": key[runs].tobytes(),
                "at": at[runs].tobytes(),
            })
    spread = (found["key"] % buckets).astype(np.int64)
    rows += by_bucket(spread, {"found": found})
    schema = pa.schema([("bucket", pa.int64()), *((n, pa.binary()) for n in ("window", "own", "doc", "key", "at", "found"))])
    return pa.RecordBatch.from_pylist(rows, schema=schema)


def _factor_block(table: pa.Table) -> pa.Table:
    """Factor what met in one block, and pass on what tasks had found before."""
    runs = unpack(table, "own", "<i4")
    at = unpack(table, "at", "<i4")
    first = np.cumsum(runs) - runs
    found, _ = factor(
        unpack(table, "window", "<u8"),
        np.repeat(unpack(table, "doc", "<i8"), runs),
        np.repeat(unpack(table, "key", "<i8"), runs),
        np.repeat(at - first, runs).astype(np.int64) + np.arange(runs.sum()),
    )
    out = np.concatenate([unpack(table, "found", _FACTOR), found])
    return pa.table({name: np.ascontiguousarray(out[name]) for name in _FACTOR.names})


def find_factors(docs: DataFrame) -> DataFrame:
    """(key, start, length, source_id, source_start): the word spans of each row of ``docs``
    (doc_id, text, key) that also occur in a document with a smaller id, and where.

    Factors are at least WINDOW_WORDS long and may overlap or touch.
    """
    docs = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    buckets = count_buckets(docs, BLOCK_BYTES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for part, texts in pieces(batches):
            parts.append(_windows(part, texts))
            size += len(texts.data)
            if size >= TASK_BYTES:
                yield _send(parts, buckets)
                parts, size = [], 0
        if parts:
            yield _send(parts, buckets)

    return docs.mapInArrow(run, _BLOCKS).groupBy("bucket").applyInArrow(_factor_block, FACTORS)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_removed and kept_text, the words left over joined
    by single spaces.

    A word is removed if it lies in a run of WINDOW_WORDS words that also starts in a document
    with a smaller id. Null texts have no words. A row without an id is neither compared nor
    cut; rows that share an id are one document and never cut each other.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    docs = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    spans = find_factors(docs).groupBy("key").agg(F.collect_list(F.struct("start", "length")).alias("spans"))

    def cut(texts, part: pa.RecordBatch) -> list[pa.Array]:
        n_words, n_removed, kept = [], [], []
        data = texts.data.tobytes()
        for i, found in enumerate(part.column("spans")):
            words = data[texts.bounds[i] : texts.bounds[i + 1]].split()
            n_words.append(len(words))
            if found.is_valid:
                spans = found.values
                start = spans.field("start").to_numpy()
                change = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, start + spans.field("length").to_numpy(), -1)
                words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        return [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]

    joined = docs.join(spans, "key", "left")
    return per_text(joined, "n_words long, n_removed long, kept_text string", cut, ["doc_id"], ("spans",))


def repeats_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words repeat earlier documents, and a digest of the others."""
    cut = remove_repeats(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
