"""Toxicity of texts from two class-conditional Kneser-Ney models of bytes.

One model is learned from documents labelled toxic, one from the other labelled documents.
Each gives every byte of a text a discounted probability, given the bytes before it, that backs
off to counts shared by both classes; those back off to shorter contexts, whose counts are of
distinct contexts. So expressions rare in one class are judged by what is known of them
altogether. A text's score compares the two log-likelihoods per byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.llm.tables import fetch_numbers, per_text, read_table, sample_ids
from tickscope.llm.words import Texts, lower, order_by_value, pieces

#: At most so many labelled documents of each class are learned from.
LABELLED_DOCS = 20_000
FOLDS = 5
HELD_OUT_FOLD = 0
TUNING_FOLD = 4
#: A byte and the bytes before it that its probability depends on.
GRAM_BYTES = 4
DISCOUNT = 0.75


def fold_of(doc_id) -> F.Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS


def _tail(grams: np.ndarray, size: int) -> np.ndarray:
    """The last ``size`` bytes of each gram."""
    return grams & np.uint64((1 << 8 * size) - 1)


def _grams(texts: Texts) -> np.ndarray:
    """Every byte of the lower-cased texts with those before it, as one number; the byte itself is
    lowest. Nothing comes before a text, which zeros stand for."""
    data = lower(texts).data
    grams = data.astype(np.uint64)
    for back in range(1, GRAM_BYTES):
        grams[back:] |= data[:-back].astype(np.uint64) << np.uint64(8 * back)
    sizes = np.diff(texts.bounds)
    for at in range(GRAM_BYTES - 1):
        first = texts.bounds[:-1][sizes > at] + at
        grams[first] = _tail(grams[first], at + 1)
    return grams


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in pieces(batches):
        toxic = np.repeat(part.column("toxic").to_numpy(zero_copy_only=False).astype(np.uint64), np.diff(texts.bounds))
        keys, n = np.unique(_grams(texts) << np.uint64(1) | toxic, return_counts=True)
        columns = [(keys >> np.uint64(1)).astype(np.int64), (keys & np.uint64(1)).astype(np.int64), n]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["gram", "toxic", "n"])


@dataclass
class Level:
    """log(p_toxic / p_ordinary) of the grams of one length that were seen, and of any other byte
    after each context that was seen."""

    grams: np.ndarray
    ratio: np.ndarray
    contexts: np.ndarray
    others: np.ndarray


def _groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, and which of them each value is."""
    return np.unique(values, return_inverse=True)


def kneser_ney_levels(grams: np.ndarray, ordinary: np.ndarray, toxic: np.ndarray) -> list[Level]:
    """Ratios for grams of two bytes and more, from the counts of the longest in the two classes.

    A shorter gram counts once for each byte seen before it. A class without counts for a
    context uses the shared probability, so the ratio there is 1.
    """
    tables = [(grams, [ordinary, toxic])]
    for size in range(GRAM_BYTES - 1, 0, -1):
        longer, counts = tables[-1]
        shorter, row = _groups(_tail(longer, size))
        tables.append((shorter, [np.bincount(row, weights=c > 0, minlength=len(shorter)) for c in counts]))
    before, counts = tables.pop()
    shared = counts[0] + counts[1] + 0.5
    shared /= max(shared.sum(), 1)
    levels = []
    for size in range(2, GRAM_BYTES + 1):
        grams, counts = tables.pop()
        contexts, row = _groups(grams >> np.uint64(8))
        shorter = np.searchsorted(before, _tail(grams, size - 1))

        def smooth(n: np.ndarray, lower_order: np.ndarray, row=row, contexts=contexts) -> tuple[np.ndarray, np.ndarray]:
            """Discounted probabilities, and the share of each context that is left to the lower order."""
            total = np.bincount(row, weights=n, minlength=len(contexts))
            freed = np.where(total > 0, DISCOUNT * np.bincount(row, weights=n > 0, minlength=len(contexts)) / np.maximum(total, 1), 1.0)
            return np.maximum(n - DISCOUNT, 0) / np.maximum(total, 1)[row] + freed[row] * lower_order, freed

        shared, _ = smooth(counts[0] + counts[1], shared[shorter])
        (p0, freed0), (p1, freed1) = (smooth(n, shared) for n in counts)
        levels.append(Level(grams, np.log(p1 / p0), contexts, np.log(freed1 / freed0)))
        before = grams
    return levels


def _known(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, values), max(len(table) - 1, 0))
    return at, table[at] == values


def _mean_ratio(texts: Texts, levels: list[Level]) -> np.ndarray:
    """Mean log ratio per byte of each text; a byte after an unseen context is judged by a shorter one."""
    grams = _grams(texts)
    order = order_by_value(grams << np.uint64(64 - 8 * GRAM_BYTES))
    ordered = grams[order]
    new = np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)]
    kinds = ordered[new]
    ratio = np.zeros(len(kinds))
    for size, level in enumerate(levels, start=2):
        if len(level.grams):
            own = _tail(kinds, size)
            context, seen = _known(level.contexts, own >> np.uint64(8))
            gram, met = _known(level.grams, own)
            ratio = np.where(met, level.ratio[gram], np.where(seen, level.others[context], ratio))
    each = np.empty(len(grams))
    each[order] = ratio[np.cumsum(new) - 1]
    sums = np.append(0, np.cumsum(each))[texts.bounds]
    return np.diff(sums) / np.maximum(np.diff(texts.bounds), 1)


def best_threshold(values: np.ndarray, toxic: np.ndarray) -> float:
    """The value from which on calling texts toxic gives the best F1; above all, if none is toxic."""
    if not toxic.any():
        return float(values.max(initial=0.0)) + 1.0
    order = np.argsort(-values, kind="stable")
    hits = np.cumsum(toxic[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + toxic.sum())
    last = np.append(values[order][1:] != values[order][:-1], True)
    best = int(np.argmax(np.where(last, f1, 0)))
    below = values[order][best + 1] if best + 1 < len(order) else values[order][best] - 1e-6
    return float((values[order][best] + below) / 2)


def score_toxicity(docs: DataFrame, labels: DataFrame, labelled_docs: int = LABELLED_DOCS) -> DataFrame:
    """Per row of ``docs``: doc_id, held_out, score (0 to 1) and predicted (score >= 0.5).

    Only the text is scored; an empty or null text scores as one without any evidence.
    Documents of the held-out fold are never learned from, and one more fold only sets the
    threshold. Without toxic examples no text is called toxic. Repeated rows score alike; a row
    without an id is not held out.
    """
    known = labels.where(F.col("toxic").isNotNull() & (fold_of(F.col("doc_id")) != HELD_OUT_FOLD))
    spark = docs.sparkSession
    picked = [
        (i, toxic) for toxic in (0, 1) for i in sample_ids(known.where(F.col("toxic") == toxic), "doc_id", labelled_docs)
    ]
    sample = F.broadcast(spark.createDataFrame(picked, "doc_id long, toxic int").dropDuplicates(["doc_id"]))
    examples = docs.select("doc_id", "text").join(sample, "doc_id")
    tuning = fold_of(F.col("doc_id")) == TUNING_FOLD
    counts = (
        examples.where(~tuning)
        .mapInArrow(_count_grams, "gram long, toxic long, n long")
        .groupBy("gram")
        .agg(F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("ordinary"),
             F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic"))
    )
    grams, ordinary, toxic = fetch_numbers(counts)
    order = np.argsort(grams)
    levels = kneser_ney_levels(grams[order].astype(np.uint64), ordinary[order], toxic[order])

    def judge(texts: Texts, _: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(_mean_ratio(texts, levels))]

    tuned = per_text(examples.where(tuning), "ratio double", judge, ["toxic"]).toPandas()
    values = tuned["ratio"].to_numpy(dtype=np.float64)
    middle = best_threshold(values, tuned["toxic"].to_numpy() == 1)
    width = max(float(values.std()) if len(values) else 0.0, 1e-3) / 4
    score = 1 / (1 + F.exp((F.lit(middle) - F.col("ratio")) / width))
    return per_text(docs, "ratio double", judge, ["doc_id"]).select(
        "doc_id",
        F.coalesce(fold_of(F.col("doc_id")) == HELD_OUT_FOLD, F.lit(False)).alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
