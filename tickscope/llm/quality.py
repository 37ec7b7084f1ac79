"""Quality rules: is a text worded like trusted documents, or like the raw corpus at large?

Two multinomials over words and word pairs, one of trusted documents and one of the whole
corpus, give every text a log-likelihood ratio per n-gram. N-grams are counted by hash in a
table of fixed size, so every document is learned from however many there are, and the model
does not grow. Texts below a threshold are rejected; it is the one that best separates good from
bad among labelled documents that were not learned from. A few plain rules (length, repeated
passages) reject texts before that.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.llm.tables import forget_remembered, per_text, read_table, small_batches, sum_counts
from tickscope.llm.words import (
    Texts, Words, covered, hash_spans, lower, occurrences, run_hashes, runs_inside, split_words,
)

#: Counters of n-grams, half for words and half for word pairs. N-grams whose hashes agree in their first
#: bits share one.
CELL_BITS = 20
CELLS = 1 << CELL_BITS
#: The threshold is chosen among scores rounded to so many places, of which there are few.
SCORE_PLACES = 4
#: One labelled document in so many is not learned from and helps to set the threshold.
HELD_APART_FOLDS = 5
#: Bytes of text looked at together; a text's n-grams take many times its own memory.
TEXT_BYTES = 1 << 20
MIN_WORDS = 10
REPEAT_PERCENT = 20
REPEAT_RUN = 5

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True

SCORED = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, quality_score double, kept boolean"
)


def _ngrams(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Counters of all words (even) and of all word pairs (odd), with the text each belongs to."""
    single = hash_spans(lower(texts).data, words.start, words.end)
    owner = words.owner()
    inside = runs_inside(words, 2)
    cells = np.concatenate([single, run_hashes(single, 2)[inside]])
    cells >>= np.uint64(65 - CELL_BITS)
    cells <<= np.uint64(1)
    cells[len(single) :] += np.uint64(1)
    return cells.astype(np.int64), np.concatenate([owner, owner[: len(inside)][inside]])


def _count_ngrams(texts: Texts, _: pa.RecordBatch, total: np.ndarray) -> None:
    forget_remembered()
    np.add.at(total, _ngrams(texts, split_words(texts))[0], 1)


def learn_wording(docs: DataFrame, trusted: DataFrame) -> Broadcast:
    """log(p_trusted / p_corpus) per counter, from all documents whose ids ``trusted`` holds and from the whole corpus.

    The trusted multinomials of words and of pairs are each smoothed towards the corpus with as
    much weight as they have kinds of n-grams, so smoothing keeps pace with the data. Without
    trusted documents every ratio is 0.
    """
    # Shuffled even where the ids are few enough to be broadcast, so that disk use grows evenly with the texts.
    examples = docs.join(trusted.select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi")
    own, corpus = (sum_counts(df, CELLS, _count_ngrams, size=TEXT_BYTES, kind=np.int32) for df in (examples, docs))
    ratio = np.zeros(CELLS, dtype=np.float16)
    for kind in (0, 1):
        target, count = own[kind::2], corpus[kind::2]
        kinds = np.count_nonzero(target)
        if kinds:
            weight = kinds / (target.sum() + kinds)
            ratio[kind::2] = np.log(weight * (1 + target / np.maximum(count, 1) * (count.sum() / kinds)))
    return docs.sparkSession.sparkContext.broadcast(ratio)


def _duplicate_lines(texts: Texts, words: Words) -> np.ndarray:
    """Per text, the lines that hold a word and equal an earlier line."""
    data, bounds = texts.data, texts.bounds
    breaks = np.flatnonzero(data == 10)
    start = np.union1d(breaks + 1, bounds[:-1][np.diff(bounds) > 0])
    start = start[start < len(data)]
    end = np.minimum(np.append(start[1:], len(data)), len(data))
    end = np.where((end > start) & (data[np.maximum(end - 1, 0)] == 10), end - 1, end)
    holds = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[holds], end[holds]
    owner = np.searchsorted(bounds, start, side="right") - 1
    _, later = occurrences(owner, hash_spans(data, start, end))
    return np.bincount(owner[later], minlength=len(texts))


def _repeated_words(texts: Texts, words: Words, run: int) -> np.ndarray:
    """Per text, the words covered by a run of ``run`` words that occurs there twice or more."""
    hashes = hash_spans(texts.data, words.start, words.end)
    inside = runs_inside(words, run)
    at = np.flatnonzero(inside)
    owner = words.owner()
    again, _ = occurrences(owner[at], run_hashes(hashes, run)[at])
    marked = covered(at[again], run, len(words.start))
    return np.bincount(owner[marked], minlength=len(texts))


def _span_sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _scores(texts: Texts, words: Words, ratio: np.ndarray) -> np.ndarray:
    """Mean log ratio per n-gram of each text."""
    ngrams, owner = _ngrams(texts, words)
    return np.bincount(owner, weights=ratio[ngrams], minlength=len(texts)) / np.maximum(np.bincount(owner, minlength=len(texts)), 1)


def _measure(texts: Texts, words: Words) -> list[np.ndarray]:
    """The plain measures of each text, in the order of SCORED, and whether they reject it."""
    n_words = words.counts()
    lead = (texts.data & 0xC0) != 0x80
    inked = np.zeros(len(texts.data) + 1, dtype=np.int64)
    np.add.at(inked, words.start, 1)
    np.add.at(inked, words.end, -1)
    repeated = _repeated_words(texts, words, REPEAT_RUN)
    return [
        n_words,
        _span_sums(lead & (np.cumsum(inked[:-1]) > 0), texts.bounds),
        _span_sums(_SYMBOL[texts.data], texts.bounds),
        _duplicate_lines(texts, words),
        repeated,
        (n_words < MIN_WORDS) | (100 * repeated > REPEAT_PERCENT * n_words),
    ]


def judge_documents(docs: DataFrame, wording: Broadcast, min_score: float, carry: list[str] | None = None) -> DataFrame:
    """``docs`` with its own columns (or those named in ``carry``) and the measures and verdict of every whole text.

    A null or empty text has no words and fails. Rows are judged one by one, so repeated rows
    get the same verdict each. Columns of ``docs`` named like a result are replaced.
    """

    def judge(texts: Texts, _: pa.RecordBatch) -> list[pa.Array]:
        forget_remembered()
        words = split_words(texts)
        measures, score = _measure(texts, words), _scores(texts, words, wording.value)
        return [pa.array(x) for x in (*measures, score, ~measures[-1] & (score >= min_score))]

    return per_text(docs, SCORED, judge, carry, size=TEXT_BYTES)


def best_min_score(scores: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The score that rejects the largest share of bad texts less the share of good ones, in the
    middle of the gap between texts. ``good`` and ``bad`` count the texts of each score, in rising
    order. Without examples of either kind nothing is rejected."""
    if not good.sum() or not bad.sum():
        return float("-inf")
    cuts = np.concatenate([[-np.inf], (scores[1:] + scores[:-1]) / 2, [np.inf]])
    rejected = [np.append(0, np.cumsum(n)) / n.sum() for n in (bad, good)]
    return float(cuts[np.argmax(rejected[0] - rejected[1])])


def score_quality(docs: DataFrame, labels: DataFrame, min_score: float | None = None,
                  carry: list[str] | None = None) -> DataFrame:
    """Learn from all documents labelled good and judge all.

    Unless ``min_score`` is given, labelled documents that were held apart set it.
    """
    with small_batches(docs.sparkSession):
        wording, min_score = _learn(docs.select("doc_id", "text"), labels, min_score)
    return judge_documents(docs, wording, min_score, carry)


def _learn(docs: DataFrame, labels: DataFrame, min_score: float | None) -> tuple[Broadcast, float]:
    apart = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_APART_FOLDS == 0
    wording = learn_wording(docs, labels.where((F.col("quality") == 1) & ~apart))
    if min_score is None:
        known = labels.where(F.col("quality").isin(0, 1) & apart).select("doc_id", "quality").distinct()
        # Labels are joined to scores, not to texts, which need not move then.
        judged = judge_documents(docs.where(apart), wording, 0.0, ["doc_id"]).where("not base_failed")
        scores = judged.select("doc_id", F.round("quality_score", SCORE_PLACES).alias("score"))
        counts = scores.join(known, "doc_id").groupBy("score").agg(
            F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad"))
        rows = sorted(counts.collect())
        min_score = best_min_score(*(np.array([r[c] for r in rows]) for c in ("score", "good", "bad")))
    return wording, min_score


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), carry=["doc_id"])
