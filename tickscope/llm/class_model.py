"""A class-based n-gram language model, after Brown: P(word | word before) =
P(class | class before) * P(word | class).

* Words are lower-cased (A-Z); each text ends with one end token, which is also the context
  of its first word.
* The most frequent words are put into classes by the exchange algorithm: each word moves to
  the class that raises the likelihood of the class bigrams most, until none moves.
* A second group of frequent words, and all others by their first letters, then join the
  class that fits the classes they follow best. So every word has a class, seen or not.
* Emission counts cover the whole vocabulary. Counts of frequent words go to the tasks in a
  table of fixed size; those of all others are joined on the word, however many there are.

A class shares out its mass as ``(count + 0.1) / (total + 0.1 * (kinds + 1))``, the last kind
standing for unseen words; the unigram base score does the same without classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.llm.tables import keep, per_text, read_table, sum_counts
from tickscope.llm.words import Texts, hash_spans, lower, pieces, split_words

CLASSES = 32
EXCHANGED_WORDS = 1024
CLASSED_WORDS = 16_384
STEMS = 8_192
#: Slots of the table of frequent words (a power of two); one word per slot, the most frequent.
SLOTS = 1 << 18
UNSEEN = 0.1
HELD_OUT_FOLDS = 10
END = np.uint64(0x5851F42D4C957F2D)


def held_out(doc_id) -> F.Column:
    """One document in ten is kept from learning; a row without an id is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_FOLDS == 0, F.lit(False))


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and stem group of every token, end tokens included, and where each text's begin."""
    words = split_words(texts)
    data = lower(texts).data
    bounds = words.first + np.arange(len(texts) + 1)
    hashes = np.full(bounds[-1], END, dtype=np.uint64)
    stems = np.zeros(bounds[-1], dtype=np.int64)
    inner = np.ones(bounds[-1], dtype=bool)
    inner[bounds[1:] - 1] = False
    hashes[inner] = hash_spans(data, words.start, words.end)
    stem = hash_spans(data, words.start, np.minimum(words.end, words.start + 4))
    stems[inner] = (stem >> np.uint64(32)).astype(np.int64) % STEMS
    return hashes, stems, bounds


def count_words(docs: DataFrame) -> DataFrame:
    """(word, stem, n): the corpus count of every distinct token, by hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, stems, n = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        for _, texts in pieces(batches):
            new_words, new_stems, _ = _tokens(texts)
            distinct, at, row = np.unique(np.append(words, new_words), return_index=True, return_inverse=True)
            n = np.bincount(row, weights=np.append(n, np.ones(len(new_words), np.int64))).astype(np.int64)
            words, stems = distinct, np.append(stems, new_stems)[at]
            if len(words) > 2_000_000:
                yield _word_rows(words, stems, n)
                words, stems, n = words[:0], stems[:0], n[:0]
        yield _word_rows(words, stems, n)

    rows = docs.select("text").mapInArrow(run, "word long, stem int, n long")
    return rows.groupBy("word").agg(F.first("stem").alias("stem"), F.sum("n").alias("n"))


def _word_rows(words: np.ndarray, stems: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(words.view(np.int64)), pa.array(stems.astype(np.int32)), pa.array(n)], names=["word", "stem", "n"]
    )


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The words above the lowest count that leaves no more than ``most`` of them.

    The driver sees how many words have each count, counts being grouped in steps of 1%.
    """
    step = F.floor(F.log("n") * 100)
    left, lowest = most, None
    for row in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        left -= row["count"]
        if left < 0:
            break
        lowest = row["step"]
    return counts.where(step >= lowest if lowest is not None else F.lit(False))


@dataclass
class Frequent:
    """Frequent words by slot: hash, corpus count and rank by count (0 is the most frequent)."""

    word: np.ndarray
    n: np.ndarray
    rank: np.ndarray

    @staticmethod
    def of(words: np.ndarray, n: np.ndarray, slots: int) -> Frequent:
        """``words`` come with the most frequent first; of those with one slot, the first stays."""
        shift = np.uint64(64 - slots.bit_length() + 1)
        slot, first = np.unique((words >> shift).astype(np.int64), return_index=True)
        table = Frequent(np.zeros(slots, np.uint64), np.zeros(slots, np.int64), np.full(slots, len(words)))
        table.word[slot], table.n[slot], table.rank[slot] = words[first], n[first], first
        return table

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slot of each hash and whether its word is the one kept there."""
        slot = (hashes >> np.uint64(64 - len(self.word).bit_length() + 1)).astype(np.int64)
        return slot, (self.word[slot] == hashes) & (self.n[slot] > 0)

    def group(self, hashes: np.ndarray, stems: np.ndarray) -> np.ndarray:
        """The word's own group if it is among the first CLASSED_WORDS, else its stem's."""
        slot, found = self.find(hashes)
        rank = self.rank[slot]
        return np.where(found & (rank < CLASSED_WORDS), rank, CLASSED_WORDS + stems)


def _before(values: np.ndarray, bounds: np.ndarray, end: int) -> np.ndarray:
    """The value of the token before; before a text's first token stands an end token."""
    out = np.empty_like(values)
    out[1:] = values[:-1]
    out[bounds[:-1]] = end
    return out


def exchange(pairs: np.ndarray, classes: int, rounds: int = 20) -> np.ndarray:
    """Classes of words from their bigram counts: words move, most frequent first, to the class
    that maximises the likelihood of the class bigrams, until none moves (or ``rounds`` end)."""

    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    n = len(pairs)
    of = np.arange(n) % classes
    member = np.eye(classes)[of]
    joint = member.T @ pairs @ member
    left, right = pairs.sum(1).astype(float), pairs.sum(0).astype(float)
    as_left, as_right = member.T @ left, member.T @ right
    for _ in range(rounds):
        moved = 0
        for w in range(n):
            old = of[w]
            own = float(pairs[w, w])
            after = np.bincount(of, weights=pairs[w], minlength=classes)
            before = np.bincount(of, weights=pairs[:, w], minlength=classes)
            after[old] -= own
            before[old] -= own
            joint[old] -= after
            joint[:, old] -= before
            joint[old, old] -= own
            as_left[old] -= left[w]
            as_right[old] -= right[w]
            gain = (f(joint + after) - f(joint)).sum(1) + (f(joint + before[:, None]) - f(joint)).sum(0)
            corner = np.diagonal(joint)
            gain += f(corner + after + before + own) - f(corner + after) - f(corner + before) + f(corner)
            gain -= f(as_left + left[w]) - f(as_left) + f(as_right + right[w]) - f(as_right)
            new = int(np.argmax(gain)) if gain.max() > gain[old] + 1e-6 else old
            joint[new] += after
            joint[:, new] += before
            joint[new, new] += own
            as_left[new] += left[w]
            as_right[new] += right[w]
            of[w] = new
            moved += new != old
        if not moved:
            break
    return of


def _class_groups(learn: DataFrame, frequent: Frequent, end: int) -> np.ndarray:
    """The class of each group of words: exchange among the first, best fit for the others."""
    m, groups = EXCHANGED_WORDS, CLASSED_WORDS + STEMS

    def count_pairs(texts: Texts, _: pa.RecordBatch, total: np.ndarray) -> None:
        hashes, stems, bounds = _tokens(texts)
        group = frequent.group(hashes, stems)
        before = _before(group, bounds, end)
        both = (group < m) & (before < m)
        total += np.bincount(before[both] * m + group[both], minlength=m * m)

    pairs = sum_counts(learn, m * m, count_pairs).reshape(m, m)
    first = exchange(pairs, CLASSES)

    def count_contexts(texts: Texts, _: pa.RecordBatch, total: np.ndarray) -> None:
        hashes, stems, bounds = _tokens(texts)
        group = frequent.group(hashes, stems)
        before = _before(group, bounds, end)
        known = before < m
        total += np.bincount(group[known] * CLASSES + first[before[known]], minlength=groups * CLASSES)

    contexts = sum_counts(learn, groups * CLASSES, count_contexts).reshape(groups, CLASSES)
    member = np.eye(CLASSES)[first]
    joint = member.T @ pairs @ member + 0.01
    fit = np.log(joint / joint.sum(1, keepdims=True) / (joint.sum(0) / joint.sum()))
    classes = np.argmax(contexts @ fit, axis=1)
    classes[:m] = first
    return classes


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of every whole text under the class model and under a unigram model.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score and score. A null text counts as empty: it is one end token. Each row is scored,
    repeated rows alike. Without any training text every token is unseen.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    learn = docs.where(~held_out(F.col("doc_id")))
    counts = keep(count_words(learn), "word-counts")
    total, kinds = (int(x or 0) for x in counts.agg(F.sum("n"), F.count("*")).first())
    top = most_frequent(counts, SLOTS // 2).toPandas().sort_values(["n", "word"], ascending=[False, True])
    frequent = Frequent.of(top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64), SLOTS)
    slot, known = frequent.find(np.array([END]))
    end = int(frequent.rank[slot[0]]) if known[0] else 0
    classes = _class_groups(learn, frequent, end)

    def count_classes(texts: Texts, _: pa.RecordBatch, out: np.ndarray) -> None:
        hashes, stems, bounds = _tokens(texts)
        of = classes[frequent.group(hashes, stems)]
        out += np.bincount(_before(of, bounds, classes[end]) * CLASSES + of, minlength=CLASSES * CLASSES)

    joint = sum_counts(learn, CLASSES * CLASSES, count_classes).reshape(CLASSES, CLASSES).astype(float)
    usual = (joint.sum(0) + 1) / (joint.sum() + CLASSES)
    follows = np.log10((joint + CLASSES * usual) / (joint.sum(1, keepdims=True) + CLASSES))

    def count_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros(CLASSES, dtype=np.int64)
        for batch in batches:
            words = batch["word"].to_numpy().view(np.uint64)
            out += np.bincount(classes[frequent.group(words, batch["stem"].to_numpy().astype(np.int64))], minlength=CLASSES)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES)), pa.array(out)], names=["class", "kinds"])

    sizes = np.zeros(CLASSES)
    for row in counts.mapInArrow(count_kinds, "class long, kinds long").groupBy("class").sum("kinds").collect():
        sizes[row[0]] = row[1]
    spread = np.log10(joint.sum(0) + UNSEEN * (sizes + 1))
    base_spread = float(np.log10(total + UNSEEN * (kinds + 1)))

    def judge(texts: Texts, _: pa.RecordBatch) -> list[pa.Array]:
        hashes, stems, bounds = _tokens(texts)
        of = classes[frequent.group(hashes, stems)]
        at, found = frequent.find(hashes)
        weight = np.where(found, np.log10(frequent.n[at] + UNSEEN), 0.0)
        path = follows[_before(of, bounds, classes[end]), of] - spread[of]
        n_tokens = np.diff(bounds)
        rest = np.concatenate([[0], np.cumsum(~found)])[bounds].astype(np.int32)
        rest = pa.ListArray.from_arrays(pa.array(rest), pa.array(hashes[~found].view(np.int64)))
        return [
            pa.array(n_tokens),
            pa.array(np.add.reduceat(found.astype(np.int64), bounds[:-1])),
            pa.array(np.add.reduceat(weight, bounds[:-1])),
            pa.array(np.add.reduceat(path, bounds[:-1])),
            rest,
        ]

    fields = "n_tokens long, n_found long, weight double, path double, rest array<long>"
    scored = keep(per_text(docs, fields, judge, ["doc_id"]).withColumn("row", F.monotonically_increasing_id()), "scored")
    rest = (
        scored.select("row", F.explode("rest").alias("word"))
        .join(counts.select("word", "n"), "word", "left")
        .groupBy("row")
        .agg(F.count("n").alias("n_rest"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + UNSEEN)).alias("rest_weight"))
    )
    weight = F.col("weight") + F.coalesce("rest_weight", F.lit(0.0))
    return scored.drop("rest").join(rest, "row", "left").select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "n_tokens",
        (F.col("n_found") + F.coalesce("n_rest", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (weight - F.col("n_tokens") * base_spread).alias("base_score"),
        (weight + F.col("path")).alias("score"),
    )


def language_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Model and base scores of every document."""
    return score_texts(read_table(spark, folder, "documents"))
