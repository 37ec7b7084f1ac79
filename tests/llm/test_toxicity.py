"""The class-conditional byte models against a plain version, on short texts made up for the test."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tickscope.llm import toxicity as tx
from tickscope.llm.words import texts_of

ORDINARY = ["the sun is out", "a walk in the sun", "rain on the roof", "the river"]
TOXIC = ["the grumblefoo", "you grumblefoo you", "a foo"]


def _plain_ratio(text: str) -> float:
    """Mean over bytes of log p_toxic - log p_ordinary, by recursion over ever shorter contexts."""
    size = tx.GRAM_BYTES

    def grams(t):
        padded = b"\0" * (size - 1) + t.lower().encode()
        return [padded[k : k + size] for k in range(len(padded) - size + 1)]

    counts = {size: [Counter(g for t in side for g in grams(t)) for side in (ORDINARY, TOXIC)]}
    for k in range(size - 1, 0, -1):
        counts[k] = [Counter(g[1:] for g, n in side.items() if n) for side in counts[k + 1]]

    def smoothed(side, gram, below):
        after = [n for g, n in side.items() if g[:-1] == gram[:-1] and n]
        if not after:
            return below
        return (max(side[gram] - tx.DISCOUNT, 0) + tx.DISCOUNT * len(after) * below) / sum(after)

    def shared(gram):
        both = counts[len(gram)][0] + counts[len(gram)][1]
        if len(gram) == 1:
            return (both[gram] + 0.5) / sum(n + 0.5 for n in both.values())
        return smoothed(both, gram, shared(gram[1:]))

    def ratio(gram):
        if len(gram) == 1:
            return 0.0
        if not any(g[:-1] == gram[:-1] for side in counts[len(gram)] for g in side):
            return ratio(gram[1:])
        below = shared(gram)
        toxic, ordinary = (smoothed(counts[len(gram)][k], gram, below) for k in (1, 0))
        return math.log(toxic / ordinary)

    found = [ratio(g) for g in grams(text)]
    return sum(found) / max(len(found), 1)


def _levels():
    texts = texts_of(pa.array(ORDINARY + TOXIC))
    grams = tx._grams(texts)
    toxic = np.repeat([0] * len(ORDINARY) + [1] * len(TOXIC), np.diff(texts.bounds))
    kinds, row = np.unique(grams, return_inverse=True)
    return tx.kneser_ney_levels(kinds, *(np.bincount(row[toxic == k], minlength=len(kinds)) for k in (0, 1)))


def test_equals_plain_models():
    texts = [*ORDINARY, *TOXIC, "", "t", "xyz", "The SUN", "grumblefoot", "grumblefools on the roof", "é漢 sun"]
    got = tx._mean_ratio(texts_of(pa.array(texts)), _levels())
    assert got == pytest.approx([_plain_ratio(t) for t in texts])


def test_every_byte_of_a_word_counts():
    early, late, unseen = tx._mean_ratio(texts_of(pa.array(["rumblefoo", "rumblexyz", "qqqqqqq"])), _levels())
    assert early > late and abs(unseen) < 0.1


def test_rows_without_an_id(spark):
    docs = spark.createDataFrame([(None, "some text"), (5, None), (10, "")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    rows = tx.score_toxicity(docs, labels).collect()
    assert len(rows) == 3 and all(r.held_out is not None and r.predicted == 0 for r in rows)
