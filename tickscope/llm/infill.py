"""Fill-in-middle transformation: training texts whose middle part comes last.

A text is cut into units (a word with the white space before it, or white space at the end) and
split at two unit ends into prefix, middle and suffix. Unit ends are found eight bytes at a time:
the UTF-8 bytes are viewed as uint64 words, arithmetic on whole words marks the bytes that end a
unit, a bit count per word and their running total lead to the word that holds the k-th end, and
a multiplication finds it among the word's eight bytes.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.llm.tables import per_text, read_table
from tickscope.llm.words import Texts

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_EACH = np.uint64(0x0101010101010101)
_HIGH = _EACH * np.uint64(0x80)
_LOW = _EACH * np.uint64(0x7F)
_BYTE = np.uint64(8)


@dataclass
class Marks:
    """Marked bytes of a buffer: the high bit of each, in little-endian words of eight bytes."""

    words: np.ndarray

    def __post_init__(self) -> None:
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64))

    def rank(self, at: np.ndarray) -> np.ndarray:
        """How many marked bytes lie before each position."""
        inside = (np.uint64(1) << (at & 7).astype(np.uint64) * _BYTE) - np.uint64(1)
        return self.before[at >> 3] + np.bitwise_count(self.words[at >> 3] & inside)

    def select(self, k: np.ndarray) -> np.ndarray:
        """The position of the k-th marked byte, counted from 0."""
        word = np.searchsorted(self.before, k, side="right") - 1
        rest = (k - self.before[word]).astype(np.uint64)
        upto = (self.words[word] >> np.uint64(7)) * _EACH
        return word * 8 + np.bitwise_count((rest * _EACH | _HIGH) - upto & _HIGH)


def mark_units(texts: Texts) -> tuple[Marks, Marks]:
    """The last byte of every unit, and the first byte of every code point."""
    size = len(texts.data)
    padded = np.full(size // 8 * 8 + 16, 0x20, dtype=np.uint8)
    padded[:size] = texts.data
    words = padded.view("<u8")
    low = words & _LOW
    # Each sum sets a byte's high bit from 9, from 14, and for all but a space.
    blank = (low + _EACH * np.uint64(0x77)) & ~(low + _EACH * np.uint64(0x72))
    blank |= ~((low ^ _EACH * np.uint64(0x20)) + _LOW)
    blank &= ~words & _HIGH
    after = blank >> _BYTE
    after[:-1] |= blank[1:] << np.uint64(56)
    ends = after & ~blank & _HIGH
    last = texts.bounds[1:][np.diff(texts.bounds) > 0] - 1
    np.bitwise_or.at(ends, last >> 3, np.uint64(0x80) << (last & 7).astype(np.uint64) * _BYTE)
    inner = words & ~(words << np.uint64(1))
    return Marks(ends), Marks(~inner & _HIGH)


def draw(seed: int, doc_id: int | None) -> list[int]:
    """Four pseudo-random 32-bit numbers that depend on the seed and the document's id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[at : at + 4], "big") for at in range(0, 16, 4)]


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """One training text per document: plain, or with its middle part last.

    ``percent`` of the documents are rearranged, ``suffix_first`` percent of these as
    suffix, prefix, middle ("spm"), the others as prefix, suffix, middle ("psm"). Returns
    doc_id, n_units, form, prefix_chars, middle_chars (null if plain) and output; other columns
    are not returned. A null text counts as empty. Empty texts and those that spell out a marker
    stay plain. Repeated rows each give a row; those with a null id share one draw.
    """
    markers = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def rearrange(texts: Texts, part: pa.RecordBatch) -> list[pa.Array]:
        ends, chars = mark_units(texts)
        raw = texts.data.tobytes()
        begin, end = texts.bounds[:-1], texts.bounds[1:]
        earlier = ends.rank(begin)
        units = ends.rank(end) - earlier
        drawn = np.array([draw(seed, i) for i in part.column("doc_id").to_pylist()], dtype=np.int64)
        cuts = np.sort(drawn[:, :2] % (units + 1)[:, None], axis=1)
        spots = np.where(cuts > 0, ends.select(np.maximum(earlier[:, None] + cuts - 1, 0)) + 1, begin[:, None])
        sizes = np.diff(chars.rank(np.column_stack([begin, spots])), axis=1)
        forms, outputs = [], []
        for a, (b, c), d, (_, _, h3, h4) in zip(begin, spots, end, drawn, strict=True):
            text = raw[a:d]
            if not text or h3 % 100 >= percent or any(m in text for m in markers):
                forms.append("plain")
                outputs.append(text)
                continue
            prefix, middle, suffix = markers[0] + raw[a:b], markers[2] + raw[b:c], markers[1] + raw[c:d]
            forms.append("spm" if h4 % 100 < suffix_first else "psm")
            outputs.append((suffix + prefix if forms[-1] == "spm" else prefix + suffix) + middle)
        plain = np.array([f == "plain" for f in forms])
        return [pa.array(units), pa.array(forms), *(pa.array(s, mask=plain) for s in sizes.T),
                pa.array(outputs, pa.binary()).cast(pa.string())]

    fields = "n_units long, form string, prefix_chars long, middle_chars long, output string"
    return per_text(docs, fields, rearrange, carry=["doc_id"])


def restore_text(output: Column, form: Column) -> Column:
    """The original text, rebuilt from a training text and its form."""
    psm = F.regexp_replace(output, f"(?s)^{PREFIX}(.*){SUFFIX}(.*){MIDDLE}(.*)$", "$1$3$2")
    spm = F.regexp_replace(output, f"(?s)^{SUFFIX}(.*){PREFIX}(.*){MIDDLE}(.*)$", "$2$3$1")
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def infill_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange all documents; texts and restored texts as SHA-256 digests."""
    done = fill_in_middle(read_table(spark, folder, "documents"))
    return done.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
