"""Alignment of two tokenizers: which of their tokens cover the same bytes, corpus-wide.

Both tokenizers encode every text. Tokens that overlap in bytes are linked, and for each pair of
token ids the documents that hold it linked are counted. The distinct pairs get a minimal perfect
hash: each task counts into a dense vector that it indexes by hash, the vectors are summed in a
tree, and a second pass over the documents aligns them again and looks the counts up. The pairs'
keys are stored by hash too, so that a pair which was never hashed counts as 0.

Memory is bounded whatever the corpus holds: pairs are dealt into shards by the first tokenizer's
id, and so many shards are counted at a time as hold PAIRS_AT_ONCE pairs.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.llm.blocks import by_bucket, unpack
from tickscope.llm.packing import WordTokenizer
from tickscope.llm.tables import forget_remembered, keep, read_table, remembered, small_batches
from tickscope.llm.words import Texts, distinct, mix, order_by_value, pieces

SHARDS = 256
PAIRS_AT_ONCE = 8 << 20
#: Tokens that a task aligns at a time, or one longer document.
RUN_TOKENS = 1 << 18
#: Bytes of text that a task tokenises at a time.
RUN_BYTES = 1 << 20
#: Counters sent as one row, and how many partial sums are left after the first step.
BLOCK = 1 << 16
FAN_IN = 32
CACHED_IDS = 16 << 20
#: White space beyond ASCII: a pre-tokenizer may join it with white space that follows.
WIDE_SPACE = re.compile(rb"(?:\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80)(?=[ \n])")


class SpacedTokenizer(WordTokenizer):
    """Token ids of texts that begin with a space.

    No token goes on from a word into the space or line break after it, so each distinct word
    with the white space before it is encoded once and remembered.
    """

    def __init__(self) -> None:
        self._forget()

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of tokens in a row."""
        sizes = self.sizes[ids]
        before = np.cumsum(sizes) - sizes
        return self.bytes[np.arange(sizes.sum()) + np.repeat(self.begin[ids] - before, sizes)]

    def _spellings(self, spellings: list[bytes]) -> None:
        self.sizes = np.array([len(s) for s in spellings], dtype=np.int64)
        self.begin = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(spellings), dtype=np.uint8)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where those of each text begin."""
        data, bounds = texts.data, texts.bounds
        if len(self.ids) > CACHED_IDS:
            self._forget()
        solid = (data != 0x20) & ((data - np.uint8(9)) > 4)
        gap = (data == 0x20) | (data == 0x0A)
        cut = np.append(False, solid[:-1] & gap[1:])[: len(data)]
        cut[[m.end() for m in WIDE_SPACE.finditer(data.tobytes())]] = False
        cut[bounds[:-1][np.diff(bounds) > 0]] = True
        start = np.flatnonzero(cut)
        if not len(start):
            return np.empty(0, dtype=np.uint32), np.zeros(len(texts) + 1, dtype=np.int64)
        rows = self._rows(data, start, np.append(start[1:], len(data)))
        sizes = self.first[rows + 1] - self.first[rows]
        upto = np.append(0, np.cumsum(sizes))
        place = np.arange(upto[-1]) + np.repeat(self.first[rows] - upto[:-1], sizes)
        return self.ids[place], upto[np.searchsorted(start, bounds)]


#: How byte-level vocabularies of this kind cut a text before they merge bytes.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteLevelTokenizer(SpacedTokenizer):
    """A byte-level BPE vocabulary; special tokens spelt out in texts are ordinary text.

    Its ids are in the order of its merges, which is all that tiktoken, far faster on single
    words, needs to know.
    """

    def __init__(self, path: str) -> None:
        from tiktoken import Encoding

        super().__init__()
        with open(path, encoding="utf-8") as f:
            made = json.load(f)
        vocabulary = made["model"]["vocab"]
        # Byte-level vocabularies write the bytes that are no visible Latin-1 character as
        # the code points from 256 on.
        visible = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
        hidden = [b for b in range(256) if b not in visible]
        code = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
        spellings = [b""] * (1 + max([*vocabulary.values(), *(t["id"] for t in made["added_tokens"])]))
        special = {t["content"] for t in made["added_tokens"]}
        for entry, token in vocabulary.items():
            if entry not in special:
                spellings[token] = bytes(code[c] for c in entry)
        ranks = {spelling: token for token, spelling in enumerate(spellings) if spelling}
        self.tokenizer = Encoding(path, pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._spellings(spellings)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return list(map(self.tokenizer.encode_ordinary, texts))


class PieceTokenizer(SpacedTokenizer):
    """A sentencepiece model that itself puts a space before each text.

    None of its pieces goes on from a word into a space or holds a line break.
    """

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.model = SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        entries = [self.model.id_to_piece(i) for i in ids]
        self.space = self.model.piece_to_id("▁")
        self._spellings([
            bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in zip(ids, entries, strict=True)
        ])

    def _encode(self, texts: list[str]) -> list[list[int]]:
        coded = self.model.encode([t[t[0] == " " :] for t in texts], num_threads=1)
        # No space is put before an empty text; one before a line break was not there.
        return [(ids if t[0] == " " else ids[1:]) or [self.space] for t, ids in zip(texts, coded, strict=True)]


@remembered
def open_tokenizer(path: str) -> SpacedTokenizer:
    return PieceTokenizer(path) if path.endswith(".model") else ByteLevelTokenizer(path)


def id_type(sizes: np.ndarray) -> str:
    """How the ids of a vocabulary with these token sizes are packed."""
    return "<u2" if len(sizes) <= 1 << 16 else "<u4"


def _bounds(column: pa.Array) -> np.ndarray:
    """Where the bytes of each value of a binary column begin, and where the last one ends."""
    kind = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    return np.frombuffer(column.buffers()[1], dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)


def _unpack(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The packed ids of all documents in a row, and where those of each begin."""
    bounds = _bounds(column)
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)[bounds[0] : bounds[-1]]
    return data.view(kind), (bounds - bounds[0]) // np.dtype(kind).itemsize


def _exact(tokenizer: SpacedTokenizer, texts: Texts, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text, whether its tokens spell it byte for byte."""
    upto = np.append(0, np.cumsum(tokenizer.sizes[ids]))[first]
    exact = np.diff(upto) == np.diff(texts.bounds)
    chosen = np.repeat(exact, np.diff(texts.bounds))
    wrong = tokenizer.spell(ids[np.repeat(exact, np.diff(first))]) != texts.data[chosen]
    exact[np.searchsorted(texts.bounds, np.flatnonzero(chosen)[wrong], side="right") - 1] = False
    return exact


def tokenize_both(docs: DataFrame, one: str, other: str) -> DataFrame:
    """Each document's ids by two tokenizers (``a`` and ``b``), of a space and its text.

    The ids of a document are packed in one binary value, two or four bytes each: a fraction of
    what arrays take between Spark and Python.
    Null and empty texts have no ids, nor have those which either tokenizer spells otherwise.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = [open_tokenizer(one), open_tokenizer(other)]
        for part, texts in pieces(batches, size=RUN_BYTES):
            coded = [t.encode(texts) for t in tokenizers]
            exact = np.logical_and.reduce([_exact(t, texts, *c) for t, c in zip(tokenizers, coded, strict=True)])
            columns = []
            for tokenizer, (ids, first) in zip(tokenizers, coded, strict=True):
                sizes = np.diff(first)
                raw = ids[np.repeat(exact, sizes)].astype(id_type(tokenizer.sizes))
                ends = np.append(0, np.cumsum(np.where(exact, sizes, 0))) * raw.itemsize
                buffers = [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(raw)]
                columns.append(pa.Array.from_buffers(pa.binary(), part.num_rows, buffers))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names=["doc_id", "a", "b"])

    text = F.when(F.col("text") != "", F.concat(F.lit(" "), "text")).alias("text")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text).mapInArrow(run, "doc_id long, a binary, b binary")


@dataclass
class Links:
    """A run of documents aligned: link k joins tokens ``a[k]`` and ``b[k]`` of document ``owner[k]``."""

    ids: list[np.ndarray]
    first: list[np.ndarray]
    a: np.ndarray
    b: np.ndarray
    owner: np.ndarray
    ends: list[np.ndarray]
    group_ends: np.ndarray
    n_groups: np.ndarray


def align(part: pa.RecordBatch, sizes: list[np.ndarray]) -> Links:
    """Link the tokens that overlap; ``sizes`` are the bytes of each token id.

    The ends of all tokens cut the bytes into stretches, each within one token of either side:
    these are the links. Where tokens of both sides end, a group ends.
    """
    ids, first, ends = [], [], []
    for name, size in zip("ab", sizes, strict=True):
        own, begin = _unpack(part.column(name), id_type(size))
        ids.append(own)
        first.append(begin)
        ends.append(np.cumsum(size[ids[-1]]))
    cut = np.zeros(ends[0][-1] + 1 if len(ends[0]) else 1, dtype=np.uint8)
    cut[ends[0]] |= 1
    cut[ends[1]] |= 2
    at = np.flatnonzero(cut)
    kind = cut[at]
    token_a = np.cumsum(kind & 1) - (kind & 1)
    token_b = np.cumsum(kind >> 1) - (kind >> 1)
    both = at[kind == 3]
    bounds = np.append(0, ends[0])[first[0]]
    owner = np.repeat(np.arange(len(first[0]) - 1), np.diff(np.searchsorted(at, bounds, side="right")))
    return Links(ids, first, ids[0][token_a], ids[1][token_b], owner, ends, both,
                 np.diff(np.searchsorted(both, bounds, side="right")))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of documents with about RUN_TOKENS tokens."""
    for batch in batches:
        bounds = _bounds(batch.column("a"))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + 2 * RUN_TOKENS, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to


class PairHash:
    """A minimal perfect hash: every key that it was built from has its own place below their number.

    On each level a key hashes to one bit of its shard's table. Bits that a single key hits are set and
    settle that key; the others go on to the next level. A key's place is the number of bits
    set before its own.
    """

    def __init__(self, bits: np.ndarray, sizes: np.ndarray) -> None:
        self.bits = bits
        self.sizes = sizes
        self.begin = (np.cumsum(sizes) - sizes.ravel()).reshape(sizes.shape)
        self.before = np.append(0, np.cumsum(np.bitwise_count(bits), dtype=np.int64))

    @staticmethod
    def spot(keys: np.ndarray, level: int, size: np.ndarray | int) -> np.ndarray:
        return (mix(keys.astype(np.uint64) + np.uint64(level << 48)) % np.asarray(size, dtype=np.uint64)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PairHash:
        """One shard's hash of distinct keys."""
        tables, sizes = [], []
        while len(keys):
            size = -(-len(keys) * 2 // 64) * 64
            spots = cls.spot(keys, len(sizes), size)
            hit_once = np.bincount(spots, minlength=size) == 1
            tables.append(np.packbits(hit_once, bitorder="little").view("<u8"))
            sizes.append(size)
            keys = keys[~hit_once[spots]]
        return cls(np.concatenate([np.empty(0, "<u8"), *tables]), np.array([sizes], dtype=np.int64))

    @classmethod
    def join(cls, shards: list[tuple[np.ndarray, np.ndarray]]) -> PairHash:
        """Several shards' tables, one behind the other."""
        sizes = np.zeros((len(shards), max((len(s) for _, s in shards), default=0)), dtype=np.int64)
        for row, (_, own) in zip(sizes, shards, strict=True):
            row[: len(own)] = own
        return cls(np.concatenate([np.empty(0, "<u8"), *(bits for bits, _ in shards)]), sizes)

    def place(self, keys: np.ndarray, shard: np.ndarray) -> np.ndarray:
        """Each key's place; that of an unknown key is -1 or another key's."""
        out = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level in range(self.sizes.shape[1]):
            size = self.sizes[shard[left], level]
            left, size = left[size > 0], size[size > 0]
            bit = self.begin[shard[left], level] + self.spot(keys[left], level, size)
            word, inside = self.bits[bit >> 6], (bit & 63).astype(np.uint64)
            found = (word >> inside & np.uint64(1)).astype(bool)
            earlier = np.bitwise_count(word & ((np.uint64(1) << inside) - np.uint64(1)))
            out[left[found]] = (self.before[bit >> 6] + earlier)[found]
            left = left[~found]
        return out


def hash_pairs(tokens: DataFrame, sizes: list[np.ndarray]) -> DataFrame:
    """A minimal perfect hash of each shard's distinct linked pairs, with their keys by place."""
    width = len(sizes[1])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_remembered()
        seen, fresh = np.empty(0, dtype=np.int64), []
        for part in _runs(batches):
            links = align(part, sizes)
            fresh.append(distinct(links.a.astype(np.int64) * width + links.b))
            if sum(map(len, fresh)) > 4 * RUN_TOKENS:
                seen, fresh = distinct(np.concatenate([seen, *fresh])), []
            if len(seen) > PAIRS_AT_ONCE:
                yield from send(seen)
                seen = seen[:0]
        yield from send(distinct(np.concatenate([seen, *fresh])))

    def send(keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        for row in by_bucket(keys // width % SHARDS, {"keys": keys}):
            yield pa.RecordBatch.from_pylist([row])

    def build(table: pa.Table) -> pa.Table:
        keys = distinct(unpack(table, "keys", "i8"))
        made = PairHash.build(keys)
        placed = np.empty_like(keys)
        placed[made.place(keys, np.zeros(len(keys), dtype=np.int64))] = keys
        row = {"shard": table["bucket"][0].as_py(), "n": len(keys), "bits": made.bits.tobytes(),
               "sizes": made.sizes.tobytes(), "keys": placed.tobytes()}
        return pa.Table.from_pylist([row])

    met = tokens.select("a", "b").mapInArrow(collect, "bucket long, keys binary")
    return met.groupBy("bucket").applyInArrow(build, "shard long, n long, bits binary, sizes binary, keys binary")


@dataclass
class PairTable:
    """The hashed pairs of some shards: ``keys`` by place, and where each shard's hash lies (-1: elsewhere)."""

    hash: PairHash
    keys: np.ndarray
    row: np.ndarray
    width: int

    @classmethod
    def load(cls, hashes: DataFrame, shards: list[int], width: int) -> PairTable:
        found = hashes.where(F.col("shard").isin(shards)).collect()
        row = np.full(SHARDS, -1)
        row[[r.shard for r in found]] = np.arange(len(found))
        joined = PairHash.join([(np.frombuffer(r.bits, "<u8"), np.frombuffer(r["sizes"], np.int64)) for r in found])
        keys = [np.empty(0, np.int64), *(np.frombuffer(r["keys"], np.int64) for r in found)]
        return cls(joined, np.concatenate(keys), row, width)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1 for a pair that is not in this table; equal keys are hashed once."""
        keys = keys.astype(np.uint64)
        order = order_by_value(keys << np.uint64(64 - int(keys.max(initial=1)).bit_length()))
        ordered = keys[order]
        first = np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)]
        kinds = ordered[first].astype(np.int64)
        found = np.full(len(kinds), -1, dtype=np.int64)
        shard = self.row[kinds // self.width % SHARDS]
        here = np.flatnonzero(shard >= 0)
        place = self.hash.place(kinds[here], shard[here])
        known = (place >= 0) & (self.keys[place] == kinds[here])
        found[here[known]] = place[known]
        out = np.empty(len(keys), dtype=np.int64)
        out[order] = found[np.cumsum(first) - 1]
        return out


def count_documents(tokens: DataFrame, pairs: PairTable, sizes: list[np.ndarray]) -> np.ndarray:
    """How many documents hold each pair of the table linked, by place."""
    n = len(pairs.keys)
    schema = "task long, at long, counts binary"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n, dtype=np.int32)
        for part in _runs(batches):
            links = align(part, sizes)
            cells = len(sizes[0]) * pairs.width
            once = distinct(links.owner * cells + links.a.astype(np.int64) * pairs.width + links.b) % cells
            place = pairs.find(once)
            np.add.at(total, place[place >= 0], 1)
        yield from blocks({(TaskContext.get().partitionId(), at): total[at : at + BLOCK] for at in range(0, n, BLOCK)})

    def blocks(sums: dict[tuple[int, int], np.ndarray]) -> Iterator[pa.RecordBatch]:
        for (task, at), counts in sums.items():
            if counts.any():
                yield pa.RecordBatch.from_pylist([{"task": task, "at": at, "counts": counts.astype(np.int64).tobytes()}])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for task, at, counts in zip(*(batch[c].to_pylist() for c in ("task", "at", "counts")), strict=True):
                new = np.frombuffer(counts, dtype=np.int64)
                sums[task, at] = sums[task, at] + new if (task, at) in sums else new
        yield from blocks(sums)

    vectors = tokens.select("a", "b").mapInArrow(count, schema)
    for branches in (FAN_IN, 1):
        met = vectors.withColumn("task", F.col("task") % branches)
        vectors = met.repartition(n // BLOCK * branches // 16 + 1, "task", "at").mapInArrow(add, schema)
    out = np.zeros(n, dtype=np.int64)
    for row in vectors.collect():
        counts = np.frombuffer(row.counts, dtype=np.int64)
        out[row.at : row.at + len(counts)] += counts
    return out


def _spell_ids(n: int) -> np.ndarray:
    """The decimal digits of the ids below ``n`` (of at most seven digits), eight bytes each."""
    return np.array([f"{i}".encode() for i in range(n)], dtype="S8").view("<u8")


def _write_groups(links: Links, digest: bool, spelt: np.ndarray) -> pa.Array:
    """Each document's groups as text, or its SHA-256: ids of either side joined by commas, sides by |, groups by ;."""
    group_a, group_b = (np.searchsorted(links.group_ends, e) for e in links.ends)
    every = np.arange(len(links.group_ends) + 1)
    before = [np.searchsorted(g, every) for g in (group_a, group_b)]
    place = [np.arange(len(group_a)) + before[1][group_a], np.arange(len(group_b)) + before[0][group_b + 1]]
    total = len(group_a) + len(group_b)
    ids, sign = np.empty(total, dtype=np.int64), np.full(total, ord(","), dtype=np.uint8)
    for own, where, mark, to in zip(links.ids, place, b"|;", before, strict=True):
        ids[where] = own
        sign[where[to[1:] - 1]] = mark
    upto = links.first[0] + links.first[1]
    sign[upto[1:][np.diff(upto) > 0] - 1] = 0
    # Eight bytes per id: its digits, zeros up to the seventh, and the sign after it.
    cells = spelt[ids].view(np.uint8).reshape(-1, 8)
    cells[:, 7] = sign
    used = cells != 0
    offsets = np.append(0, np.cumsum(used.sum(axis=1)))[upto].astype(np.int32)
    text = cells[used]
    if digest:
        raw = text.tobytes()
        return pa.array([hashlib.sha256(raw[a:b]).hexdigest() if b > a else "" for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
    return pa.Array.from_buffers(pa.string(), len(upto) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(text)])


def _look_up(tokens: DataFrame, pairs: PairTable, counts: np.ndarray, sizes: list[np.ndarray], last: bool, digest: bool) -> DataFrame:
    """Align again and add each document's sums over the pairs of this table.

    The ids stay until the last table; then the groups take their place.
    """
    best = np.zeros(len(sizes[0]), dtype=np.int64)
    np.maximum.at(best, pairs.keys // pairs.width, counts)
    spelt = _spell_ids(max(map(len, sizes)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _runs(batches):
            links = align(part, sizes)
            place = pairs.find(links.a.astype(np.int64) * pairs.width + links.b)
            known = place >= 0
            count = np.where(known, counts[place], 0)
            docs = part.num_rows
            n_best = part["n_best"].to_numpy() + np.bincount(links.owner[known & (count == best[links.a])], minlength=docs)
            upto = np.append(0, np.cumsum(count))[np.searchsorted(links.owner, np.arange(docs + 1))]
            sums = [pa.array(n_best), pa.array(part["count_sum"].to_numpy() + np.diff(upto))]
            if last:
                sides = [pa.array(np.diff(f)) for f in links.first]
                n_links = pa.array(np.bincount(links.owner, minlength=docs))
                columns = [*sides, pa.array(links.n_groups), n_links, *sums, _write_groups(links, digest, spelt)]
            else:
                columns = [part["a"], part["b"], *sums]
            yield pa.RecordBatch.from_arrays([part["doc_id"], *columns], names=names)

    ids = "a binary, b binary, n_best long, count_sum long"
    result = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    schema = f"doc_id long, {result if last else ids}"
    names = [field.split()[0] for field in schema.split(", ")]
    return tokens.mapInArrow(run, schema)


def align_tokenizers(docs: DataFrame, one: str, other: str, digest: bool = False) -> DataFrame:
    """Align the tokens of two tokenizer files in every document.

    Returns, for each row of ``docs``: doc_id; n_a and n_b, its tokens; n_groups, the shortest
    stretches at whose ends both tokenizers end a token; groups, their ids as
    ``a1,a2|b1;a3|b2,b3``; n_links, the overlapping pairs of tokens; count_sum, the sum over its
    links of the number of documents that hold the same two ids linked; n_best, the links whose
    number is the highest of their first id. Documents without tokens (``tokenize_both`` says
    which) have zeros and no groups. A repeated row counts as another document; a row without an
    id takes part; other columns are not returned. With ``digest``, groups are given as
    their SHA-256, which keeps the result small. The result is saved when the function returns.
    """
    with small_batches(docs.sparkSession):
        return _align(docs, one, other, digest)


def _align(docs: DataFrame, one: str, other: str, digest: bool) -> DataFrame:
    sizes = [open_tokenizer(path).sizes for path in (one, other)]
    tokens = keep(tokenize_both(docs, one, other), "tokens")
    hashes = keep(hash_pairs(tokens, sizes), "pairs")
    parts: list[list[int]] = [[]]
    held = 0
    for shard, n in sorted((r.shard, r.n) for r in hashes.select("shard", "n").collect()):
        if parts[-1] and held + n > PAIRS_AT_ONCE:
            parts.append([])
            held = 0
        parts[-1].append(shard)
        held += n
    tokens = tokens.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for k, shards in enumerate(parts, start=1):
        pairs = PairTable.load(hashes, shards, len(sizes[1]))
        counts = count_documents(tokens, pairs, sizes)
        tokens = keep(_look_up(tokens, pairs, counts, sizes, k == len(parts), digest), "aligned")
    return tokens


def token_links_report(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Align a byte-level and a piece tokenizer over all documents; groups as SHA-256 digests."""
    home = tokenizers or os.environ["TOKENIZER_DIR"]
    files = [os.path.join(home, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return align_tokenizers(read_table(spark, folder, "documents"), *files, digest=True).withColumnRenamed("groups", "groups_sha256")
