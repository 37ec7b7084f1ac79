"""Packing of tokenised documents into sequences of fixed length with little padding.

Documents are cut into pieces of at most one sequence. A histogram of piece lengths, never
longer than a sequence, is packed by shortest-pack-first: lengths are placed longest first,
each into the packs with the most room left, as counts of packing patterns. Pieces then find
their place by rank within their length, so no list of documents meets in one place.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickscope.llm.tables import keep, read_table, remembered
from tickscope.llm.words import Texts, hash_spans, lower, order_by_value, pieces, split_words

SEQUENCE_TOKENS = 2048
END_ID = 1
#: Ranks within a length are counted in so many shares, so that a frequent length is spread.
SHARES = 64
CACHED_WORDS = 1_500_000

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class WordTokenizer:
    """Token ids of texts, for tokenizers that lower-case and drop white space.

    Such a tokenizer treats words apart, and ends a token where punctuation follows a letter.
    So each distinct word part is encoded once and remembered by hash (up to CACHED_WORDS of
    them). Texts that spell out a special token are encoded whole.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.known = np.empty(0, dtype=np.uint64)
        self.row = np.empty(0, dtype=np.int64)
        self.first = np.zeros(1, dtype=np.int64)
        self.ids = np.empty(0, dtype=np.uint32)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _rows(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """For each span, the row of its ids in the memory, after encoding the new ones."""
        hashes = hash_spans(data, start, end)
        order = order_by_value(hashes)
        new_value = np.append(True, hashes[order][1:] != hashes[order][:-1])[: len(order)]
        example = order[new_value]
        distinct = hashes[example]
        by_hash = np.argsort(distinct)
        if len(self.known) > CACHED_WORDS:
            self._forget()
        at = np.searchsorted(self.known, distinct[by_hash])
        missing = np.append(self.known, np.uint64(0))[at] != distinct[by_hash]
        missing |= at == len(self.known)
        new = by_hash[missing]
        if len(new):
            raw = data.tobytes()
            ids = self._encode([raw[a:b].decode() for a, b in zip(start[example[new]], end[example[new]], strict=True)])
            rows = len(self.first) - 1 + np.arange(len(new))
            self.known = np.insert(self.known, at[missing], distinct[new])
            self.row = np.insert(self.row, at[missing], rows)
            sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
            self.first = np.append(self.first, self.first[-1] + np.cumsum(sizes))
            self.ids = np.append(self.ids, np.fromiter((i for x in ids for i in x), dtype=np.uint32, count=sizes.sum()))
        found = self.row[np.searchsorted(self.known, distinct)]
        out = np.empty(len(hashes), dtype=np.int64)
        out[order] = found[np.cumsum(new_value) - 1]
        return out

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where those of each text begin."""
        raw = texts.data.tobytes()
        if any(s in raw for s in self.special):
            ids = self._encode([raw[a:b].decode() for a, b in zip(texts.bounds[:-1], texts.bounds[1:], strict=True)])
            return np.array([i for x in ids for i in x], dtype=np.uint32), np.cumsum([0, *map(len, ids)])
        words = split_words(texts)
        data = lower(texts).data
        letter = (data - np.uint8(97)) < 26
        plain = (data > 32) & (data < 127) & ~letter & ((data - np.uint8(48)) > 9)
        cuts = np.flatnonzero(letter[:-1] & plain[1:]) + 1
        cuts = cuts[~np.isin(cuts, words.start, assume_unique=True)]
        start = np.sort(np.append(words.start, cuts))
        end = np.sort(np.append(words.end, cuts))
        if not len(start):
            return np.empty(0, dtype=np.uint32), np.zeros(len(texts) + 1, dtype=np.int64)
        rows = self._rows(data, start, end)
        sizes = self.first[rows + 1] - self.first[rows]
        upto = np.append(0, np.cumsum(sizes))
        place = np.arange(upto[-1]) + np.repeat(self.first[rows] - upto[:-1], sizes)
        return self.ids[place], upto[np.searchsorted(start, texts.bounds)]


@remembered
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def cut_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of each document's ids (its text's, then END_ID): full sequences, then the rest.

    A null or empty text is the end id alone. Every row is cut, repeated ones too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        for part, texts in pieces(batches):
            ids, first = encoder.encode(texts)
            rows = []
            for doc_id, a, b in zip(part.column("doc_id").to_pylist(), first[:-1], first[1:], strict=True):
                own = np.append(ids[a:b], np.uint32(END_ID)).astype("<u4")
                for at in range(0, len(own), size):
                    cut = own[at : at + size]
                    rows.append((doc_id, at, len(cut), zlib.crc32(cut.tobytes()), len(own)))
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PIECES)


def shortest_pack_first(histogram: dict[int, int], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """Packing patterns and how often each is used, from the number of pieces of each length.

    Packs are kept by the room they have left. Each length, longest first, goes to the packs
    with the most room, and to new ones when it fits none.
    """
    open_packs: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    rooms: list[int] = []

    def put(room: int, count: int, pattern: tuple[int, ...]) -> None:
        if not open_packs[room]:
            heapq.heappush(rooms, -room)
        open_packs[room].append((count, pattern))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left and rooms and -rooms[0] >= length:
            room = -rooms[0]
            count, pattern = open_packs[room].pop()
            used = min(count, left)
            if used < count:
                open_packs[room].append((count - used, pattern))
            if not open_packs[room]:
                heapq.heappop(rooms)
            left -= used
            put(room - length, used, (*pattern, length))
        if left:
            put(size - length, left, (length,))
    return [pack for packs in open_packs.values() for pack in packs]


def _slots(patterns: list[tuple[int, tuple[int, ...]]]) -> dict[str, np.ndarray]:
    """Runs of ranks within a length that take the same place in successive sequences."""
    used: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for count, pattern in patterns:
        offset = 0
        for length in pattern:
            rows.append((length, used[length], sequence, offset))
            used[length] += count
            offset += length
        sequence += count
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)
    return {"key": table[:, 0] << 44 | table[:, 1], "rank": table[:, 1], "sequence": table[:, 2], "offset": table[:, 3]}


def _ranked(cuts: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, without gaps."""
    columns = cuts.columns
    shared = cuts.withColumn("share", F.pmod(F.xxhash64("doc_id", "start"), F.lit(SHARES)))
    sizes = shared.groupBy("length", "share").count()
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    within = F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "start", "ids_crc32", "doc_tokens"))
    ranked = shared.withColumn("within", within).join(F.broadcast(sizes), ["length", "share"])
    return ranked.select(*columns, (F.col("earlier") + F.col("within") - 1).alias("rank"))


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    Sequences are gapless from offset 0 and hold at most ``size`` ids. The driver sees one row
    per piece length, so at most ``size`` of them.
    """
    cuts = keep(cut_documents(docs, tokenizer, size), "pieces")
    histogram = {r["length"]: r["count"] for r in cuts.groupBy("length").count().collect()}
    slots = _slots(shortest_pack_first(histogram, size))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch["rank"].to_numpy()
            at = np.searchsorted(slots["key"], batch["length"].to_numpy() << 44 | rank, side="right") - 1
            found = [slots["sequence"][at] + rank - slots["rank"][at], slots["offset"][at]]
            names = [n for n in batch.schema.names if n != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch[n] for n in names), *map(pa.array, found)], names=[*names, "sequence_id", "offset"]
            )

    return _ranked(cuts).mapInArrow(place, f"{PIECES}, sequence_id long, offset long")


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packing_plan(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer or default_tokenizer())
