"""Repeated byte strings of a minimum length, found on Burrows-Wheeler transforms.

1. Each window of MATCH_BYTES bytes has an anchor: the leftmost least of its short byte
   strings, by hash. Equal windows have equal anchors at the same place. A first round finds
   the anchors that occur more than once; text without one is never looked at again.
2. Around each such anchor, the bytes of its windows form a fragment. Fragments with one anchor
   meet in one block; equal ones are compared once.
3. The fragments of a block become one text with its Burrows-Wheeler transform. Intervals of
   suffixes are extended backwards, breadth first, which yields the ends of common prefixes by
   increasing length, and the search stops at MATCH_BYTES: suffixes that no end has parted by
   then begin with equal windows. The first of them in the corpus keeps its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.llm.blocks import by_bucket, count_buckets, unpack
from tickscope.llm.tables import per_text, read_table
from tickscope.llm.words import PIECE_BYTES, Texts, hash_spans, order_by_value, pieces, rolling_hashes

MATCH_BYTES = 100
ANCHOR_BYTES = 24
SCAN_BYTES = 1 << 18
TASK_ANCHORS = 1 << 20
TASK_FRAGMENT_BYTES = 16 << 20
#: Bytes of one Burrows-Wheeler transform.
TRANSFORM_BYTES = 1 << 17

_SPAN = np.dtype([("key", "<i8"), ("start", "<i8"), ("length", "<i8")])


def anchors(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and position of each anchor, with the first and last window start that it serves."""
    n = len(texts.data) - MATCH_BYTES + 1
    none = np.empty(0, dtype=np.int64)
    if n <= 0:
        return np.empty(0, dtype=np.uint64), none, none, none
    hashes = rolling_hashes(texts.data, ANCHOR_BYTES)
    bits = np.uint64(len(hashes).bit_length())
    least = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    width, done = MATCH_BYTES - ANCHOR_BYTES + 1, 1
    while done < width:
        step = min(done, width - done)
        least = np.minimum(least[: len(least) - step], least[step:])
        done += step
    place = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    inside = np.ones(n, dtype=bool)
    for end in texts.bounds[1:-1]:
        inside[max(0, end - MATCH_BYTES + 1) : end] = False
    window = np.flatnonzero(inside)
    place = place[window]
    new = np.append(True, (place[1:] != place[:-1]) | (window[1:] != window[:-1] + 1))[: len(place)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(place))[: len(first)] - 1
    return hashes[place[first]], place[first], window[first], window[last]


def repeated_anchors(docs: DataFrame, buckets: int) -> DataFrame:
    """(key, starts): per row, first window starts of the anchors that occur more than once.

    A task settles the repeats among its own texts and sends each anchor on once.
    """
    columns = ("value", "key", "start", "settled_key", "settled_start")
    schema = pa.schema([("bucket", pa.int64()), *((c, pa.binary()) for c in columns)])

    def repeated(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = order_by_value(values)
        first = np.append(True, values[order][1:] != values[order][:-1])[: len(order)]
        group = np.cumsum(first) - 1
        return order, first, np.bincount(group)[group] > 1 if len(group) else first

    def send(values: np.ndarray, keys: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        order, first, several = repeated(values)
        one, known = order[first], several[first]
        rows = list(by_bucket((values[one] % np.uint64(buckets)).astype(np.int64), {
            "value": values[one], "key": np.where(known, 0, keys[one]), "start": np.where(known, -1, starts[one]),
        }))
        done = order[several]
        rows += by_bucket(keys[done] % buckets, {"settled_key": keys[done], "settled_start": starts[done]})
        return pa.RecordBatch.from_pylist(rows, schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for part, texts in pieces(batches, size=SCAN_BYTES):
            hashes, _, first, _ = anchors(texts)
            owner = np.searchsorted(texts.bounds, first, side="right") - 1
            parts.append((hashes, part.column("key").to_numpy()[owner], first - texts.bounds[owner]))
            size += len(hashes)
            if size >= TASK_ANCHORS:
                yield send(*map(np.concatenate, zip(*parts, strict=True)))
                parts, size = [], 0
        if size:
            yield send(*map(np.concatenate, zip(*parts, strict=True)))

    def settle(table: pa.Table) -> pa.Table:
        values, keys, starts = unpack(table, "value", "<u8"), unpack(table, "key", "<i8"), unpack(table, "start", "<i8")
        order, _, several = repeated(values)
        mine = order[several]
        mine = mine[starts[mine] >= 0]
        keys = np.append(unpack(table, "settled_key", "<i8"), keys[mine])
        starts = np.append(unpack(table, "settled_start", "<i8"), starts[mine])
        return pa.table({"key": keys, "start": starts})

    packed = ", ".join(f"{c} binary" for c in columns)
    blocks = docs.select("key", "text").mapInArrow(run, f"bucket long, {packed}")
    found = blocks.groupBy("bucket").applyInArrow(settle, "key long, start long")
    return found.groupBy("key").agg(F.collect_list("start").alias("starts"))


def _suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in order of their first ``depth`` symbols or more, by prefix doubling."""
    n = len(symbols)
    bits = n.bit_length()
    place = np.arange(n, dtype=np.int64)
    rank, width, order = symbols.astype(np.int64), 1, place
    while width < depth:
        after = np.zeros(n, dtype=np.int64)
        after[: n - width] = rank[width:]
        packed = np.sort(((rank * (int(rank.max()) + 1) + after) << bits) | place)
        order = packed & ((1 << bits) - 1)
        value = packed >> bits
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(np.append(False, value[1:] != value[:-1]))
        width *= 2
    return order


def equal_windows(symbols: np.ndarray, length: int) -> np.ndarray:
    """A group number for each position: windows of ``length`` symbols without a 0 that begin
    at positions of one group are equal, all others differ. ``symbols`` ends with a 0.

    An interval of suffixes that begin with a string w holds, in the transform, what comes
    before w. The first and last place of each symbol c there lead to the ends of the interval
    of cw. Its right end parts suffixes with a common prefix as long as w; an end that is known
    already leads to nothing new, so each is followed once.
    """
    n = len(symbols)
    order = _suffix_order(symbols, max(length, 2))
    transform = symbols[order - 1]
    by_symbol = np.argsort(transform, kind="stable")
    to = np.empty(n, dtype=np.int64)
    to[by_symbol] = np.arange(n)
    same = transform[by_symbol][1:] == transform[by_symbol][:-1]
    previous, following = np.full(n, -1), np.full(n, n)
    previous[by_symbol[1:][same]] = by_symbol[:-1][same]
    following[by_symbol[:-1][same]] = by_symbol[1:][same]
    parted = np.zeros(n + 1, dtype=bool)
    parted[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        sizes = high - low
        upto = np.cumsum(sizes)
        place = np.arange(upto[-1]) + np.repeat(low - upto + sizes, sizes)
        first = place[previous[place] < np.repeat(low, sizes)]
        last = place[following[place] >= np.repeat(high, sizes)]
        left, right = np.sort(to[first]), np.sort(to[last]) + 1
        new = ~parted[right] & (symbols[order[left]] != 0)
        low, high = left[new], right[new]
        parted[high] = True
        if not len(low):
            break
    group = np.empty(n, dtype=np.int64)
    group[order] = np.cumsum(parted[:-1])
    return group


def copy_spans(data: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The spans of ``data`` one after another, copied in pieces: an index takes eight times
    the memory of the bytes that it picks."""
    upto = np.cumsum(length)
    out = np.empty(length.sum(), dtype=data.dtype)
    at = 0
    while at < len(length):
        base = upto[at] - length[at]
        to = max(at + 1, int(np.searchsorted(upto, base + PIECE_BYTES, side="right")))
        n = length[at:to]
        out[base : upto[to - 1]] = data[np.arange(n.sum()) + np.repeat(first[at:to] - upto[at:to] + n + base, n)]
        at = to
    return out


class Fragments:
    """Byte strings with their anchor's hash, row, document and start in the text."""

    NUMBERS = {"anchor": "<u8", "key": "<i8", "doc": "<i8", "start": "<i8", "offset": "<i8", "length": "<i8"}

    def __init__(self, data: np.ndarray, **numbers: np.ndarray) -> None:
        self.data = data
        self.numbers = numbers
        self.first = np.cumsum(numbers["length"]) - numbers["length"]

    def __len__(self) -> int:
        return len(self.first)

    def __getattr__(self, name: str) -> np.ndarray:
        return self.__dict__["numbers"][name]

    def bytes_of(self, chosen: np.ndarray) -> np.ndarray:
        return copy_spans(self.data, self.first[chosen], self.length[chosen])

    def take(self, chosen: np.ndarray) -> Fragments:
        return Fragments(self.bytes_of(chosen), **{n: v[chosen] for n, v in self.numbers.items()})

    def collapse(self) -> tuple[np.ndarray, np.ndarray]:
        """The first of each set of equal fragments, and spans that all the others repeat."""
        value = hash_spans(self.data, self.first, self.first + self.length)
        value ^= self.anchor * np.uint64(0x9E3779B97F4A7C15) + self.length.astype(np.uint64)
        order = np.lexsort((self.start, self.doc, value))
        new = np.append(True, value[order][1:] != value[order][:-1])[: len(order)]
        source = order[np.flatnonzero(new)][np.cumsum(new) - 1]
        later = (self.doc[source] != self.doc[order]) | (self.start[source] != self.start[order])
        again = order[later]
        return np.sort(order[~later & new]), _spans(self.key[again], self.start[again], self.length[again])


def _spans(key: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    out = np.empty(len(key), dtype=_SPAN)
    out["key"], out["start"], out["length"] = key, start, length
    return out


def _compare(own: Fragments) -> np.ndarray:
    """Spans of windows that also begin earlier in another of these fragments."""
    text = np.zeros(len(own.data) + len(own), dtype=np.int16)
    home = np.repeat(np.arange(len(own)), own.length)
    text[np.arange(len(own.data)) + home] = own.data.astype(np.int16) + 1
    group = equal_windows(text, MATCH_BYTES)
    inside = np.arange(len(own.data)) - own.first[home]
    window = np.flatnonzero(inside <= own.length[home] - MATCH_BYTES)
    home, inside = home[window], inside[window]
    group, doc, start = group[window + home], own.doc[home], own.start[home] + inside
    order = np.lexsort((start, doc, group))
    new = np.append(True, group[order][1:] != group[order][:-1])
    source = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    later = np.zeros(len(order), dtype=bool)
    later[order] = (doc[source] != doc[order]) | (start[source] != start[order])
    at = np.flatnonzero(later)
    runs = np.flatnonzero(np.append(True, (home[at][1:] != home[at][:-1]) | (inside[at][1:] != inside[at][:-1] + 1))[: len(at)])
    length = np.diff(np.append(runs, len(at))) + MATCH_BYTES - 1
    return _spans(own.key[home[at[runs]]], start[at[runs]], length)


def _halves(own: Fragments) -> tuple[Fragments, Fragments]:
    """Part the windows of fragments with one anchor at a place seen from the anchor.

    Equal windows lie at the same place from it, so none lose their partners.
    """
    low = -own.offset
    high = low + own.length - MATCH_BYTES
    middle = (int(low.min()) + int(high.max()) + 1) // 2
    sides = []
    for a, b in ((low, np.minimum(high, middle - 1)), (np.maximum(low, middle), high)):
        some = np.flatnonzero(a <= b)
        skip = (a - low)[some]
        length = (b - a)[some] + MATCH_BYTES
        data = copy_spans(own.data, own.first[some] + skip, length)
        sides.append(Fragments(
            data, anchor=own.anchor[some], key=own.key[some], doc=own.doc[some], start=own.start[some] + skip,
            offset=own.offset[some] - skip, length=length,
        ))
    return sides[0], sides[1]


def repeated_spans(own: Fragments) -> list[np.ndarray]:
    """Spans of all windows that begin earlier too, from fragments that met in a block."""
    firsts, spans = own.collapse()
    own, found = own.take(firsts), [spans]
    by_anchor = np.argsort(own.anchor, kind="stable")
    anchor = own.anchor[by_anchor]
    cuts = np.append(np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])[: len(anchor)]), len(anchor))
    waiting, size = [], 0
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        if b - a < 2:
            continue
        mine = by_anchor[a:b]
        total = int(own.length[mine].sum()) + len(mine)
        if total > TRANSFORM_BYTES:
            group = own.take(mine)
            if int((group.length - group.offset).max() + group.offset.max()) > MATCH_BYTES:
                for half in _halves(group):
                    found += repeated_spans(half)
            continue
        if size + total > TRANSFORM_BYTES:
            found.append(_compare(own.take(np.concatenate(waiting))))
            waiting, size = [], 0
        waiting.append(mine)
        size += total
    if waiting:
        found.append(_compare(own.take(np.concatenate(waiting))))
    return found


def _fragments(part: pa.RecordBatch, texts: Texts) -> Fragments:
    """The fragments around the repeated anchors of each text."""
    hashes, place, first, last = anchors(texts)
    starts = part.column("starts")
    wanted = starts.flatten().to_numpy() + np.repeat(texts.bounds[:-1], starts.value_lengths().to_numpy())
    mine = np.flatnonzero(np.isin(first, wanted))
    first, length = first[mine], last[mine] - first[mine] + MATCH_BYTES
    owner = np.searchsorted(texts.bounds, first, side="right") - 1
    data = copy_spans(texts.data, first, length)
    return Fragments(
        data, anchor=hashes[mine], key=part.column("key").to_numpy()[owner], doc=part.column("doc_id").to_numpy()[owner],
        start=first - texts.bounds[owner], offset=place[mine] - first, length=length,
    )


def find_repeats(likely: DataFrame, buckets: int) -> DataFrame:
    """(key, start, length): spans of bytes to remove from rows with repeated anchors."""
    names = [*Fragments.NUMBERS, "data", "spans"]
    schema = pa.schema([("bucket", pa.int64()), *((n, pa.binary()) for n in names)])

    def send(parts: list[Fragments]) -> pa.RecordBatch:
        own = Fragments(
            np.concatenate([p.data for p in parts]),
            **{n: np.concatenate([p.numbers[n] for p in parts]) for n in Fragments.NUMBERS},
        )
        firsts, spans = own.collapse()
        bucket = (own.anchor[firsts] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        rows = []
        for b in np.flatnonzero(np.diff(cuts)):
            mine = own.take(firsts[order[cuts[b] : cuts[b + 1]]])
            numbers = {n: mine.numbers[n].astype(t).tobytes() for n, t in Fragments.NUMBERS.items()}
            rows.append({"bucket": int(b), "data": pa.compress(mine.data.tobytes(), codec="zstd", asbytes=True)} | numbers)
        rows += by_bucket(spans["key"] % buckets, {"spans": spans})
        return pa.RecordBatch.from_pylist(rows, schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for part, texts in pieces(batches, size=SCAN_BYTES):
            parts.append(_fragments(part, texts))
            size += len(parts[-1].data)
            if size >= TASK_FRAGMENT_BYTES:
                yield send(parts)
                parts, size = [], 0
        if parts:
            yield send(parts)

    def settle(table: pa.Table) -> pa.Table:
        data = [
            pa.decompress(x.as_buffer(), int(np.frombuffer(n.as_buffer(), dtype="<i8").sum()), codec="zstd")
            for x, n in zip(table.column("data"), table.column("length"), strict=True) if x.is_valid
        ]
        data = np.concatenate([np.empty(0, dtype=np.uint8), *(np.frombuffer(x, dtype=np.uint8) for x in data)])
        own = Fragments(data, **{n: unpack(table, n, t) for n, t in Fragments.NUMBERS.items()})
        out = np.concatenate([unpack(table, "spans", _SPAN), *repeated_spans(own)])
        return pa.table({n: np.ascontiguousarray(out[n]) for n in _SPAN.names})

    packed = ", ".join(f"{n} binary" for n in names)
    blocks = likely.select("doc_id", "key", "text", "starts").mapInArrow(run, f"bucket long, {packed}")
    return blocks.groupBy("bucket").applyInArrow(settle, "key long, start long, length long")


def _cut(texts: Texts, part: pa.RecordBatch) -> list[pa.Array]:
    """Bytes and runs that the spans of each text remove, and the bytes left over."""
    removed, runs, kept = [], [], []
    for i, spans in enumerate(part.column("spans")):
        data = texts.data[texts.bounds[i] : texts.bounds[i + 1]]
        gone = np.zeros(len(data), dtype=bool)
        if spans.is_valid:
            change = np.zeros(len(data) + 1, dtype=np.int64)
            start = spans.values.field("start").to_numpy()
            np.add.at(change, start, 1)
            np.add.at(change, start + spans.values.field("length").to_numpy(), -1)
            gone = np.cumsum(change[:-1]) > 0
            data = data[~gone]
        removed.append(np.count_nonzero(gone))
        runs.append(np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].sum()))
        kept.append(data.tobytes())
    return [pa.array(np.diff(texts.bounds)), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())]


def remove_byte_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, n_removed, n_spans and kept, the bytes left over.

    A byte is removed if it lies in a string of MATCH_BYTES bytes that also starts earlier: in a
    document with a smaller id, or before that in the same one. Cuts may part a character. A
    null text counts as empty; a row without an id is neither compared nor cut, and rows that
    share id and text are one document. Both joins need the texts by key, in the same columns,
    so that Spark shuffles them once.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    buckets = count_buckets(docs)
    starts = repeated_anchors(docs.where(F.col("doc_id").isNotNull()), buckets)
    likely = docs.join(starts, "key", "left").where(F.size("starts") > 0)
    spans = find_repeats(likely, buckets).groupBy("key").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    fields = "n_bytes long, n_removed long, n_spans long, kept binary"
    return per_text(docs.join(spans, "key", "left"), fields, _cut, ["doc_id"], ("spans",))


def byte_repeats_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many bytes repeat earlier text, and a digest of the others."""
    cut = remove_byte_repeats(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
