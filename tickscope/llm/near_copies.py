"""Near copies by exact Jaccard similarity of word shingles, with a prefix-tree join.

1. Texts with equal shingle sets count as one set from here on.
2. A set with a partner misses at most a quarter of its shingles there. So a set with more
   shingles than that which no other set has can have none. A first round counts such lone
   shingles in a fixed range of hash values only, which drops most texts; a second one counts
   all shingles of the sets left and orders them by how many sets have them.
3. Two partners share one of their rarest shingles (the first quarter of them, plus one). Sets
   that do are gathered into groups.
4. In each group the ordered sets form a tree that shares common beginnings. It is walked
   against many sets at once: partial overlaps are carried down, and a subtree is left as soon
   as the shingles below cannot make up what is missing. Large groups are joined in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.llm.blocks import BUCKET_BYTES, by_bucket, count_buckets, unpack
from tickscope.llm.components import components
from tickscope.llm.tables import keep, per_text, read_table
from tickscope.llm.words import Texts, mix, order_by_value, pieces, shingles

#: Share of hash values that the first round looks at; it must exceed the quarter that may differ.
FIRST_RANGE = 0.32
_RANGE_END = np.uint64(int(FIRST_RANGE * 2**64))
TASK_VALUES = 1 << 21
#: Shingles per block of a group: a task holds two blocks at most.
BLOCK_SHINGLES = 2_000_000
MEMBER_CELLS = 1 << 25


def _sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, and where they begin."""
    hashes, bounds = shingles(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[: len(hashes)]
    hashes, owner = hashes[new], owner[new]
    return hashes, np.searchsorted(owner, np.arange(len(texts) + 1))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.append(np.zeros(1, dtype=values.dtype), np.cumsum(values))
    return total[bounds[1:]] - total[bounds[:-1]]


def _set_keys(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A key of each set that does not depend on order."""
    return mix(_sums(mix(hashes), bounds) + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _describe(texts: Texts, _: pa.RecordBatch) -> list[pa.Array]:
    hashes, bounds = _sets(texts)
    return [
        pa.array(np.diff(bounds)),
        pa.array(_sums((hashes < _RANGE_END).astype(np.int64), bounds)),
        pa.array(_set_keys(hashes, bounds)),
    ]


def _shared_here(values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions in order of value, the group of each, and which groups hold several sets."""
    order = order_by_value(values)
    group = np.cumsum(np.append(False, values[order][1:] != values[order][:-1])[: len(order)])
    other = np.append(False, (np.diff(group) == 0) & (keys[order][1:] != keys[order][:-1]))[: len(order)]
    return order, group, np.bincount(group, weights=other) > 0 if len(group) else np.empty(0, dtype=bool)


def _count_in_range(docs: DataFrame, buckets: int) -> DataFrame:
    """(set_key, n_shared): shingles of the first range that some other set has as well.

    A task settles what its own texts share and sends each shingle on once, so that one in
    very many texts arrives once per task.
    """

    def send(values: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        order, group, several = _shared_here(values, keys)
        settled, n = np.unique(keys[order][several[group]], return_counts=True)
        first = np.append(True, group[1:] != group[:-1])[: len(group)]
        sent = order[first]
        rows = list(by_bucket(
            (values[sent] % np.uint64(buckets)).astype(np.int64),
            {"value": values[sent], "key": np.where(several, 0, keys[sent])},
        ))
        rows += by_bucket(settled % buckets, {"settled": settled, "n": n.astype(np.int64)})
        schema = pa.schema([("bucket", pa.int64()), *((c, pa.binary()) for c in ("value", "key", "settled", "n"))])
        return pa.RecordBatch.from_pylist(rows, schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, keys, size = [], [], 0
        for _, texts in pieces(batches):
            hashes, bounds = _sets(texts)
            near = hashes < _RANGE_END
            values.append(hashes[near])
            keys.append(np.repeat(_set_keys(hashes, bounds), np.diff(bounds))[near])
            size += len(values[-1])
            if size >= TASK_VALUES:
                yield send(*_one_each(np.concatenate(values), np.concatenate(keys)))
                values, keys, size = [], [], 0
        if size:
            yield send(*_one_each(np.concatenate(values), np.concatenate(keys)))

    def settle(table: pa.Table) -> pa.Table:
        values, keys = unpack(table, "value", "<u8"), unpack(table, "key", "<i8")
        order, group, several = _shared_here(values, keys)
        mine = keys[order][several[group]]
        mine, n = np.unique(mine[mine != 0], return_counts=True)
        return pa.table({
            "set_key": np.append(unpack(table, "settled", "<i8"), mine),
            "n_shared": np.append(unpack(table, "n", "<i8"), n),
        })

    blocks = docs.select("text").mapInArrow(run, "bucket long, value binary, key binary, settled binary, n binary")
    shared = blocks.groupBy("bucket").applyInArrow(settle, "set_key long, n_shared long")
    return shared.groupBy("set_key").agg(F.sum("n_shared").alias("n_shared"))


def _one_each(values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Drop repeats of a shingle within one set, which equal texts in a task bring along."""
    _, at = np.unique(mix(values ^ keys.view(np.uint64)), return_index=True)
    return values[at], keys[at]


def _ordered_sets(sets: DataFrame, buckets: int) -> DataFrame:
    """(set_key, shingles, counts): the shingles that several sets have, with how many do."""

    schema = pa.schema([("bucket", pa.int64()), ("value", pa.binary()), ("key", pa.binary())])

    def send(values: list[np.ndarray], keys: list[np.ndarray]) -> pa.RecordBatch:
        value, key = np.concatenate(values), np.concatenate(keys)
        rows = by_bucket((value % np.uint64(buckets)).astype(np.int64), {"value": value, "key": key})
        return pa.RecordBatch.from_pylist(list(rows), schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, keys, size = [], [], 0
        for part, texts in pieces(batches):
            hashes, bounds = _sets(texts)
            values.append(hashes)
            keys.append(np.repeat(part.column("set_key").to_numpy(), np.diff(bounds)))
            size += len(hashes)
            if size >= TASK_VALUES:
                yield send(values, keys)
                values, keys, size = [], [], 0
        if size:
            yield send(values, keys)

    def count(table: pa.Table) -> pa.Table:
        values, keys = unpack(table, "value", "<u8"), unpack(table, "key", "<i8")
        order, group, _ = _shared_here(values, keys)
        n = np.bincount(group)[group] if len(group) else group
        common = n > 1
        rows = by_bucket(keys[order][common], {"shingles": values[order][common], "counts": n[common].astype(np.int64)})
        schema = pa.schema([("set_key", pa.int64()), ("shingles", pa.binary()), ("counts", pa.binary())])
        return pa.Table.from_pylist([{"set_key": r.pop("bucket")} | r for r in rows], schema=schema)

    sent = sets.select("set_key", "text").mapInArrow(run, "bucket long, value binary, key binary")
    counted = sent.groupBy("bucket").applyInArrow(count, "set_key long, shingles binary, counts binary")
    return counted.groupBy("set_key").agg(F.collect_list(F.struct("shingles", "counts")).alias("parts"))


_ORDERED = "set_key long, n long, weight long, ordered binary, rare array<long>"


def _order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put each set in global order, most common first, and pick the rare ones that any partner
    must share one of; sets with too many lone shingles end here."""
    for batch in batches:
        rows = []
        for key, n, weight, parts in zip(*(batch[c].to_pylist() for c in ("set_key", "n", "weight", "parts")), strict=True):
            values = np.frombuffer(b"".join(p["shingles"] for p in parts), dtype="<u8")
            counts = np.frombuffer(b"".join(p["counts"] for p in parts), dtype="<i8")
            rare = n // 4 + 1 - (n - len(values))
            if rare > 0:
                order = np.lexsort((values, -counts))
                ordered = np.stack([counts[order].view(np.uint64), values[order]])
                rows.append((key, n, weight, ordered.tobytes(), values[order][-rare:].view(np.int64)))
        if rows:
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=["set_key", "n", "weight", "ordered", "rare"])


def tree_join(sets: list[np.ndarray], sizes: np.ndarray, block: np.ndarray, across: bool) -> Iterator[tuple[int, np.ndarray]]:
    """Linked pairs (i, all earlier j) among sets of ranks in ascending order.

    ``sizes`` count all shingles of a set, also those that no other has. With ``across``, only
    pairs from different blocks are wanted. The sets, sorted, are the paths of a prefix tree in
    depth-first order: each begins where it leaves the path before, with the overlaps so far.
    """
    by_path = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
    paths = [sets[i] for i in by_path]
    sizes, block = sizes[by_path], block[by_path]
    names = np.array(by_path)
    forks = [0]
    for a, b in zip(paths[:-1], paths[1:], strict=True):
        n = min(len(a), len(b))
        differ = a[:n] != b[:n]
        forks.append(int(np.argmax(differ)) if differ.any() else n)
    kinds = 1 + max((int(p[-1]) for p in paths if len(p)), default=0)
    width = max(1, min(256, MEMBER_CELLS // kinds))
    depth = 1 + max(map(len, paths), default=0)
    for low in range(0, len(paths), width):
        probes = range(low, min(low + width, len(paths)))
        member = np.zeros((kinds, len(probes)), dtype=np.uint8)
        for column, p in enumerate(probes):
            member[paths[p], column] = 1
        overlap = np.zeros((depth, len(probes)), dtype=np.int32)
        known = 0
        for i in range(low, len(paths)):
            path = paths[i]
            known = min(known, forks[i]) if i > low else 0
            needed = -(-3 * (sizes[i] + sizes[low : low + len(probes)]) // 7)
            wanted = names[low : low + len(probes)] != names[i]
            wanted &= np.arange(low, low + len(probes)) < i
            if across:
                wanted &= block[low : low + len(probes)] != block[i]
            if not np.any(wanted & (overlap[known] + len(path) - known >= needed)):
                continue
            np.cumsum(member[path[known:]], axis=0, dtype=np.int32, out=overlap[known + 1 : len(path) + 1])
            overlap[known + 1 : len(path) + 1] += overlap[known]
            known = len(path)
            linked = np.flatnonzero(wanted & (overlap[known] >= needed))
            if len(linked):
                yield int(names[i]), names[low + linked]


_LINKS = "a long, b long, n_links long"


def _join_group(table: pa.Table) -> pa.Table:
    """Links within a group (or between two of its blocks), enough of them to connect what is
    connected, and how many texts each set is linked with."""
    keys = table["set_key"].to_numpy()
    weight, sizes, block = (table[c].to_numpy() for c in ("weight", "n", "block"))
    pairs = [np.frombuffer(x.as_buffer(), dtype=np.uint64).reshape(2, -1) for x in table["ordered"]]
    flat = np.concatenate([-p[0].view(np.int64) for p in pairs]), np.concatenate([p[1] for p in pairs])
    order = np.lexsort((flat[1], flat[0]))
    new = np.append(False, flat[1][order][1:] != flat[1][order][:-1])
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.cumsum(new)
    sets = np.split(rank, np.cumsum([p.shape[1] for p in pairs])[:-1])
    root = np.arange(len(keys))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = np.zeros(len(keys), dtype=np.int64)
    across = len(np.unique(block)) > 1
    for i, others in tree_join(sets, sizes, block, across):
        links[i] += weight[others].sum()
        links[others] += weight[i]
        for j in others:
            a, b = top(i), top(int(j))
            root[max(a, b)] = min(a, b)
    linked = np.flatnonzero(links)
    return pa.table({"a": keys[linked], "b": keys[[top(int(i)) for i in linked]], "n_links": links[linked]})


def link_sets(ordered: DataFrame) -> DataFrame:
    """(a, b, n_links) links that connect all similar sets; n_links adds up over rows of a."""
    rare = ordered.select("set_key", F.explode("rare").alias("shingle"))
    hubs = rare.groupBy("shingle").agg(F.min("set_key").alias("b"), F.count("*").alias("n")).where("n > 1")
    groups = components(rare.join(hubs, "shingle").select(F.col("set_key").alias("a"), "b").distinct())
    members = ordered.drop("rare").join(groups.withColumnRenamed("node", "set_key"), "set_key")
    sizes = members.groupBy("root").agg(F.sum(F.octet_length("ordered") / 16).alias("total"))
    blocks = members.join(sizes, "root").withColumn("blocks", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int"))
    blocks = blocks.withColumn("block", F.pmod(F.xxhash64("set_key"), F.greatest("blocks", F.lit(1))).cast("long"))
    other = F.explode(F.sequence(F.lit(0), F.greatest("blocks", F.lit(1)) - 1))
    blocks = blocks.withColumn("other", other).select(
        "set_key", "n", "weight", "ordered", "block", "root",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
    )
    return blocks.groupBy("root", "low", "high").applyInArrow(_join_group, _LINKS)


def group_near_copies(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id and n_links.

    Texts are linked if 100 * shared >= 75 * all of their distinct five-word shingles; shorter
    texts are one shingle. component_id is the smallest id that links lead to, n_links the
    number of rows linked with this one. A text without words is linked with nothing, and so is
    a row without an id, whose component_id is null.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = keep(per_text(docs, "n_shingles long, n_range long, set_key long", _describe, ["doc_id"]), "sets")
    usable = described.where("doc_id is not null and n_shingles > 0")
    distinct = usable.groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"), F.first("n_range").alias("n_range"),
        F.count("*").alias("weight"),
    )
    in_range = docs.where("doc_id is not null and text is not null")
    shared = _count_in_range(in_range, count_buckets(in_range, int(BUCKET_BYTES / FIRST_RANGE)))
    lone = F.col("n_range") - F.coalesce("n_shared", F.lit(0))
    likely = keep(distinct.join(shared, "set_key", "left").where(lone <= F.floor(F.col("n") / 4)), "likely-sets")
    # The sets left grow with the corpus, so they are never broadcast.
    texts = docs.join(likely.select(F.col("first_id").alias("doc_id"), "set_key", "n").hint("merge"), "doc_id")
    texts = keep(per_text(texts, "own_key long", lambda t, _: [pa.array(_set_keys(*_sets(t)))], ["set_key", "text"])
                 .where("own_key = set_key").dropDuplicates(["set_key"]), "likely-texts")
    ordered = _ordered_sets(texts, count_buckets(texts)).join(likely.select("set_key", "n", "weight"), "set_key")
    ordered = keep(ordered.select("set_key", "n", "weight", "parts").mapInArrow(_order, _ORDERED), "ordered-sets")
    links = keep(link_sets(ordered), "links")
    roots = components(links.select("a", "b")).withColumnRenamed("node", "set_key")
    firsts = distinct.select("set_key", "first_id", "weight").join(roots, "set_key", "left")
    firsts = firsts.withColumn("root", F.coalesce("root", "set_key"))
    lowest = firsts.groupBy("root").agg(F.min("first_id").alias("component_id"))
    counts = links.groupBy(F.col("a").alias("set_key")).agg(F.sum("n_links").alias("n_links"))
    classes = firsts.join(lowest, "root").join(counts, "set_key", "left").select(
        "set_key", "component_id", (F.coalesce("n_links", F.lit(0)) + F.col("weight") - 1).alias("n_links")
    )
    alone = F.col("doc_id").isNull() | (F.col("n_shingles") == 0)
    return described.join(classes, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.when(alone, 0).otherwise(F.col("n_links")).alias("n_links"),
    )


def near_copies_report(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy component of every document."""
    return group_near_copies(read_table(spark, folder, "documents"))
