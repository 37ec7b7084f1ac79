"""Reading input tables and keeping intermediate ones, for the operators on documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickscope.llm.words import BATCH_BYTES, Texts, pieces
from tickscope.session import new_work_dir

BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 1000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back: lineage ends there, and a lost
    executor costs no recomputation of what came before."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_REMEMBERED: list[Callable] = []


def remembered(make: Callable) -> Callable:
    """Like ``functools.cache``, for large things that a worker keeps from task to task until
    a task of another kind needs the memory and calls :func:`forget_remembered`."""
    _REMEMBERED.append(cache(make))
    return _REMEMBERED[-1]


def forget_remembered() -> None:
    for made in _REMEMBERED:
        made.cache_clear()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Send few rows to Python at a time in the jobs that run inside: ten thousand long rows, the
    usual number, take hundreds of MB on their way."""
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, str(BATCH_ROWS))
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


def sample_ids(rows: DataFrame, id_col: str, limit: int) -> list[int]:
    """At most ``limit`` ids, those first in a fixed pseudo-random order; null ids never."""
    picked = rows.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id")).distinct()
    return [r.id for r in picked.orderBy(F.xxhash64("id"), "id").limit(limit).collect()]


def fetch_numbers(rows: DataFrame) -> list[np.ndarray]:
    """The columns of a table of whole numbers without nulls as arrays, fetched part by part."""
    names = rows.columns

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([c.to_numpy().astype(np.int64).tobytes()]) for c in batch.columns], names=names)

    parts = list(rows.mapInArrow(packed, ", ".join(f"{n} binary" for n in names)).toLocalIterator())
    return [np.concatenate([np.empty(0, np.int64), *(np.frombuffer(part[n], np.int64) for part in parts)]) for n in names]


def per_text(docs: DataFrame, fields: str, judge: Callable[[Texts, pa.RecordBatch], list[pa.Array]],
             carry: list[str] | None = None, uses: tuple[str, ...] = (), size: int = BATCH_BYTES) -> DataFrame:
    """Add columns that ``judge`` derives from each whole text, a bounded run of rows at a time.

    ``fields`` declares them (``"a long, b double"``). Of the columns of ``docs``, ``carry``
    (default: all) are returned too, except those that a new column replaces; ``uses`` names
    further columns that ``judge`` reads; ``size`` is the bytes of text it gets at a time.
    """
    new = StructType.fromDDL(fields)
    kept = [f for f in docs.schema if f.name not in new.names and (carry is None or f.name in carry)]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in pieces(batches, size=size):
            yield pa.RecordBatch.from_arrays(
                [*(part.column(n) for n in names), *judge(texts, part)], names=[*names, *new.names]
            )

    if carry is not None:
        docs = docs.select(*(F.col(f"`{n}`") for n in dict.fromkeys([*names, "doc_id", "text", *uses])))
    return docs.mapInArrow(run, StructType([*kept, *new]))


def sum_counts(docs: DataFrame, cells: int, count: Callable[[Texts, pa.RecordBatch, np.ndarray], None],
               block: int = 1 << 16, size: int = BATCH_BYTES, kind: type = np.int64) -> np.ndarray:
    """Add up an array of ``cells`` counters over every document.

    ``count`` adds a bounded run of texts to its task's array, of type ``kind``. Tasks send their arrays in
    blocks of counters, which are added up where they meet; the driver gets one array.
    """

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, dtype=kind)
        for part, texts in pieces(batches, size=size):
            count(texts, part, total)
        for at in range(0, cells, block):
            part = total[at : at + block]
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([part.astype(np.int64).tobytes()])], names=["at", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, counts in zip(batch["at"].to_pylist(), batch["counts"], strict=True):
                new = np.frombuffer(counts.as_buffer(), dtype=np.int64)
                sums[at] = sums[at] + new if at in sums else new.copy()
        for at, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([total.tobytes()])], names=["at", "counts"])

    schema = "at long, counts binary"
    summed = docs.select("doc_id", "text").mapInArrow(tasks, schema).repartition("at").mapInArrow(add, schema)
    out = np.zeros(cells, dtype=np.int64)
    for row in summed.toLocalIterator():
        part = np.frombuffer(row.counts, dtype=np.int64)
        out[row.at : row.at + len(part)] += part
    return out
