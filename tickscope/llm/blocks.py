"""Shuffling many small values in blocks: tasks send one row per bucket, not one per value.

Millions of hashes per task cost little as numpy arrays and much as rows. ``by_bucket`` sorts
a task's values by bucket and yields one row for each, with the values as binary columns;
``unpack`` puts the rows that met in a bucket together again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes per bucket: what one task holds of a bucket is a small multiple of this.
BUCKET_BYTES = 16 << 20


def count_buckets(docs: DataFrame, bytes_each: int = BUCKET_BYTES) -> int:
    """Buckets in proportion to the text, so that their size stays the same as data grow."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return total // bytes_each + 1


def by_bucket(bucket: np.ndarray, values: dict[str, np.ndarray]) -> Iterator[dict]:
    """One record per bucket with its share of every array, in the order given."""
    order = np.argsort(bucket, kind="stable")
    ordered = bucket[order]
    cuts = np.append(np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)]), len(ordered))
    columns = {name: array[order] for name, array in values.items()}
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        yield {"bucket": int(ordered[a])} | {name: array[a:b].tobytes() for name, array in columns.items()}


def unpack(table: pa.Table, name: str, dtype: str) -> np.ndarray:
    parts = [np.frombuffer(x.as_buffer(), dtype=dtype) for x in table.column(name) if x.is_valid]
    return np.concatenate(parts) if parts else np.empty(0, dtype=dtype)

