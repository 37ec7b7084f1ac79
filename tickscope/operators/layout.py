"""How event rows are laid out across tasks.

Ordered work on a session (filling quotes forward, signing trades, numbering rows) would
put a whole ticker-day into one task if it were partitioned by session. A heavily traded
ticker can hold a third of all rows, so sessions are cut into fixed time chunks instead:
``chunk`` is the index of the ``chunk_seconds`` slot holding ``ts``. Rows are hash
partitioned by (ticker, session_date, chunk) once, at the merge of trades and quotes, and
every later window and aggregate keyed by a superset of those columns reuses that layout
without another shuffle. State that crosses a chunk boundary is carried by small per-chunk
summaries (see :mod:`tickscope.operators.scan`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from tickscope.functions.timefn import MICROS_PER_SECOND, floor_micros

SESSION_KEYS = ("ticker", "session_date")
CHUNK = "chunk"
# One minute: divides the 5- and 15-minute and hourly cuts, so chunks nest in them.
DEFAULT_CHUNK_SECONDS = 60


def chunk_of(ts: Column | str = "ts", chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> Column:
    """Chunk index of an instant."""
    if chunk_seconds <= 0 or 3600 % chunk_seconds:
        raise ValueError("chunk_seconds must be a positive divisor of 3600")
    return floor_micros(ts, chunk_seconds * MICROS_PER_SECOND)


def with_chunk(df: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Add the chunk column and lay rows out by (ticker, session_date, chunk).

    A frame that already has a chunk column is returned as it is.
    """
    if CHUNK in df.columns:
        return df
    return df.withColumn(CHUNK, chunk_of("ts", chunk_seconds)).repartition(*SESSION_KEYS, CHUNK)


def compute_partitions(spark) -> int:
    """Partition count for stages whose cost is Python compute rather than bytes moved.

    Adaptive execution sizes shuffle partitions by bytes, so a few megabytes of bars
    that feed minutes of numpy work would be coalesced into one or two tasks. Those
    stages repartition to an explicit count instead, which adaptive execution keeps:
    at least the shuffle partition setting and four tasks per core of the cluster.
    """
    try:
        shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        shuffle = 0
    return max(shuffle, 4 * spark.sparkContext.defaultParallelism, 1)
