"""Conversations from messages that quote each other, without headers or thread ids.

Quoted lines begin with ``>``, once per level. A message's own passage and the passages it
quotes are normalised (white space, case) and hashed, per line and as a whole. A quoted line
points to the message that first wrote it; the whole first-level passage, together with what is
quoted below it, tells apart messages of the same words. The message with most evidence is the
one replied to. Following replies up gives threads, in reply order and free of quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickscope.llm.tables import keep

#: What a match of a whole passage counts, in matching lines.
WHOLE_PASSAGE = 1000


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, r"^(\s*>)+", 0), r"\s", ""))


def _plain(line: Column) -> Column:
    return F.lower(F.trim(F.regexp_replace(F.regexp_replace(line, r"^(\s*>)+", ""), r"\s+", " ")))


def _passage(lines: str, level: int) -> Column:
    """The normalised lines of one quote level, without empty ones."""
    own = F.filter(lines, lambda line: (_level(line) == level) & (_plain(line) != ""))
    return F.transform(own, _plain)


def _hashes(upper: str, lower: str) -> Column:
    """(hash, weight) of each line of a passage, and of the passage with the one quoted below."""
    lines = F.transform(F.array_distinct(upper), lambda x: F.struct(F.xxhash64(x).alias("hash"), F.lit(1).alias("weight")))
    whole = F.struct(F.xxhash64(F.lit("whole"), upper, lower).alias("hash"), F.lit(WHOLE_PASSAGE).alias("weight"))
    return F.when(F.size(upper) > 0, F.concat(lines, F.array(whole))).otherwise(F.slice(lines, 1, 0))


def link_replies(messages: DataFrame) -> DataFrame:
    """(message_id, reply_to, text): the message that each one answers, null if none, and the
    text without quotes. Only messages with a smaller id can be answered."""
    parsed = messages.select(F.col("message_id").cast("long").alias("message_id"), F.coalesce("text", F.lit("")).alias("text"))
    parsed = parsed.where(F.col("message_id").isNotNull()).groupBy("message_id").agg(F.min("text").alias("text"))
    parsed = parsed.withColumn("lines", F.split("text", "\n"))
    parsed = parsed.select(
        "message_id",
        F.trim(F.array_join(F.filter("lines", lambda line: _level(line) == 0), "\n")).alias("text"),
        *(_passage("lines", k).alias(f"passage{k}") for k in range(3)),
    )
    parsed = keep(parsed, "messages")
    written = parsed.select("message_id", F.explode(_hashes("passage0", "passage1")).alias("part"))
    owners = written.groupBy("part.hash").agg(F.min("message_id").alias("owner"))
    quoted = parsed.select("message_id", F.explode(_hashes("passage1", "passage2")).alias("part"))
    votes = quoted.select("message_id", "part.*").join(owners, "hash").where("owner < message_id")
    votes = votes.groupBy("message_id", "owner").agg(F.sum("weight").alias("weight"))
    replies = votes.groupBy("message_id").agg(F.max_by("owner", F.struct("weight", "owner")).alias("reply_to"))
    return parsed.select("message_id", "text").join(replies, "message_id", "left")


def build_conversations(messages: DataFrame) -> DataFrame:
    """(thread_id, position, message_id, reply_to, depth, text) of every message.

    ``messages`` has message_id and text. Threads are named by their first message; in each,
    answers come after what they answer, level by level, older ones first. Null texts are empty
    messages; rows without an id are left out; of rows with one id, the smallest text counts.
    A message that quotes nothing known begins a thread.
    """
    linked = keep(link_replies(messages), "replies")
    first = F.col("reply_to").isNull()
    up = linked.select("message_id", F.coalesce("reply_to", "message_id").alias("top"),
                       F.when(first, 0).otherwise(1).alias("depth"), first.alias("done"))
    # Each round doubles the distance looked up; only messages still below their thread's first take part.
    while not up.where("not done").isEmpty():
        higher = up.select(F.col("message_id").alias("top"), F.col("top").alias("next"),
                           F.col("depth").alias("more"), F.col("done").alias("ends"))
        moved = up.where("not done").join(higher, "top").select(
            "message_id", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"), F.col("ends").alias("done"))
        up = keep(up.where("done").union(moved), "threads")
    places = _number(up.select(F.col("top").alias("thread_id"), "depth", "message_id"))
    return places.join(linked, "message_id").select("thread_id", "position", "message_id", "reply_to", "depth", "text")


def _number(rows: DataFrame) -> DataFrame:
    """Add position, from 1 in each thread by depth and message_id. A thread may span many tasks:
    rows are sorted into ranges and numbered inside each, from the count in the ranges before."""
    ranges = keep(rows.repartitionByRange("thread_id", "depth", "message_id").withColumn("range", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy("thread_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("thread_id", "range").agg(F.count("*").alias("n")).select(
        "thread_id", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy("thread_id", "range").orderBy("depth", "message_id")
    numbered = ranges.withColumn("place", F.row_number().over(inside)).join(starts, ["thread_id", "range"])
    return numbered.select("thread_id", "depth", "message_id", (F.col("start") + F.col("place")).cast("int").alias("position"))
