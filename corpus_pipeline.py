"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a table: the first four the documents that
go on, with their own columns, the last one the packing plan. ``folder`` holds the other tables
(labels, benchmark).

Every row is judged by itself: rows that share an id but not their text, and rows without an id,
are told apart by a key made of both. A null or empty text fails the quality rules, so it does
not go on from the first stage; the others keep it. Columns other than doc_id and text may hold
anything and have any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.llm.contamination import find_items
from tickscope.llm.near_copies import group_near_copies
from tickscope.llm.packing import default_tokenizer, pack_documents
from tickscope.llm.private import mask_private
from tickscope.llm.quality import score_quality
from tickscope.llm.tables import keep, read_table, small_batches


def _plainly_named(docs: DataFrame) -> DataFrame:
    """The same columns, those other than doc_id and text under names that no operator uses."""
    return docs.toDF(*(c if c in ("doc_id", "text") else f"_own_{i}" for i, c in enumerate(docs.columns)))


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key per row: equal only for rows with the same id and text."""
    return docs.withColumn("_key", F.xxhash64("doc_id", "text", F.col("doc_id").isNull(), F.col("text").isNull()))


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, null and empty texts among them."""
    keyed = _keyed(_plainly_named(docs))
    with small_batches(spark):
        judged = score_quality(keyed.select("doc_id", "text", "_key"), read_table(spark, folder, "labels"), carry=["_key"])
        good = keep(judged.where("kept").select("_key").distinct(), "good")
    return keyed.join(good, "_key", "left_semi").drop("_key").toDF(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-copy component, that with the smallest id, once.

    Texts without words are near copies of nothing; equal rows of them stay once.
    """
    keyed = _keyed(_plainly_named(docs))
    groups = group_near_copies(keyed.select(F.col("_key").alias("doc_id"), "text"))
    ids = keyed.select("_key", "doc_id").join(groups.select(F.col("doc_id").alias("_key"), "component_id").distinct(), "_key")
    first = ids.groupBy("component_id").agg(
        F.min_by("_key", F.struct(F.col("doc_id").isNull(), "doc_id", "_key")).alias("_key"))
    kept = keyed.join(first.select("_key"), "_key", "left_semi").dropDuplicates(["_key"])
    return kept.drop("_key").toDF(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    keyed = _keyed(_plainly_named(docs))
    found = find_items(keyed.select(F.col("_key").alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
    clean = keyed.join(found.select(F.col("doc_id").alias("_key")).distinct(), "_key", "left_anti")
    return clean.drop("_key").toDF(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind; ``n_chars``, if there, is counted again."""
    masked = mask_private(_plainly_named(docs)).toDF(*docs.columns)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents that are left into training sequences; a text without words is its end mark alone."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality", keep_good_texts),
    ("near_copies", keep_one_of_near_copies),
    ("contamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; each result is written and read back."""
    docs = read_table(spark, folder, "documents")
    with small_batches(spark):
        for name, stage in STAGES[:-1]:
            docs = keep(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
