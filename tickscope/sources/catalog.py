"""Catalog of vendor archives: which tick files exist, and what else the archives hold.

Works on an archive listing (one row per member: archive, member path, type, size,
modification time), such as :func:`tickscope.sources.archives.archive_manifest` produces
from the archives themselves.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickscope.functions.paths import archive_ticker, base_name, file_date, last_extension, tick_file_kind, year_month

DEFAULT_START = "2009-12-01"
DEFAULT_END = "2012-01-01"


def tick_file_catalog(
    members: DataFrame,
    start: _dt.date | str = DEFAULT_START,
    end: _dt.date | str = DEFAULT_END,
) -> DataFrame:
    """Trade and quote files dated in [start, end] (inclusive), one row per member.

    A tick file is a regular member whose base name ends in '.csv.gz' and starts with a
    valid YYYY-MM-DD date; names containing 'trade' are trades, else 'bbo' quotes.
    Empty and header-only files stay listed.
    """
    df = members.filter(F.col("member_type") == "file").select(
        "archive", "member", base_name("member").alias("file"),
        archive_ticker("archive").alias("ticker"), tick_file_kind("member").alias("kind"),
        file_date("member").alias("file_date"), "member_size",
    )
    df = df.filter(
        F.col("kind").isNotNull()
        & F.col("file_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )
    return df.select(
        "archive", "member", "file", "ticker", "kind", "file_date",
        year_month("file_date").alias("year_month"), "member_size",
    )


def archive_type_counts(members: DataFrame) -> DataFrame:
    """Regular members and the archives holding them, per lower-cased last extension.

    An extra row with a NULL extension holds the number of distinct archives in the
    listing (any member type) and the number of regular members.
    """
    files = members.filter(F.col("member_type") == "file").select("archive", last_extension("member").alias("ext"))
    per_ext = files.groupBy("ext").agg(
        F.count(F.lit(1)).alias("members"), F.countDistinct("archive").alias("archives")
    )
    total = members.agg(
        F.lit(None).cast("string").alias("ext"),
        F.count_if(F.col("member_type") == "file").alias("members"),
        F.countDistinct("archive").alias("archives"),
    )
    return per_ext.unionByName(total)
