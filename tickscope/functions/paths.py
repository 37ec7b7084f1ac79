"""Parsing tick file names.

Vendor files are named ``YYYY-MM-DD-<ticker>-<kind>-NNN[-resend].csv.gz`` and sit in
nested folders inside one archive per ticker. These helpers read the parts of such a path
as column expressions, so a listing of millions of members is parsed in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path: Column | str) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def last_extension(path: Column | str) -> Column:
    """Lower-cased text after the last '.' of the base name; '' when there is none.

    A name whose only '.' is its first character, such as '.DS_Store', gives 'ds_store'.
    """
    name = base_name(path)
    return F.when(name.contains("."), F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1))).otherwise(F.lit(""))


def file_date(path: Column | str) -> Column:
    """Date formed by the first three '-'-separated parts of the base name, or NULL.

    Names without a date, or with an impossible one such as 2010-05-99, give NULL.
    """
    name = base_name(path)
    text = F.regexp_extract(name, r"^(\d{4}-\d{2}-\d{2})(?:-|$)", 1)
    return F.when(text != "", F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))).cast("date")


def year_month(d: Column | str) -> Column:
    """'YYYY_MM' of a date."""
    return F.date_format(_col(d), "yyyy_MM")


def tick_file_kind(path: Column | str) -> Column:
    """'trade' for a trade file, 'bbo' for a best bid/offer file, NULL for anything else.

    Only '.csv.gz' names count (case matters); a name containing 'trade' is a trade file,
    otherwise one containing 'bbo' is a quote file.
    """
    name = base_name(path)
    is_tick = name.endswith(".csv.gz")
    return (
        F.when(is_tick & name.contains("trade"), F.lit("trade"))
        .when(is_tick & name.contains("bbo"), F.lit("bbo"))
    )


def archive_ticker(archive: Column | str) -> Column:
    """Ticker of an archive: its file name without a trailing '.tar'."""
    return F.regexp_replace(base_name(archive), r"\.tar$", "")
