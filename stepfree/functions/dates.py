"""Day and period rules for the tap files.

Days arrive as text in two formats, ``YYYY-MM-DD`` and ``DD/MM/YYYY``; a text
is a day only when it names a real calendar date. A tap file names the period
it covers: ``<YYYY>_S1`` (January-June), ``S2`` (July-December) or a quarter
``T1``..``T4``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stepfree.functions.common import as_col

ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DMY_DAY = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
FILE_PERIOD = r"([0-9]{4})_(S[12]|T[1-4])_NB_FER"


def iso_day(col: Column | str) -> Column:
    """Date for a real ``YYYY-MM-DD`` text, else null."""
    c = as_col(col)
    return F.when(c.rlike(ISO_DAY), c.try_cast("date"))


def dmy_day(col: Column | str) -> Column:
    """Date for a real ``DD/MM/YYYY`` text, else null."""
    c = as_col(col)
    iso = F.concat_ws("-", c.substr(7, 4), c.substr(4, 2), c.substr(1, 2))
    return F.when(c.rlike(DMY_DAY), iso.try_cast("date"))


def parse_day(col: Column | str) -> Column:
    """Date for a real day written in either format, else null."""
    return F.coalesce(iso_day(col), dmy_day(col))


def day_format(col: Column | str) -> Column:
    """'iso', 'dmy', 'null' or 'other' for a day text."""
    c = as_col(col)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(iso_day(c).isNotNull(), F.lit("iso"))
        .when(dmy_day(c).isNotNull(), F.lit("dmy"))
        .otherwise(F.lit("other"))
    )


def file_period_bounds(src_file: Column | str) -> tuple[Column, Column]:
    """First and last day of the period a tap file is named for (null if none)."""
    c = as_col(src_file)
    year = F.regexp_extract(c, FILE_PERIOD, 1)
    part = F.regexp_extract(c, FILE_PERIOD, 2)
    found = year != F.lit("")
    y = year.try_cast("int")
    first_month = (
        F.when(part == "S1", 1)
        .when(part == "S2", 7)
        .when(part == "T1", 1)
        .when(part == "T2", 4)
        .when(part == "T3", 7)
        .when(part == "T4", 10)
    )
    months = F.when(part.startswith("S"), 6).otherwise(3)
    start = F.when(found, F.make_date(y, first_month, F.lit(1)))
    end = F.when(found, F.date_sub(F.add_months(start, months), 1))
    return start, end


def iso_weekday(col: Column | str) -> Column:
    """ISO day of week, 1 for Monday to 7 for Sunday."""
    return (F.weekday(as_col(col)) + 1).cast("bigint")
