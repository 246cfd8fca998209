"""Text rules: id extraction, name keys, display formats and Bronze keys."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stepfree.functions.common import as_col


def last_token(col: Column | str, sep: str = ":") -> Column:
    """Text after the last separator; the whole text when there is none.

    'a:b:43' gives '43', 'a:' gives '', null stays null. No trimming.
    """
    return F.substring_index(as_col(col), sep, -1)


def strip_integral_suffix(col: Column | str) -> Column:
    """Drop a trailing '.0' written after an integer id ('123.0' -> '123')."""
    return F.regexp_replace(as_col(col), r"\.0$", "")


@F.pandas_udf(T.StringType())
def _name_key(values: pd.Series) -> pd.Series:
    def fold(text):
        if text is None:
            return None
        return unicodedata.normalize("NFC", text).strip().casefold()

    return values.map(fold, na_action="ignore")


def name_key(col: Column | str) -> Column:
    """Unicode NFC, trimmed and case-folded text, for matching spellings.

    Spark SQL has no Unicode normalisation function, so this one step runs as
    an Arrow-batched pandas function over the (small) area reference.
    """
    return _name_key(as_col(col))


@F.pandas_udf(T.StringType())
def _plain_label(values: pd.Series) -> pd.Series:
    def plain(text):
        letters = unicodedata.normalize("NFD", text.upper())
        bare = "".join(c for c in letters if not unicodedata.combining(c))
        return " ".join(unicodedata.normalize("NFC", bare).split()) or None

    return values.map(plain, na_action="ignore")


def plain_label(col: Column | str) -> Column:
    """Capitals without accents, white space trimmed and reduced to single spaces; null if empty.

    Callers reduce their texts to distinct ones first. The function is marked as
    nondeterministic, since Spark would else move filters on its result, and with them
    the function itself, below that step.
    """
    return _plain_label.asNondeterministic()(as_col(col))


@F.pandas_udf(T.StringType())
def _tidy_name(values: pd.Series) -> pd.Series:
    return values.map(lambda text: unicodedata.normalize("NFC", text).strip() or None, na_action="ignore")


def tidy_name(col: Column | str) -> Column:
    """Unicode NFC without white space at either end; null if nothing is left."""
    return _tidy_name(as_col(col))


def thousands(col: Column | str) -> Column:
    """Integer with ',' between groups of three digits: 48366 -> '48,366'."""
    return F.format_number(as_col(col).cast("bigint"), 0)


def percent_text(col: Column | str, decimals: int = 1) -> Column:
    """Percentage rounded to the given decimals followed by '%': '2.7%'."""
    c = as_col(col)
    return F.when(
        c.isNotNull(), F.concat(F.format_string(f"%.{decimals}f", F.round(c, decimals)), F.lit("%"))
    )


def bronze_key(member: Column | str) -> Column:
    """Bronze dataset key of an archive member: every '.txt' becomes '.parquet'."""
    return F.replace(as_col(member), F.lit(".txt"), F.lit(".parquet"))
