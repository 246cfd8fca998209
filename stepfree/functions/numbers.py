"""Number parsing rules for raw text columns.

Everything is a ``Column`` expression, so parsing stays inside whole-stage
code generation on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stepfree.functions.common import as_col

# Characters trimmed around a measure before parsing: space, tab, CR, LF.
MEASURE_TRIM = " \t\r\n"

# Optional sign, digits with an optional fraction (or a fraction alone),
# optional exponent. Everything else ('<5', 'n.d.', '1 234', '1,5', '12d',
# 'NaN', empty text) is not a number.
LENIENT_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Digits, optionally followed by '.' and zeros: '71410' and '71410.0'.
STRICT_INTEGER = r"^[0-9]+(\.0+)?\z"


def lenient_number(col: Column | str) -> Column:
    """Text to double; anything that is not a plain decimal number gives null."""
    trimmed = F.btrim(as_col(col), F.lit(MEASURE_TRIM))
    return F.when(trimmed.rlike(LENIENT_NUMBER), trimmed.try_cast("double"))


def is_bad_number(col: Column | str) -> Column:
    """True when the text is present but does not parse as a lenient number."""
    c = as_col(col)
    return c.isNotNull() & lenient_number(c).isNull()


def strict_integer(col: Column | str) -> Column:
    """Integer-key text to bigint; null for null or any text that breaks the rule.

    Values too large for a bigint are also null.
    """
    c = as_col(col)
    digits = F.regexp_extract(c, r"^([0-9]+)", 1)
    return F.when(c.rlike(STRICT_INTEGER), digits.try_cast("bigint"))


def strict_integer_or_fail(col: Column | str, what: str) -> Column:
    """Like :func:`strict_integer`, but a non-null text that breaks the rule fails the job."""
    c = as_col(col)
    parsed = strict_integer(c)
    message = F.concat(F.lit(f"{what}: not an integer key: '"), c, F.lit("'"))
    return F.when(c.isNull(), F.lit(None).cast("bigint")).when(
        parsed.isNull(), F.raise_error(message).cast("bigint")
    ).otherwise(parsed)


def integral_id(col: Column | str) -> Column:
    """Double id to bigint. NaN counts as missing; a fraction fails the job."""
    c = as_col(col)
    clean = F.when(~F.isnan(c), c)
    message = F.concat(F.lit("station id is not integral: "), c.cast("string"))
    return F.when(clean.isNull(), F.lit(None).cast("bigint")).when(
        clean != F.floor(clean), F.raise_error(message).cast("bigint")
    ).otherwise(clean.cast("bigint"))


def is_integral(col: Column | str) -> Column:
    """True for a present, non-NaN double without a fractional part."""
    c = as_col(col)
    return c.isNotNull() & ~F.isnan(c) & (c == F.floor(c))
