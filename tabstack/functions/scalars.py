"""Column expressions shared by the jobs.

All of these are built-in Spark expressions (JVM-side, inside whole-stage codegen) except
``nfc``, which needs Unicode normalisation that Spark SQL does not offer; it is an
Arrow-batched pandas UDF over one column.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# A plain decimal number: optional sign, digits with at most one decimal point, optional
# exponent. Anything else (thousands separators, decimal commas, units, inf, NaN) is not.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# Cells that mean "no value" in the cost-of-living feed (compared after trimming spaces).
INDICATOR_NULL_TOKENS = ("", "NA", "Na", "na", "N/A", "null", "NaN", "-")

MISSING_CATEGORY = "nan"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NULL for NaN, the value otherwise; Spark orders NaN above every number, so NaN
    must leave before comparisons such as ``> 0``."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def blank_to_null(c: str | Column) -> Column:
    """NULL for empty text: place keys treat empty and missing alike."""
    c = col_(c)
    return F.when(c != "", c)


def parse_number(c: str | Column) -> Column:
    """Parse text into a double, or NULL when the trimmed text is not a plain number."""
    t = F.trim(col_(c))
    return F.when(t.rlike(PLAIN_NUMBER_PATTERN), t.try_cast("double"))


def is_null_token(c: str | Column) -> Column:
    """True when the cell is NULL or, trimmed, one of the feed's missing-value tokens."""
    c = col_(c)
    return c.isNull() | F.trim(c).isin(list(INDICATOR_NULL_TOKENS))


def usable_salary(c: str | Column) -> Column:
    """A usable training target: present, not NaN and strictly positive."""
    c = col_(c)
    return c.isNotNull() & ~F.isnan(c) & (c > 0)


def log_target(c: str | Column) -> Column:
    """ln(1 + x), the modelling scale of salaries."""
    return F.log1p(col_(c))


def inverse_log_target(c: str | Column) -> Column:
    """exp(x) - 1, back to the original scale, with no bias correction."""
    return F.expm1(col_(c))


def clip(c: str | Column, lower: float = 1000.0, upper: float = 400000.0) -> Column:
    """Clamp to [lower, upper]; NULL (and NaN) stays NULL."""
    c = nan_to_null(c)
    return F.when(c < lower, F.lit(lower)).when(c > upper, F.lit(upper)).otherwise(c)


def category_string(c: str | Column) -> Column:
    """A category as text, with missing written as 'nan' so it forms its own value."""
    return F.coalesce(col_(c).cast("string"), F.lit(MISSING_CATEGORY))


def cross_columns(cols: Sequence[str | Column], sep: str = "_") -> Column:
    """Interaction key such as city_role: parts joined by ``sep``, missing parts as 'nan'.

    Keys can collide: ('a_b', 'c') and ('a', 'b_c') give the same text.
    """
    return F.concat_ws(sep, *[category_string(c) for c in cols])


@pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form of each string (NULL stays NULL)."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def tidy_name(c: str | Column) -> Column:
    """A name in lower case with outer white space removed and inner runs collapsed to one space.

    NULL or a result that is empty becomes NULL.
    """
    t = F.lower(F.trim(F.regexp_replace(col_(c), r"(?U)\s+", " ")))
    return F.when(t != "", t)


def month_start_utc(ts: str | Column) -> Column:
    """First day of the timestamp's calendar month in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(col_(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")
