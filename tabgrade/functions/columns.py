"""Column expressions used across jobs. All are built-in Spark SQL functions,
so they run inside whole-stage code generation on the executors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# Characters that Java's String.trim removes: every code point up to U+0020.
_JAVA_BLANK = "[\\x00-\\x20]"
# Zero-width characters that hide inside typed text.
_ZERO_WIDTH = "[\\x{200B}\\x{200C}\\x{200D}\\x{2060}\\x{FEFF}]"
# An integer literal: optional sign, digits only; anchored with \z, not $, so a trailing
# line break does not pass.
INT_LITERAL = "^[+-]?[0-9]+\\z"
# A decimal number, optionally with exponent, with blanks around it allowed.
DECIMAL_LITERAL = f"^{_JAVA_BLANK}*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?{_JAVA_BLANK}*$"
NAN_LITERAL = f"^{_JAVA_BLANK}*NaN{_JAVA_BLANK}*$"


def is_fractional(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def missing(df: DataFrame, name: str) -> Column:
    """True when the value is null, or NaN for a floating point column."""
    c = F.col(quote(name))
    return (c.isNull() | F.isnan(c)) if is_fractional(df, name) else c.isNull()


def any_missing(df: DataFrame, names) -> Column:
    return reduce(lambda a, b: a | b, [missing(df, n) for n in names])


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and blanks are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def java_trim(c: Column) -> Column:
    """Trim code points up to U+0020 from both ends, as Java's String.trim does."""
    return F.regexp_replace(c, f"^{_JAVA_BLANK}+|{_JAVA_BLANK}+$", "")


def clean_header_name(c: Column) -> Column:
    """Header cleaning of a delimited file: every double quote becomes a blank,
    then the name is trimmed. Case and inner blanks stay."""
    return java_trim(F.translate(c, '"', " "))


def clean_header_text(name: str) -> str:
    """The same cleaning for a name held on the driver."""
    cleaned = name.replace('"', " ")
    start, end = 0, len(cleaned)
    while start < end and ord(cleaned[start]) <= 0x20:
        start += 1
    while end > start and ord(cleaned[end - 1]) <= 0x20:
        end -= 1
    return cleaned[start:end]


def normalize_label_text(c: Column, unknown: str = "unknown") -> Column:
    """Fold free-typed category text: drop zero-width characters, trim blanks,
    lower the case. A null becomes the `unknown` group."""
    no_zw = F.regexp_replace(c, _ZERO_WIDTH, "")
    trimmed = F.regexp_replace(no_zw, "^[\\s\\p{Z}]+|[\\s\\p{Z}]+$", "")
    return F.coalesce(F.lower(trimmed), F.lit(unknown))


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone")


def utc_wall_clock(spark: SparkSession, ts: Column) -> Column:
    """A timestamp shifted so that formatting it in the session time zone shows
    its UTC wall clock, whatever that zone is."""
    tz = session_time_zone(spark)
    return F.to_utc_timestamp(ts, tz)


def utc_date(spark: SparkSession, ts: Column) -> Column:
    return F.to_date(utc_wall_clock(spark, ts))


def utc_month(spark: SparkSession, ts: Column) -> Column:
    return F.date_format(utc_wall_clock(spark, ts), "yyyy-MM")
