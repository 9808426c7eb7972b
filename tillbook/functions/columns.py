"""Column expressions.

All of these are built-in Spark SQL expressions, so they run inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

import datetime as dt
import functools
import sys
import unicodedata

from pyspark.sql import Column, SparkSession, DataFrame
from pyspark.sql import functions as F

# Characters U+0000-U+0020: what a Java-style trim strips from both ends.
_JAVA_TRIM = r"^[\x00-\x20]+|[\x00-\x20]+$"

# Characters that Java's Character.isWhitespace accepts: a text made only of
# these is blank.
_BLANK = r"^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$"


def java_trim(c: Column | str) -> Column:
    """Strip every character up to U+0020 at both ends (Java ``String.trim``)."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, _JAVA_TRIM, "")


def is_blank_text(c: Column | str) -> Column:
    """True for null, empty or white-space-only text."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | c.rlike(_BLANK)


@functools.cache
def _unicode_digits() -> tuple[str, str]:
    """Every Unicode decimal digit other than 0-9, and its ASCII value.

    Built from the Unicode database by rule, so that ``translate`` can fold
    full-width and other script digits to ASCII inside the JVM.
    """
    src, dst = [], []
    for code in range(0x80, sys.maxunicode + 1):
        ch = chr(code)
        value = unicodedata.decimal(ch, None)
        if value is not None:
            src.append(ch)
            dst.append(str(value))
    return "".join(src), "".join(dst)


def parse_int_text(c: Column | str) -> Column:
    """Parse typed quantity text as a 32-bit integer, or null when it is not one.

    Accepts what Java's ``Integer.parseInt(text.trim())`` accepts: an optional
    sign followed by decimal digits of any script, within the int range.
    """
    c = F.col(c) if isinstance(c, str) else c
    src, dst = _unicode_digits()
    folded = F.translate(java_trim(c), src, dst)
    return F.when(folded.rlike(r"^[+-]?[0-9]+$"), folded.try_cast("int"))


def utc_date(c: Column | str) -> Column:
    """Calendar date of an instant (the session time zone is UTC)."""
    return F.to_date(F.col(c) if isinstance(c, str) else c)


def week_start(c: Column | str) -> Column:
    """The Monday that starts the week holding an instant or date."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_trunc("week", c).cast("date")


def month_start(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.date_trunc("month", c).cast("date")


def hour_bucket(c: Column | str) -> Column:
    """An instant truncated to the start of its hour (date and hour)."""
    return F.date_trunc("hour", F.col(c) if isinstance(c, str) else c)


def uuid_from(*parts: Column | str) -> Column:
    """A UUID-shaped id made from the MD5 of natural-key parts.

    Deterministic, so a retried task or a rerun job produces the same ids.
    """
    cols = [F.coalesce((F.col(p) if isinstance(p, str) else p).cast("string"), F.lit("\u0000"))
            for p in parts]
    h = F.md5(F.concat_ws("\u001f", *cols))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12))


def money_text(c: Column | str) -> Column:
    """Money as plain text with two decimals and no thousands separator."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("decimal(22,2)").cast("string")


def synthetic_payment_method(order_id: Column | str) -> Column:
    """Payment method derived from the order id.

    The first eight hex digits of the MD5 of the id are read as a signed
    32-bit integer; its remainder by 3, with the sign kept, picks the method:
    0 is Card, 1 is Cash and anything else (2, -1, -2) is Mobile.
    """
    oid = F.col(order_id) if isinstance(order_id, str) else order_id
    unsigned = F.conv(F.substring(F.md5(oid), 1, 8), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(2**31), unsigned - F.lit(2**32)).otherwise(unsigned)
    r = signed % F.lit(3)
    return F.when(r == 0, F.lit("Card")).when(r == 1, F.lit("Cash")).otherwise(F.lit("Mobile"))


def day_range(spark: SparkSession, start: dt.date | str, end: dt.date | str,
              name: str = "business_date") -> DataFrame:
    """One row per date from ``start`` to ``end``, both included."""
    s = dt.date.fromisoformat(start) if isinstance(start, str) else start
    e = dt.date.fromisoformat(end) if isinstance(end, str) else end
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(s), F.lit(e), F.expr("interval 1 day"))).alias(name))
