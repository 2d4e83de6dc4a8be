"""Strict parsing of date and timestamp text.

A text parses only when it has exactly the shape of its pattern (every
pattern letter one ASCII digit, every other character literal) and names a
real calendar day and clock time.  Anything else becomes null instead of
failing the job, so a bad date never removes a row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_PATTERN_LETTERS = set("yMdHms")


def format_shape(fmt: str) -> str:
    """Anchored regular expression for the exact shape of a datetime pattern.

    ``yyyy-MM-dd`` becomes ``^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z``.  ``\\z`` (not
    ``$``) so that a trailing newline does not match.
    """
    out = []
    i = 0
    while i < len(fmt):
        ch = fmt[i]
        j = i
        while j < len(fmt) and fmt[j] == ch:
            j += 1
        if ch in _PATTERN_LETTERS:
            out.append("[0-9]{%d}" % (j - i))
        else:
            out.append(re.escape(fmt[i:j]))
        i = j
    return "^" + "".join(out) + r"\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fail(text: Column, fmt: str) -> Column:
    return F.raise_error(F.concat(F.lit(f"text does not match {fmt}: "), text))


def strict_date(c: str | Column, fmt: str = "yyyy-MM-dd", on_error: str = "null") -> Column:
    """Text to date, or null when the text is not exactly ``fmt``.

    ``on_error='fail'`` makes a present text that does not parse fail the
    query instead (null text stays null).
    """
    text = _col(c)
    parsed = F.when(text.rlike(format_shape(fmt)), F.try_to_date(text, fmt))
    if on_error == "fail":
        return F.when(text.isNull() | parsed.isNotNull(), parsed).otherwise(
            _fail(text, fmt).cast("date"))
    return parsed


def strict_timestamp(c: str | Column, fmt: str = "yyyy-MM-dd HH:mm:ss",
                     on_error: str = "null") -> Column:
    """Text to a timestamp read as UTC, or null when it is not exactly ``fmt``.

    The text is read with an explicit zero offset so the result does not
    depend on the session time zone.  ``on_error='fail'`` fails the query on
    a present text that does not parse.
    """
    text = _col(c)
    parsed = F.when(
        text.rlike(format_shape(fmt)),
        F.try_to_timestamp(F.concat(text, F.lit("+0000")), F.lit(fmt + "Z")),
    )
    if on_error == "fail":
        return F.when(text.isNull() | parsed.isNotNull(), parsed).otherwise(
            _fail(text, fmt).cast("timestamp"))
    return parsed
