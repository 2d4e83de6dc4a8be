"""Text normalisation used for grouping and matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of labels: ASCII white space.
_SPACE = " \t\n\r\f\u000b"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalised_label(c: str | Column) -> Column:
    """Label with surrounding white space removed and lower-cased.

    ``' Payment '`` and ``'payment'`` become one value; null stays null.
    """
    return F.lower(F.btrim(_col(c), F.lit(_SPACE)))


def email_key(c: str | Column) -> Column:
    """Matching key of an email: trimmed, Unicode lower case, empty as null."""
    key = F.lower(F.btrim(_col(c), F.lit(_SPACE)))
    return F.when(key != "", key)


def phone_key(c: str | Column) -> Column:
    """Matching key of a phone: the last ten of its digits, if it has ten."""
    digits = F.regexp_replace(_col(c), "[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.substring(digits, -10, 10))
