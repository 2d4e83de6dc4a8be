"""Text cells read as typed values, or found not to fit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType, StringType, TimestampType

NUMBER = r"^(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|[+-]?inf(?:inity)?))\z"
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
MOMENT = DAY + r"(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)?\z"


def typed_cell(text: Column, kind: DataType) -> Column:
    """``text`` as a value of ``kind``, or null if it doesn't fit.  Timestamps are read as UTC.

    Spaces around a number or timestamp don't fit, nor does a day or time that doesn't exist.
    """
    if isinstance(kind, StringType):
        return text
    if isinstance(kind, DoubleType):
        return F.when(text.rlike(NUMBER), text.try_cast("double"))
    if isinstance(kind, IntegerType):
        return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("int"))
    if isinstance(kind, TimestampType):
        whole = F.when(F.length(text) == 10, F.concat(text, F.lit(" 00:00:00"))).otherwise(text)
        return F.when(text.rlike(MOMENT), F.concat(whole, F.lit("Z")).try_cast("timestamp"))
    raise ValueError(f"no text form of {kind.simpleString()} is declared")
