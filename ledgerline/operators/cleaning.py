"""Row cleaning: drop rows missing required values, parse dates, optional rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from ledgerline.functions.dates import strict_date, strict_timestamp
from ledgerline.layouts import TableSpec


def present(df: DataFrame, column: str) -> Column:
    """True when ``column`` holds a value: not null and, for floats, not NaN."""
    cond = F.col(column).isNotNull()
    if isinstance(df.schema[column].dataType, (DoubleType, FloatType)):
        cond = cond & ~F.isnan(F.col(column))
    return cond


def drop_missing(df: DataFrame, required: list[str] | tuple[str, ...] | None) -> DataFrame:
    """Drop a row if any required column is null or NaN; no list, no filter.

    Written as explicit predicates (rather than ``na.drop``) so the null
    checks are pushed down to the Parquet scan.
    """
    if not required:
        return df
    return df.filter(reduce(lambda a, b: a & b, [present(df, c) for c in required]))


def rows_missing(df: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is null, every copy."""
    return df.filter(F.col(column).isNull())


def parse_dates(df: DataFrame, formats: dict[str, str], on_error: str = "null") -> DataFrame:
    """Turn date texts into dates in place; unparsable text becomes null
    (or fails the query with ``on_error='fail'``)."""
    if not formats:
        return df
    return df.withColumns({c: strict_date(c, fmt, on_error) for c, fmt in formats.items()})


def parse_timestamps(df: DataFrame, formats: dict[str, str], on_error: str = "null") -> DataFrame:
    """Turn timestamp texts (UTC) into timestamps in place."""
    if not formats:
        return df
    return df.withColumns({c: strict_timestamp(c, fmt, on_error) for c, fmt in formats.items()})


def dedupe(df: DataFrame, keys: list[str] | tuple[str, ...] | None = None,
           order_by: list[str | Column] | None = None) -> DataFrame:
    """One row per key (all columns when ``keys`` is None).

    Without ``order_by`` the surviving row is any row of the key, chosen by a
    hash aggregate with map-side combining, so a hot key is reduced before
    it is shuffled.  With ``order_by`` (expressions, ascending, nulls last)
    the first row in that order survives, also chosen by a mergeable
    aggregate (``min_by``) rather than a window over the key.
    """
    if order_by is None:
        return df.dropDuplicates(list(keys) if keys else None)
    cols = df.columns
    key_cols = list(keys) if keys else cols
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    rank = F.struct(*[F.struct(o.isNull().alias("n"), o.alias("v")).alias(f"o{i}")
                      for i, o in enumerate(order)])
    return (df.groupBy(*key_cols).agg(F.min_by(F.struct(*cols), rank).alias("_row"))
            .select("_row.*"))


def clean(df: DataFrame, spec: TableSpec, on_error: str = "null") -> DataFrame:
    """Clean a raw table by its spec: drop missing rows, then parse texts.

    Rows are dropped only for missing required values; a text that fails to
    parse becomes null and its row stays (``on_error='fail'`` fails the job
    instead).  The optional rules of the spec (unique key,
    not-null-after-parse, row checks) run afterwards.
    """
    out = drop_missing(df, spec.required)
    out = parse_dates(out, spec.dates, on_error)
    out = parse_timestamps(out, spec.timestamps, on_error)
    if spec.not_null_after_parse:
        out = out.filter(reduce(lambda a, b: a & b,
                                [F.col(c).isNotNull() for c in spec.not_null_after_parse]))
    for check in spec.checks:
        out = out.filter(F.expr(check))
    if spec.unique_key:
        out = dedupe(out, spec.unique_key)
    return out.select(*spec.columns)
