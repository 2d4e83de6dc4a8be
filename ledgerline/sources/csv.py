"""CSV extracts bound by position to a declared schema.

The reader skips the header row, binds fields by position and turns cells
that do not fit their declared type into null.  Quotes are doubled inside
quoted fields (standard CSV), an empty unquoted field is null, and ``NaN`` /
``Infinity`` are read as the special doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Reader and writer options for standard double-quote CSV with a header row.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "nanValue": "NaN",
    "positiveInf": "Inf",
    "negativeInf": "-Inf",
    "multiLine": "true",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}

# Options only the writer needs: keep surrounding spaces, quote what needs it.
CSV_WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
    "emptyValue": '""',
}


class HeaderMismatch(ValueError):
    """A raw file's header does not name the requested layout's columns."""


def read_csv(spark: SparkSession, path: str, schema: StructType,
             check_header: bool = False, multiline: bool = False) -> DataFrame:
    """Read CSV text at ``path`` with ``schema``, fields bound by position.

    ``check_header=True`` makes every file's header be compared with the
    schema's names, in order, and the read fail on a difference, which guards
    against reading one layout's file with the other layout's schema.
    ``multiline=True`` allows line breaks in quoted fields; each file is then
    read by one task, while Spark splits large files otherwise.
    """
    options = dict(CSV_OPTIONS)
    options["multiLine"] = "true" if multiline else "false"
    options["enforceSchema"] = "false" if check_header else "true"
    reader = spark.read.schema(schema).options(**options)
    df = reader.csv(path)
    if check_header:
        header = read_header(spark, path)
        if header is not None and header != [f.name for f in schema.fields]:
            raise HeaderMismatch(
                f"{path}: header {header} does not match {[f.name for f in schema.fields]}")
    return df


def read_header(spark: SparkSession, path: str) -> list[str] | None:
    """Column names in the header row of the first file at ``path``."""
    first = spark.read.options(header="false", quote='"', escape='"').csv(path).limit(1).collect()
    if not first:
        return None
    return [("" if v is None else v) for v in first[0]]


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as standard CSV text with a header row to a new folder ``path``."""
    options = dict(CSV_OPTIONS)
    options.update(CSV_WRITE_OPTIONS)
    options.pop("mode")
    df.write.mode("errorifexists").options(**options).csv(path)
