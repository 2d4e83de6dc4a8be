"""Raw extracts and Parquet tables.

Raw extracts arrive either as CSV text (bound by position to the declared
schema) or as Parquet files (bound by name to the declared schema).  Both are
read with the schema declared up front; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.layouts import TableSpec
from ledgerline.sources.csv import read_csv
from ledgerline.sources.versioned import VersionedTable


def raw_table(root: str, name: str) -> str:
    """Location of a raw extract named ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, spec: TableSpec, fmt: str = "parquet",
             check_header: bool = False, multiline: bool = False) -> DataFrame:
    """Read the raw extract of ``spec`` from ``root`` with its declared schema.

    ``fmt='csv'`` reads ``<root>/<raw_table>.csv`` (a file or folder of files)
    by position; ``check_header`` refuses a file whose header names differ
    from the layout, and ``multiline`` allows line breaks in quoted fields.  Parquet extracts are read by column name.
    """
    if fmt == "csv":
        return read_csv(spark, f"{root.rstrip('/')}/{spec.raw_table}.csv", spec.schema,
                        check_header=check_header, multiline=multiline)
    if fmt != "parquet":
        raise ValueError(f"unsupported raw format {fmt!r}")
    return spark.read.schema(spec.schema).parquet(raw_table(root, spec.raw_table))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Scan the latest version of a stored table (curated, gold, staging)."""
    return VersionedTable(spark, path).read()


def write_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` in full.

    The rows are written as a new complete version and published in one
    step, so readers see either the old or the new table, a job may replace
    a table it reads from, and nothing is deleted.
    """
    VersionedTable(df.sparkSession, path).commit(df)


def describe(df: DataFrame, label: str, rows: int = 5) -> None:
    """Print the schema and the first ``rows`` rows of a table (a small job)."""
    print(f"{label}: {df.schema.simpleString()}")
    for row in df.limit(rows).collect() if rows else []:
        print(f"{label}: {row}")
