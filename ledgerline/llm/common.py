"""What the corpus operators share: table paths, the word pattern and cut lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.workspace import shared_dir

# ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
# Words are the runs of anything else; Python's bytes.split() cuts at the same characters.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def kept_result(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the cluster's shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def ascii_lower(column: Column) -> Column:
    """``column`` with A to Z in lower case and every other character as it is."""
    return F.translate(column, UPPER, UPPER.lower())


def remainder(id_column: Column, folds: int) -> Column:
    """Fold of a row: the CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(id_column.cast("string").cast("binary")) % folds
