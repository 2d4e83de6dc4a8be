"""Streaming reads of raw extracts arriving as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, landing_dir: str, name: str, schema: StructType,
                fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Files named ``<name>*.<fmt>`` in ``landing_dir``, as they arrive, with ``schema``.

    The schema is declared up front; nothing is inferred.  Each file is
    read once; ``max_files_per_trigger`` bounds the size of a micro-batch.
    """
    reader = spark.readStream.schema(schema).option("basePath", landing_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        from ledgerline.sources.csv import CSV_OPTIONS
        reader = reader.options(**CSV_OPTIONS)
    return reader.format(fmt).load(f"{landing_dir.rstrip('/')}/{name}*.{fmt}")
