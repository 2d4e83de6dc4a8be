"""Staged batches, stored by stamp as their files arrive.

A staging extract is one file or a folder that further files are delivered to; a batch's rows may
be spread over files.  Taking in reads only files that are new or changed since the last time.
Their rows are stored in a folder per batch, and a digest of each batch's rows is kept, so that
later runs see which batches are new or corrected without reading any row, and read only those.
"""

from __future__ import annotations

import hashlib
import re
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.sources import fs
from ledgerline.sources.versioned import VersionedTable

# Of a path, only what follows the scheme names a file: file:/a and file:///a are the same.
SCHEME = r"^[a-zA-Z0-9+.-]+:/*"


def batch_of(stamp: str) -> Column:
    """A batch's stamp as microseconds since the epoch (independent of time zones)."""
    return F.unix_micros(F.col(stamp))


def _row_hash(columns: list[str]) -> Column:
    # Hashes skip nulls, so where the nulls are is hashed too.
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).cast("decimal(20,0)")


def digests_by(rows: DataFrame, by: dict[str, Column], stamp: str) -> list:
    """Rows and sum of row hashes of each group, in any order of rows; a small value each."""
    columns = [c for c in rows.columns if c != stamp]
    return (rows.groupBy(*[c.alias(name) for name, c in by.items()])
            .agg(F.count(F.lit(1)).alias("n"), F.sum(_row_hash(columns)).alias("s")).collect())


def _in_order(sums: dict[int, tuple[int, int]], until: datetime | None) -> dict[str, str]:
    last = None if until is None else round(until.timestamp() * 1e6)
    return {str(b): f"{n}:{s}" for b, (n, s) in sorted(sums.items()) if last is None or b <= last}


class StagedRows:
    """Batches held in one DataFrame."""

    def __init__(self, rows: DataFrame, stamp: str):
        self.rows, self.stamp = rows, stamp

    def digests(self, until: datetime | None = None) -> dict[str, str]:
        """Per batch up to ``until``, in order, a digest of its rows."""
        rows = self.rows if until is None else self.rows.filter(F.col(self.stamp) <= F.lit(until))
        found = digests_by(rows, {"batch": batch_of(self.stamp)}, self.stamp)
        return _in_order({r["batch"]: (r["n"], r["s"]) for r in found}, None)

    def read(self, batches: list[int]) -> DataFrame:
        return self.rows.filter(batch_of(self.stamp).isin(batches))


class StagedBatches:
    """Batches stored below ``root``, a folder each; ``stamp`` is the column naming a row's batch."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, stamp: str):
        self.spark, self.schema, self.stamp = spark, schema, stamp
        self.table = VersionedTable(spark, root)

    def _files(self) -> dict[str, dict]:
        latest = self.table.latest()
        return latest.info["files"] if latest else {}

    def take_in(self, path: str) -> StagedBatches:
        """Store the rows of files at ``path`` that are new or changed; forget files that are gone."""
        known = self._files()
        ids = {hashlib.md5(re.sub(SCHEME, "/", uri).encode()).hexdigest()[:12]: (uri, state)
               for uri, state in fs.file_states(self.spark, path).items()}
        new = {k: found for k, found in ids.items() if known.get(k, {}).get("state") != found[1]}
        if not new and set(known) == set(ids):
            return self
        names = [unquote(uri) for uri, _ in new.values()]
        rows = self.spark.read.schema(self.schema)
        rows = rows.parquet(*names) if names else self.spark.createDataFrame([], self.schema)
        file = F.substring(F.md5(F.regexp_replace(F.input_file_name(), SCHEME, "/").cast("binary")), 1, 12)
        files = {k: known[k] for k in ids if k not in new} | {k: {"state": new[k][1], "batches": {}} for k in new}
        for r in digests_by(rows, {"file": file, "batch": batch_of(self.stamp)}, self.stamp) if names else []:
            files[r["file"]]["batches"][str(r["batch"])] = [r["n"], str(r["s"])]
        parts = rows.withColumns({"file": file, "batch": batch_of(self.stamp)})
        path = self.table.new_folder()
        for k in new:
            files[k]["path"] = path
        self.table.commit(parts, info={"files": files}, partition_by=["file", "batch"], path=path)
        return self

    def digests(self, until: datetime | None = None) -> dict[str, str]:
        """Per batch up to ``until``, in order, a digest of its rows.  Reads no row."""
        sums: dict[int, tuple[int, int]] = {}
        for file in self._files().values():
            for batch, (n, s) in file["batches"].items():
                old = sums.get(int(batch), (0, 0))
                sums[int(batch)] = (old[0] + n, old[1] + int(s))
        return _in_order(sums, until)

    def read(self, batches: list[int]) -> DataFrame:
        """The rows of ``batches``; only their folders are listed and scanned."""
        paths = [f"{file['path']}/file={k}/batch={b}" for k, file in self._files().items()
                 for b in batches if str(b) in file["batches"]]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)
