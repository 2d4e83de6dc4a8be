"""A Parquet table stored as immutable versions with a commit log.

Each version is a complete copy of the table in its own folder.  A version
becomes visible only when its commit record is published in ``_log`` (one
small JSON file per version, renamed into place), so readers only ever see
finished versions and a writer never overwrites a table it is reading.
Records are cumulative: the newest one lists every staging batch applied so
far and the last stream epoch committed, which is what makes a stopped job
resumable without applying any batch twice, and lets a reader open just one
record however long the history is.  Earlier versions stay readable for
time travel.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline.sources import fs

_DIGITS = 9


@dataclass(frozen=True)
class Version:
    number: int
    path: str
    batches: tuple[str, ...] = ()
    epochs: tuple[int, ...] = ()
    info: dict = field(default_factory=dict)
    applied_batches: tuple[str, ...] | None = None
    last_epoch: int | None = None
    schema: str | None = None
    digests: dict = field(default_factory=dict)


def _version(record: dict) -> Version:
    applied = record.get("applied_batches")
    epochs = tuple(record.get("epochs", ()))
    return Version(record["version"], record["path"], tuple(record.get("batches", ())),
                   epochs, record.get("info", {}),
                   None if applied is None else tuple(applied),
                   record.get("last_epoch", max(epochs, default=None)), record.get("schema"),
                   record.get("digests", {}))


def _nullable(schema: dict) -> dict:
    """A schema (as JSON) with every field nullable, as Parquet files store it."""
    if isinstance(schema, dict):
        out = {k: _nullable(v) for k, v in schema.items()}
        for flag in ("nullable", "containsNull", "valueContainsNull"):
            if flag in out:
                out[flag] = True
        return out
    if isinstance(schema, list):
        return [_nullable(v) for v in schema]
    return schema


class VersionedTable:
    """Versions of one stored table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> str:
        return f"{self.root}/_log"

    def _names(self) -> dict[int, str]:
        """Committed record file names by version number (one listing)."""
        return {int(n[:-5]): n for n in fs.list_names(self.spark, self._log())
                if n.endswith(".json") and not n.startswith(".") and n[:-5].isdigit()}

    def _record(self, number: int, names: dict[int, str] | None = None) -> Version:
        names = self._names() if names is None else names
        if number not in names:
            raise FileNotFoundError(f"{self.root}: no committed version {number}")
        return _version(json.loads(fs.read_text(self.spark, f"{self._log()}/{names[number]}")))

    def versions(self) -> list[Version]:
        """Every committed version, oldest first (reads every record: for audits)."""
        names = self._names()
        return [self._record(n, names) for n in sorted(names)]

    def version(self, number: int) -> Version:
        return self._record(number)

    def latest(self) -> Version | None:
        names = self._names()
        return self._record(max(names), names) if names else None

    def applied_batches(self) -> set[str]:
        latest = self.latest()
        if latest is None:
            return set()
        if latest.applied_batches is None:
            return {b for v in self.versions() for b in v.batches}
        return set(latest.applied_batches)

    def last_epoch(self) -> int | None:
        latest = self.latest()
        return None if latest is None else latest.last_epoch

    def read(self, version: int | None = None) -> DataFrame:
        """The table as of ``version`` (default: the latest committed one).

        The schema recorded at commit is given to the reader, so no job is
        needed to infer it from the files.
        """
        chosen = self.latest() if version is None else self._record(version)
        if chosen is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        reader = self.spark.read
        if chosen.schema:
            reader = reader.schema(StructType.fromJson(json.loads(chosen.schema)))
        return reader.parquet(chosen.path)

    def new_folder(self) -> str:
        """A fresh folder for the next version's rows."""
        current = self.latest()
        number = 0 if current is None else current.number + 1
        return f"{self.root}/v/{number:0{_DIGITS}d}-{uuid.uuid4().hex[:8]}"

    def commit(self, df: DataFrame, batches: list[str] | tuple[str, ...] = (),
               epochs: list[int] | tuple[int, ...] = (), info: dict | None = None,
               expected: int | None = None, digests: dict[str, str] | None = None,
               partition_by: list[str] | None = None, path: str | None = None) -> Version:
        """Write ``df`` as the next version and publish it.

        ``path`` is where to, a result of :meth:`new_folder`; ``partition_by`` names columns
        that get a folder for each value.

        ``digests`` names every batch that the version holds, each with a digest of its
        rows; by default it holds the latest version's batches and ``batches``.

        ``expected`` is the version the caller read from; if another writer
        committed meanwhile the commit fails instead of losing its work.
        The data folder is fresh for every attempt, so nothing is deleted.
        """
        current = self.latest()
        number = 0 if current is None else current.number + 1
        if expected is not None and (current.number if current else -1) != expected:
            raise RuntimeError(f"{self.root}: concurrent commit, expected version {expected}")
        path = path or self.new_folder()
        df.write.mode("errorifexists").parquet(path, partitionBy=partition_by)
        applied = sorted(self.applied_batches()) + list(batches) if current else list(batches)
        if digests is not None:
            applied = sorted(digests)
        last = max([e for e in ([current.last_epoch] if current else []) + list(epochs)
                    if e is not None], default=None)
        record = {"version": number, "path": path, "batches": list(batches),
                  "epochs": list(epochs), "info": info or {}, "applied_batches": applied,
                  "last_epoch": last, "digests": digests or {}, "schema": json.dumps(_nullable(df.schema.jsonValue()))}
        if not fs.write_text_once(self.spark, f"{self._log()}/{number:0{_DIGITS}d}.json",
                                  json.dumps(record, sort_keys=True)):
            raise RuntimeError(f"{self.root}: version {number} was committed by another writer")
        return _version(record)
