"""Where jobs write their tables.

Written tables live in the shared folder the cluster names in
``spark.checkpoint.dir``, below a folder per source data set, so that runs
on different inputs never overwrite each other.  Callers that want other
locations pass explicit paths to the jobs instead.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Folder of this library's tables below the shared folder; the suffix is the
# version of the storage layout (commit records, folder names).
_SUBDIR = "ledgerline/layout-2"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh temporary folder; a
    cluster session without one is an error, since a machine-local folder is
    not shared by executors.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="ledgerline-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def source_tag(source_dir: str) -> str:
    """Stable folder name for a source data set: its base name and a path hash."""
    norm = source_dir.rstrip("/")
    base = os.path.basename(norm) or "root"
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in base)
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    return f"{safe}-{digest}"


@dataclass(frozen=True)
class Workspace:
    """Output locations of the jobs run on one source data set."""

    root: str

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str) -> "Workspace":
        return cls(f"{shared_dir(spark)}/{_SUBDIR}/{source_tag(source_dir)}")

    def curated(self, layout: str, entity: str) -> str:
        return f"{self.root}/curated/{layout}/{entity}"

    def gold(self, name: str) -> str:
        return f"{self.root}/gold/{name}"

    def staging(self, table: str, stamp: str) -> str:
        return f"{self.root}/staging/{table}_staging_{stamp}"

    def store(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def stream(self, name: str) -> str:
        return f"{self.root}/streams/{name}"

    def fresh(self, name: str) -> str:
        """A new folder below ``name`` for one run's output (earlier runs' are kept)."""
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
        return f"{self.root}/{name}/{stamp}-{uuid.uuid4().hex[:8]}"
