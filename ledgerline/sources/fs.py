"""Small file-system operations on any Hadoop URI (HDFS, object stores, local).

Used only for commit markers and listings; table data always goes through
Spark's readers and writers.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def file_states(spark: SparkSession, path: str) -> dict[str, str]:
    """Size and time of change by URI, of the file ``path`` or of every data file in the folder."""
    fs, p = _path(spark, path)
    return {str(s.getPath().toUri().toString()): f"{s.getLen()}:{s.getModificationTime()}" for s in fs.listStatus(p)
            if s.isFile() and not s.getPath().getName().startswith(("_", "."))}


def first_lines(spark: SparkSession, path: str) -> dict[str, str]:
    """First line by URI, of the file ``path`` or of every data file in the folder that isn't empty."""
    found = {}
    for uri in file_states(spark, path):
        fs, p = _path(spark, unquote(uri))
        stream = fs.open(p)
        try:
            line = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
        finally:
            stream.close()
        if line is not None:
            found[uri] = line
    return found


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _path(spark, path)
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(
            spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_text_once(spark: SparkSession, path: str, text: str) -> bool:
    """Publish a small text file at ``path`` unless one is already there.

    The text is written to a hidden temporary name beside it and renamed into
    place, so readers never see a partial file.  Returns False when ``path``
    already existed (another writer won).
    """
    fs, p = _path(spark, path)
    parent = p.getParent()
    fs.mkdirs(parent)
    tmp = spark._jvm.org.apache.hadoop.fs.Path(parent, f".{p.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p):
        fs.delete(tmp, False)
        return False
    return bool(fs.rename(tmp, p))
