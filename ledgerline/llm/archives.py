"""Conversion of legacy ARC web archives into WARC, and reading WARC back.

An ARC file starts with a version block that names the fields of its record lines; each
record is such a line and as many bytes as it declares.  The converter gives every
record what WARC asks for and ARC lacks: an identifier, an ISO time, a type and digests.
Captures with the payload of an earlier one become revisit records that refer to it and
hold the HTTP headers only.

Payloads are read, written and hashed in tasks; deciding on revisits shuffles digests,
not payloads.  WARC files are written and read through Spark, so they may lie in any
store that the cluster reaches.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import kept_result

# Fields of a record line by version, for files whose version block does not name them.
ARC_FIELDS = {
    "1": ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    "2": ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset",
          "Filename", "Archive-length"],
}

ARC_RECORD = ("file string, offset long, version string, url string, ip string, date string, content_type string, "
              "http string, payload binary")


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP headers (with the empty line) and payload of a captured response."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, gap, payload = block.partition(b"\r\n\r\n")
    return head + gap, payload


def parse_arc(content: bytes) -> Iterator[tuple]:
    """Records of one ARC file: offset, version, url, ip, date, content_type, http, payload.

    Record lines are read from their end, since addresses may hold blanks.  A file cut
    short ends with the last record that is complete.
    """
    fields, version, at = ARC_FIELDS["1"], "1", 0
    while at < len(content):
        end = content.find(b"\n", at)
        line = content[at:end if end >= 0 else len(content)].decode("utf-8", "replace").rstrip("\r")
        if not line:
            at += 1
            continue
        first = line.startswith("filedesc:")
        own = ARC_FIELDS["1"] if first and len(line.split(" ")) < len(ARC_FIELDS["2"]) else \
            ARC_FIELDS["2"] if first else fields
        values = line.rsplit(" ", len(own) - 1)
        if len(values) < len(own) or not values[-1].isdigit() or end < 0:
            raise ValueError(f"no ARC record line at byte {at}: {line[:80]!r}")
        length = int(values[-1])
        block = content[end + 1:end + 1 + length]
        if len(block) < length:
            return
        if first:
            described = block.decode("utf-8", "replace").splitlines()
            version = described[0].split(" ")[0] if described else "1"
            fields = described[1].split(" ") if len(described) > 1 else ARC_FIELDS.get(version, ARC_FIELDS["1"])
        else:
            record = dict(zip(own, values))
            http, payload = split_http(block)
            yield (at, version, record["URL"], record.get("IP-address"), record.get("Archive-date"),
                   record.get("Content-type"), http.decode("utf-8", "replace"), payload)
        at = end + 1 + length + 1


def read_arc(files: DataFrame) -> DataFrame:
    """Records of ARC files given as (path, content), as Spark's ``binaryFile`` source reads them."""

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = [(path, *record) for record in parse_arc(bytes(content or b""))]
                yield pd.DataFrame(rows, columns=[f.split(" ")[0] for f in ARC_RECORD.split(", ")])

    return files.select("path", "content").mapInPandas(of_batches, ARC_RECORD)


def to_warc(records: DataFrame, order: Column | None = None, min_bytes: int = 100) -> DataFrame:
    """ARC records with WARC's identifier, time, type, digest and reference.

    Of records with equal payloads of at least ``min_bytes``, the first by ``order`` (by
    default the earliest, then by address) is the response and the others revisit it.
    """
    name = F.md5(F.concat_ws(" ", "file", F.col("offset").cast("string")))
    parts = [F.substring(name, start, n) for start, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    stamp = F.rpad(F.coalesce("date", F.lit("")), 14, "0")
    iso = F.regexp_replace(stamp, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d).*$", "$1-$2-$3T$4:$5:$6Z")
    named = (records.withColumn("record_id", F.concat(F.lit("urn:uuid:"), F.concat_ws("-", *parts)))
             .withColumn("warc_date", iso)
             .withColumn("payload_bytes", F.octet_length("payload").cast("long"))
             .withColumn("payload_digest", F.sha2("payload", 256)))
    rank = order if order is not None else F.struct("date", "url")
    keys = kept_result(named.filter(F.col("payload_bytes") >= min_bytes)
                       .select("record_id", "payload_digest", F.struct(rank.alias("rank"), "record_id").alias("place")))
    # Stored, so that the join of a payload with very many copies can be split.
    firsts = kept_result(keys.groupBy("payload_digest").agg(F.min("place").alias("first"), F.count("*").alias("n"))
                         .filter("n > 1").select("payload_digest", F.col("first.record_id").alias("refers_to")))
    revisits = (keys.join(firsts, "payload_digest").filter("record_id != refers_to")
                .select("record_id", "refers_to"))
    return (named.join(revisits, "record_id", "left")
            .withColumn("warc_type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")))


def _record_text() -> Column:
    """A whole WARC record but for its last line feed, which Spark's text writer adds."""
    revisit = F.col("warc_type") == "revisit"
    http = F.col("http").cast("binary")
    size = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    kind = F.when(F.col("http") == "", F.coalesce("content_type", F.lit("application/octet-stream"))) \
        .otherwise("application/http; msgtype=response")

    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    profile = F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")
    head = F.concat(
        F.lit("WARC/1.0\r\n"), header("WARC-Type", F.col("warc_type")),
        header("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        header("WARC-Date", F.col("warc_date")), header("WARC-Target-URI", F.col("url")),
        header("WARC-IP-Address", F.col("ip")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        header("WARC-Refers-To", F.concat(F.lit("<"), "refers_to", F.lit(">"))),
        header("WARC-Profile", F.when(revisit, profile)), header("Content-Type", kind),
        header("Content-Length", size.cast("string")), F.lit("\r\n"))
    body = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    return F.concat(head.cast("binary"), http, body, F.lit(b"\r\n\r")).cast("string")


def write_warc(records: DataFrame, path: str) -> None:
    """Write records (see :func:`to_warc`) as gzipped WARC files, one for each task."""
    records.select(_record_text().alias("value")).write.option("compression", "gzip").text(path)


def parse_warc(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record, by declared length."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record where one is due: {line[:80]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def read_warc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Records of the WARC files below ``path``.

    Columns: record_id, warc_type, warc_date, url, refers_to, http, payload_bytes,
    payload_digest and, if asked for, payload.  Size and digest of a response are taken
    from its bytes; those of a revisit, which has no payload, from its headers.
    """
    names = ["record_id", "warc_type", "warc_date", "url", "refers_to", "http", "payload_bytes", "payload_digest"]
    schema = ", ".join(f"{n} {'long' if n == 'payload_bytes' else 'string'}" for n in names)

    def record(headers: dict[str, str], block: bytes) -> tuple:
        http, payload = split_http(block)
        text = http.decode("utf-8", "replace")
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
        if headers["warc-type"] == "revisit":
            sizes = [h.partition(":")[2] for h in text.split("\r\n") if h.lower().startswith("content-length:")]
            size = int(sizes[0]) if sizes else None
            digest = headers.get("warc-payload-digest", "").removeprefix("sha256:")
        refers_to = headers.get("warc-refers-to")
        return (headers["warc-record-id"].strip("<>"), headers["warc-type"], headers.get("warc-date"),
                headers.get("warc-target-uri"), refers_to and refers_to.strip("<>"), text, size, digest,
                *([payload] if with_payload else []))

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [*names, *(["payload"] if with_payload else [])]
        for batch in batches:
            for content in batch["content"]:
                stream = io.BytesIO(content)
                rows = []
                with gzip.open(stream) if content[:2] == b"\x1f\x8b" else stream as records:
                    for headers, block in parse_warc(records):
                        rows.append(record(headers, block))
                        if len(rows) == 1000:
                            yield pd.DataFrame(rows, columns=columns)
                            rows = []
                yield pd.DataFrame(rows, columns=columns)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInPandas(of_batches, schema + (", payload binary" if with_payload else ""))
