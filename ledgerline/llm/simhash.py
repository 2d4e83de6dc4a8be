"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint takes, bit by bit, the majority of the hashes of its
word shingles.  Fingerprints at most two bits apart are linked.  They are found through
deletion variants: a fingerprint is cut into two halves of 32 bits, so that of two
linked ones at least one half differs by one bit at most.  Each half is indexed 32
times, each time with another bit left out; linked fingerprints then share an index
entry.  Entries with two fingerprints give a pair to verify.  The fingerprints of fuller
entries, where pairs would grow with the square of a group, are indexed a second time by
all fingerprints one bit away: whatever meets there is at most two bits apart, and an
entry holds 65 at most.

Copies share a fingerprint and are indexed once.  Groups are the connected components of
the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import kept_result, table
from ledgerline.operators.graph import connected_components

SEED = 42
CHUNK = 100_000  # shingles hashed before their bits are added up
MAX_DISTANCE = 2


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned 64-bit fingerprint of one text; 0 for a text without words.

    Shingles are runs of ``shingle_words`` words (ASCII letters lower-cased, joined by a
    blank, repeats counted); a shorter text is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, CHUNK):
        runs = (words[i:i + shingle_words] for i in range(start, min(n, start + CHUNK)))
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(r), SEED) for r in runs], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, fingerprint) of every row; the fingerprint's 64 bits are read as a signed long."""

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            values = np.array([fingerprint(t, shingle_words) for t in rows["text"]], dtype=np.uint64)
            yield pd.DataFrame({"id": rows["id"], "fingerprint": values.view(np.int64)})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(of_batches, f"id {kind}, fingerprint long")


def _variants(distinct: DataFrame) -> DataFrame:
    """Index entries: which half, which bit is left out, and the half's other bits, in one long."""
    entry = ("shiftleft(cast(half * 32 + bit as long), 32) | "
             "(shiftrightunsigned(fingerprint, half * 32) & 4294967295L & ~shiftleft(1L, bit))")
    return (distinct.withColumn("half", F.explode(F.expr("array(0, 1)")))
            .withColumn("bit", F.explode(F.expr("sequence(0, 31)")))
            .select("fingerprint", F.expr(entry).alias("entry")))


def close_links(distinct: DataFrame) -> DataFrame:
    """Links (src, dst) between ``distinct`` fingerprints at most two bits apart.

    Any two such fingerprints are connected, directly or through others.
    """
    entries = kept_result(_variants(distinct).groupBy("entry")
                          .agg(F.count("*").alias("n"), F.min("fingerprint").alias("src"),
                               F.max("fingerprint").alias("dst")).filter("n > 1"))
    pairs = (entries.filter("n = 2").select("src", "dst").distinct()
             .filter(F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= MAX_DISTANCE))
    crowded = _variants(distinct).join(entries.filter("n > 2").select("entry"), "entry").select("fingerprint").distinct()
    one_away = F.expr("explode(concat(array(0L), transform(sequence(0, 63), i -> shiftleft(1L, i))))")
    met = (crowded.withColumn("flip", one_away)
           .groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle"))
           .agg(F.min("fingerprint").alias("dst"), F.collect_list("fingerprint").alias("members"))
           .filter(F.size("members") > 1)
           .select(F.explode("members").alias("src"), "dst").filter("src != dst").distinct())
    return pairs.unionByName(met)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component) of every row; component is the smallest id of its group.

    Null, empty and blank texts have fingerprint 0 and are linked like any other; equal
    rows share a group.  Ids must not be null.  Extra columns are ignored; an empty table
    gives an empty result.
    """
    prints = kept_result(fingerprints(docs, shingle_words, id_col, text_col))
    classes = kept_result(prints.groupBy("fingerprint").agg(F.min("id").alias("first")))
    first = {end: classes.select(F.col("fingerprint").alias(end), F.col("first").alias(f"{end}_first"))
             for end in ("src", "dst")}
    links = (close_links(classes.select("fingerprint")).join(first["src"], "src").join(first["dst"], "dst")
             .select(F.col("src_first").alias("src"), F.col("dst_first").alias("dst")))
    groups = connected_components(classes.select(F.col("first").alias("node")), links)
    # Stored, so that the join of a fingerprint with very many copies can be split.
    labels = kept_result(classes.join(groups, F.col("first") == F.col("node"))
                         .select("fingerprint", F.col("label").alias("component")))
    return prints.join(labels, "fingerprint").select("id", "fingerprint", "component")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"),
                        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))
