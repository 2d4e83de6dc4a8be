"""Mixing of sources to target weights.

Every source's documents are laid end to end as one stream of words and cut
into blocks of a fixed length.  Its target gives every source a number of slots
in the mix.  All slots are dealt to shards of equal size by one pseudorandom
permutation, so a shard's counts by source are a multinomial draw, given the
sources' totals.  Another permutation, of the source's block numbers, turns a
slot into a block: a source is used up before any of its blocks comes again.
Blocks and documents meet in an equality join on (source, block).

Nothing is gathered by source: positions in a source's stream come from sums
over bounded buckets of documents, and slots are made in parts of bounded size,
so one source may hold any share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import SPACE, WORD, kept_result, table

PART = 1 << 16  # slots that one row stands for until they are dealt to tasks

ROW = ["id", "key", "copy"]


@dataclass(frozen=True)
class Mix:
    """``documents``: a row per input row with its size and its source's target.
    ``spans``: a row per run of words that the mix takes."""

    documents: DataFrame
    spans: DataFrame


def _keyed(docs: DataFrame, id_col: str, text_col: str, source_col: str, *more: str) -> DataFrame:
    """The rows with a key that tells different rows of one id apart."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"), *more)
    return rows.withColumn("key", F.xxhash64("text", "source"))


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with a number that tells equal rows apart."""
    return rows.withColumn("copy", F.row_number().over(Window.partitionBy("id", "key").orderBy("key")))


def source_targets(sizes: DataFrame, weights: Sequence[float], ratio: float,
                   max_repeat: float) -> DataFrame:
    """Target size of every source, from a table of (source, source_size).

    Sources in code point order, null last, take ``weights`` in turn, repeated.
    They share ``ratio`` times the total size by weight; no source gets more than
    ``max_repeat`` times its size, and what that leaves is shared by the others.
    The shares are found in one pass over the sources in order of (limit / weight):
    those that reach their limit come first.
    """
    every = Window.partitionBy()
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    w = F.array(*[F.lit(float(x)) for x in weights])
    ranked = (sizes.withColumn("source_no", F.row_number().over(in_order) - 1)
              .withColumn("weight", F.get(w, F.col("source_no") % len(weights)))
              .withColumn("limit", F.col("source_size") * F.lit(float(max_repeat)))
              .withColumn("budget", F.sum("source_size").over(every) * F.lit(float(ratio))))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = ranked.withColumn("level", (F.col("budget") - before) / rest)
    free = F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("level"))
    return (level.withColumn("level", F.max(free).over(every))
            .withColumn("target", F.coalesce(F.least("limit", F.col("level") * F.col("weight")), "limit"))
            .select("source", "source_no", "source_size", "target"))


def permuted(number: Column, size: Column, *key: Column) -> Column:
    """Where a pseudorandom permutation of 0 to ``size`` - 1, picked by ``key``, puts ``number``.

    The number is written as a row and a column of a grid with hardly more than ``size``
    fields, and each is shifted by a hash of the other in turn (a Feistel network).  From a
    field beyond ``size`` the walk goes on; it can't meet more of them than there are.
    """
    width = F.ceil(F.sqrt(size))
    height = F.ceil(size / width)

    def shuffled(at: Column) -> Column:
        column, row = at % width, F.floor(at / width)
        for turn in (0, 2):
            column = (column + F.pmod(F.xxhash64(*key, F.lit(turn), row), width)) % width
            row = (row + F.pmod(F.xxhash64(*key, F.lit(turn + 1), column), height)) % height
        return row * width + column

    first = shuffled(number)
    walk = F.aggregate(F.sequence(F.lit(1).cast("long"), width * height - size), first,
                       lambda at, _: F.when(at < size, at).otherwise(shuffled(at)))
    return F.when(first < size, first).otherwise(walk)


def draw_slots(sources: DataFrame, shard_blocks: int, max_repeat: float, seed: int,
               task_slots: int = 1 << 20) -> DataFrame:
    """The drawn blocks: source_no, block, turn (0 for a block's first use), shard, slot.

    ``sources`` has source_no, source_size, target and n_blocks.  A task makes about
    ``task_slots`` slots, whichever sources they belong to.
    """
    # The last block of a source may be short, hence the mean block length.
    wanted = F.round(F.col("target") * F.col("n_blocks") / F.col("source_size")).cast("long")
    most = F.floor(F.col("n_blocks") * F.lit(float(max_repeat)))
    upto = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    drawn = (sources.filter("source_size > 0").withColumn("slots", F.least(wanted, most))
             .withColumn("first", F.sum("slots").over(upto) - F.col("slots")).filter("slots > 0"))
    total = drawn.agg(F.sum("slots")).first()[0] or 0
    part = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / PART)))
    numbers = F.sequence(F.col("part") * PART, F.least("slots", (F.col("part") + 1) * PART) - 1)
    slots = (drawn.withColumn("part", part).repartition(total // task_slots + 1, "source_no", "part")
             .withColumn("number", F.explode(numbers))
             .withColumn("turn", F.floor(F.col("number") / F.col("n_blocks")))
             .withColumn("place", permuted(F.col("first") + F.col("number"), F.lit(total), F.lit(seed))))
    block = permuted(F.col("number") % F.col("n_blocks"), F.col("n_blocks"), F.lit(seed), F.col("source_no"), F.col("turn"))
    return slots.select("source_no", block.alias("block"), "turn", F.floor(F.col("place") / shard_blocks).alias("shard"),
                        (F.col("place") % shard_blocks).alias("slot"))


def mix_sources(docs: DataFrame, weights: Sequence[float], ratio: float = 1.5, max_repeat: float = 2.0,
                block_words: int = 64, shard_blocks: int = 4096, bucket_rows: int = 5_000, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> Mix:
    """Mix ``docs`` so that sources reach their targets (see :func:`source_targets`).

    ``documents`` has id, key, copy, source, size (words), source_size, target.
    ``spans`` has id, key, copy, turn, shard, slot, start (the run's first word in the
    document) and words.  No word is taken more than ``max_repeat`` times (rounded up).

    A null text has no words; documents without words keep their row and are never
    taken.  Null sources are one source.  Repeated ids or rows count as further
    documents, told apart by key and copy.  Extra columns are ignored; an empty
    table gives empty results.
    """
    rows = _keyed(docs, id_col, text_col, source_col)
    size = F.regexp_count("text", F.lit(WORD)).cast("long").alias("size")
    sized = kept_result(_numbered(rows.select("id", "key", "source", size)))
    totals = kept_result(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")))
    n_buckets = int((totals.agg(F.sum("n")).first()[0] or 0) // bucket_rows) + 1
    sources = kept_result(source_targets(totals, weights, ratio, max_repeat)
                          .withColumn("n_blocks", F.ceil(F.col("source_size") / block_words)))

    # Place in the source's stream: sums within bounded buckets, then over the buckets.
    bucketed = sized.withColumn("bucket", F.pmod(F.xxhash64("id", "key"), F.lit(n_buckets)))
    over_buckets = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (bucketed.groupBy("source", "bucket").agg(F.sum("size").alias("in_bucket"))
               .withColumn("offset", F.coalesce(F.sum("in_bucket").over(over_buckets), F.lit(0))).alias("o")
               .join(sources.alias("s"), F.expr("o.source <=> s.source"))
               .select("o.source", "o.bucket", "o.offset", "s.source_no", "s.source_size", "s.target"))
    in_bucket = Window.partitionBy("source", "bucket").orderBy(*ROW).rowsBetween(Window.unboundedPreceding, -1)
    placed = kept_result(
        bucketed.withColumn("before", F.coalesce(F.sum("size").over(in_bucket), F.lit(0))).alias("d")
        .join(offsets.alias("o"), F.expr("d.source <=> o.source AND d.bucket = o.bucket"))
        .select(*[f"d.{c}" for c in [*ROW, "source", "size"]], "o.source_no", "o.source_size", "o.target",
                F.expr("o.offset + d.before").alias("at")))

    end = F.col("at") + F.col("size")
    pieces = (placed.filter("size > 0")
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("at") / block_words),
                                                        F.floor((end - 1) / block_words))))
              .withColumn("from", F.greatest("at", F.col("block") * block_words))
              .withColumn("words", F.least(end, (F.col("block") + 1) * block_words) - F.col("from"))
              .select(*ROW, "source_no", "block", (F.col("from") - F.col("at")).alias("start"), "words"))
    # Slots come from a few rows but grow with the corpus: they must not be broadcast.
    slots = draw_slots(sources, shard_blocks, max_repeat, seed).hint("merge")
    spans = (pieces.join(slots, ["source_no", "block"])
             .select(*ROW, "turn", "shard", "slot", "start", "words"))
    return Mix(placed.select(*ROW, "source", "size", "source_size", "target"), spans)


def mixed_documents(docs: DataFrame, weights: Sequence[float], **options) -> DataFrame:
    """The mix as documents: a row per document and turn with the words taken then.

    Has the columns doc_id, text, lang, source and n_chars.  A document taken twice
    comes twice; one taken in part keeps the taken blocks' words, in order.
    """
    spans = mix_sources(docs, weights, **options).spans
    taken = (spans.groupBy(*ROW, "turn")
             .agg(F.sort_array(F.collect_list(F.struct("start", "words"))).alias("runs"), F.sum("words").alias("n")))
    full = _numbered(_keyed(docs, "doc_id", "text", "source", "lang"))
    with_space = F.regexp_extract_all("text", F.lit(f"(?:^{SPACE}+)?{WORD}{SPACE}*"), F.lit(0))
    part = F.array_join(F.flatten(F.transform("runs", lambda r: F.slice(
        "tokens", (r["start"] + 1).cast("int"), r["words"].cast("int")))), "")
    return (full.join(taken, ROW)
            .withColumn("tokens", F.when(F.regexp_count("text", F.lit(WORD)) > F.col("n"), with_space))
            .withColumn("text", F.when(F.col("tokens").isNull(), F.col("text")).otherwise(part))
            .select(F.col("id").alias("doc_id"), "text", "lang", "source",
                    F.length("text").cast("long").alias("n_chars")))


WEIGHTS = (5, 2, 1)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix at one and a half times the corpus takes."""
    mix = mix_sources(table(spark, folder, "documents"), WEIGHTS)
    taken = mix.spans.groupBy(*ROW).agg(F.sum("words").alias("taken"))
    return (mix.documents.join(taken, ROW, "left")
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).alias("taken"), "source"))
