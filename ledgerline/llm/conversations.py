"""Repair of conversations whose turns were lost, emptied, cut, repeated or mislabelled.

A repaired conversation starts with a system turn or not, and then users and assistants take
turns; it may also be empty.  Keeping a turn is free, other edits have costs (see
:data:`COSTS`).  The cheapest edits come from a walk through four states, named after the turn
written last.  What a sequence of turns can do to the states is a small matrix of costs, and
sequences in a row multiply, with sums for products and minima for sums.

Many conversations share the same sequences of roles and faults.  These are compressed by
Re-Pair: the most frequent pair of symbols gets a rule, again and again.  Each rule's matrix is
made once, from those of its two parts, and used wherever the rule occurs, in any
conversation.  Next to each cost stands a rope of edits, which shares the parts' ropes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import SPACE, kept_result

# What edits cost: a new role, a deletion, an inserted turn, and leaving a text that breaks off.
COSTS = {"R": 1, "D": 2, "I": 5, "truncated": 5}

ROLES = ("system", "user", "assistant")                     # any other role is number 3
FAULTS = ("none", "truncated", "blank", "duplicate")
EMPTY, SYSTEM, USER, ASSISTANT = range(4)                   # states
NEXT = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}

SUMMARY = "blank long, duplicate long, truncated long, illegal long, gaps long, cost long, audit string"


def _less(a, b) -> bool:
    """Whether the letters of rope ``a`` come before those of ``b``; shared parts are skipped."""
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x is y:
            continue
        if isinstance(x, tuple):
            left += (x[1], x[0])
            right.append(y)
        elif isinstance(y, tuple):
            right += (y[1], y[0])
            left.append(x)
        elif x != y:
            return x < y
    return bool(right)


def letters(rope) -> str:
    """The edits of a rope, one letter each."""
    out, left = [], [rope] if rope else []
    while left:
        x = left.pop()
        if isinstance(x, tuple):
            left += (x[1], x[0])
        else:
            out.append(x)
    return "".join(out)


def product(first: list[list], second: list[list]) -> list[list]:
    """Cheapest ways through ``first`` and then ``second``: (cost, edits) for each pair of states.

    Of equally cheap ways, the one whose letters come first.
    """
    out = []
    for row in first:
        best = [None] * len(NEXT)
        for way, onwards in zip(row, second):
            for state, more in enumerate(onwards if way else ()):
                if more is None:
                    continue
                cost, old = way[0] + more[0], best[state]
                if old is None or cost <= old[0]:
                    rope = (way[1], more[1]) if way[1] and more[1] else way[1] or more[1]
                    if old is None or cost < old[0] or _less(rope, old[1]):
                        best[state] = (cost, rope)
        out.append(best)
    return out


def _inserts() -> list[list]:
    out = [[None] * len(NEXT) for _ in NEXT]
    for state in NEXT:
        once, twice = NEXT[state], NEXT[NEXT[state]]
        out[state][twice] = (2 * COSTS["I"], ("I", "I"))
        out[state][once] = (COSTS["I"], "I")
        out[state][state] = (0, None)
    return out


INSERTS = _inserts()


def turn_matrix(symbol: int) -> list[list]:
    """What one turn can do, with inserted turns before it.  A symbol is 4 * fault + role."""
    fault, role = FAULTS[symbol // 4], symbol % 4
    out = [[None] * len(NEXT) for _ in NEXT]
    for state, following in NEXT.items():
        out[state][state] = (COSTS["D"], "D")
        if fault in ("blank", "duplicate"):
            continue
        extra = COSTS["truncated"] if fault == "truncated" else 0
        out[state][following] = (extra, "K") if role == following - 1 else (extra + COSTS["R"], "R")
        if role == SYSTEM - 1 and state == EMPTY:
            out[state][SYSTEM] = (extra, "K")
    return product(INSERTS, out)


TURNS = [turn_matrix(symbol) for symbol in range(4 * len(FAULTS))]


def re_pair(sequences: list[bytes], least: int = 4) -> tuple[list[list[int]], list[tuple[int, int]]]:
    """``sequences`` by rules, and the rules: number ``len(TURNS) + i`` stands for pair ``i``.

    A pair gets a rule if it occurs ``least`` times or more.
    """
    gap = -1
    row = np.concatenate([part for s in sequences for part in (np.frombuffer(s, np.uint8).astype(np.int64), [gap])])
    rules: list[tuple[int, int]] = []
    while len(row) > 1:
        count = len(TURNS) + len(rules)
        pairs = np.where((row[:-1] == gap) | (row[1:] == gap), gap, row[:-1] * count + row[1:])
        numbers, times = np.unique(pairs[pairs != gap], return_counts=True)
        if not len(times) or times.max() < least:
            break
        pair = numbers[times.argmax()]
        at = np.nonzero(pairs == pair)[0]
        if pair // count == pair % count:                   # every other place of a row of equal symbols
            begins = np.diff(at, prepend=-2) != 1
            at = at[(at - at[begins][np.cumsum(begins) - 1]) % 2 == 0]
        row[at] = count
        row = np.delete(row, at + 1)
        rules.append((int(pair // count), int(pair % count)))
    ends = np.nonzero(row == gap)[0]
    return [part[part != gap].tolist() for part in np.split(row, ends[:-1] + 1)], rules


class Walks:
    """Cheapest edits of many sequences, which share the rules' matrices."""

    def __init__(self, sequences: list[bytes]):
        distinct = sorted(set(sequences))
        rows, rules = re_pair(distinct)
        self.rows, self.matrices = dict(zip(distinct, rows)), list(TURNS)
        for a, b in rules:
            self.matrices.append(product(self.matrices[a], self.matrices[b]))
        self.fresh: dict[bytes, list] = {}

    def onwards(self, ways: list | None, sequence: bytes) -> list:
        """``ways`` into each state, carried on through ``sequence``; None at a conversation's start."""
        if ways is None and sequence in self.fresh:
            return self.fresh[sequence]
        found = [ways or [(0, None), None, None, None]]
        for symbol in self.rows[sequence]:
            found = product(found, self.matrices[symbol])
        if ways is None:
            self.fresh[sequence] = found[0]
        return found[0]


def _order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("head"), F.col("digest")]


def _ordered(turns: DataFrame, id_col: str) -> DataFrame:
    """The turns with what puts them in order."""
    return (turns.select(F.col(id_col).cast("string").alias("id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
            .withColumns({"head": F.substring("text", 1, 64), "digest": F.unhex(F.md5(F.col("text").cast("binary")))}))


def _symbols(turns: DataFrame, id_col: str) -> DataFrame:
    """(id, symbol, gap) of every turn, each conversation's turns in order within one partition."""
    first = F.substring("role", 1, 1)
    role = F.when(first == "s", 0).when(first == "u", 1).when(first == "a", 2).otherwise(3)
    shown = F.regexp_replace("text", f"{SPACE}+$", "")
    rows = (_ordered(turns, id_col)
            .select("id", "turn", "role", "head", "digest", role.alias("number"), (shown == "").alias("blank"),
                    (~F.substring(shown, -1, 1).isin(*".!?")).alias("truncated")))
    said = F.row_number().over(Window.partitionBy("id", "role", "digest").orderBy(*_order())) > 1
    fault = F.when(F.col("blank"), 2).when(F.col("said"), 3).when(F.col("truncated"), 1).otherwise(0)
    before = F.lag("turn").over(Window.partitionBy("id").orderBy(*_order()))
    gap = F.greatest(F.lit(0), F.coalesce(F.col("turn") - before - 1, F.lit(0))).cast("long")
    return (rows.repartition("id").withColumn("said", said).withColumn("gap", gap)
            .sortWithinPartitions("id", *_order())
            .select("id", (4 * fault + F.col("number")).alias("symbol"), "gap"))


def _summaries(rows: Iterator[tuple[str, int, int]], at_once: int) -> Iterator[pd.DataFrame]:
    """A row per conversation.  A long one goes through in parts of at most ``at_once`` turns."""
    legal = {(0, 1), (1, 2), (2, 1)}
    parts: list[tuple[str, bytes, int, bool]] = []           # id, symbols, gaps, whether it ends here
    state, size = None, 0

    def flush() -> pd.DataFrame:
        nonlocal state, size
        walks, out = Walks([p[1] for p in parts]), []
        for key, symbols, gaps, ends in parts:
            ways, counts, last = state or (None, np.zeros(5, dtype=np.int64), None)
            roles = [*([last] if last is not None else []), *(s % 4 for s in symbols)]
            faults = np.bincount(np.frombuffer(symbols, np.uint8) // 4, minlength=4)
            illegal = sum(pair not in legal for pair in zip(roles, roles[1:]))
            counts = counts + [faults[2], faults[3], faults[1], illegal, gaps]
            ways = walks.onwards(ways, symbols)
            state = None if ends else (ways, counts, roles[-1])
            if ends:
                final = product([ways], INSERTS)[0]
                empty, whole = final[EMPTY], final[ASSISTANT]
                if whole is None or empty and (empty[0] < whole[0] or empty[0] == whole[0] and _less(empty[1], whole[1])):
                    whole = empty
                out.append((key, *counts.tolist(), whole[0], letters(whole[1])))
        parts.clear()
        size = 0
        return pd.DataFrame(out, columns=["id", *(c.split()[0] for c in SUMMARY.split(", "))])

    for key, turns in groupby(rows, key=lambda r: r[0]):
        symbols, gaps = bytearray(), 0
        for _, symbol, gap in turns:
            if len(symbols) == at_once:
                parts.append((key, bytes(symbols), gaps, False))
                yield flush()
                symbols, gaps = bytearray(), 0
            symbols.append(symbol)
            gaps += gap
        parts.append((key, bytes(symbols), gaps, True))
        size += len(symbols)
        if size >= at_once:
            yield flush()
    if parts:
        yield flush()


def cheapest_repairs(turns: DataFrame, id_col: str = "conv_id", at_once: int = 50_000) -> DataFrame:
    """What is wrong with every conversation of ``turns`` (turn, role, text), and how to repair it.

    A row per conversation has its id and:

    * blank, duplicate, truncated: turns by their first fault.  A blank text has white space
      only, a duplicate has role and text of an earlier turn, a truncated text doesn't end in
      a full stop, exclamation mark or question mark.
    * illegal: neighbouring turns whose roles can't follow each other.
    * gaps: turn numbers missing between the first and the last.
    * cost and audit: the cheapest edits in order, Keep, Rerole, Delete or Insert by first
      letters; of equally cheap ones those that come first in the alphabet.  Blank and
      duplicate turns are always deleted.

    Turns are in order of their numbers, null first, then of role and text (by digest where
    texts share 64 characters).  A null role is an unknown one, a null text is blank.  Repeated
    rows are duplicates.  Long conversations pass through a task as a stream.  Extra columns
    are ignored; an empty table gives an empty result.
    """
    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(batch["id"], batch["symbol"].tolist(), batch["gap"].tolist()))
        yield from _summaries(rows, at_once)

    kind = turns.schema[id_col].dataType
    found = _symbols(turns, id_col).mapInPandas(of_batches, f"id string, {SUMMARY}")
    return found.withColumn("id", F.col("id").cast(kind))


def _repaired(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """(role, text) of the turns that the edits in ``audit`` leave."""
    state = EMPTY
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        state = SYSTEM if edit == "K" and role[:1] == "s" else NEXT[state]
        yield (role if edit == "K" else ROLES[state - 1]), text


def repaired_turns(turns: DataFrame, repairs: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """(id, place, role, text) of every turn after the ``repairs`` of :func:`cheapest_repairs`.

    A conversation's turns are in order of ``place``, in one partition.  Inserted turns have an
    empty text.  A conversation without turns left has no row.
    """
    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(batch["id"], batch["role"], batch["text"]))
        out, size = [], 0
        for key, group in groupby(rows, key=lambda r: r[0]):
            audit = next(group)[2]
            for place, (role, text) in enumerate(_repaired(audit, (r[1:] for r in group))):
                out.append((key, place, role, text))
                size += len(text)
                if size >= 1 << 23:
                    yield pd.DataFrame(out, columns=["id", "place", "role", "text"])
                    out, size = [], 0
        yield pd.DataFrame(out, columns=["id", "place", "role", "text"])

    kind = turns.schema[id_col].dataType
    rows = _ordered(turns, id_col).withColumn("kind", F.lit(1))
    audits = repairs.select(F.col("id").cast("string").alias("id"), F.col("audit").alias("text"), F.lit(0).alias("kind"))
    both = rows.unionByName(audits, allowMissingColumns=True).repartition("id")
    return (both.sortWithinPartitions("id", "kind", *_order()).select("id", "role", "text")
            .mapInPandas(of_batches, "id string, place long, role string, text string")
            .withColumn("id", F.col("id").cast(kind)))


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """(id, sha256) of each conversation's transcript: a line ``role:text`` per turn.

    Takes the result of :func:`repaired_turns` as it is, since it relies on the rows' order.
    """
    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(batch["id"], batch["place"], batch["role"], batch["text"]))
        out = []
        for key, group in groupby(rows, key=lambda r: r[0]):
            digest = hashlib.sha256()
            for _, place, role, text in group:
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            out.append((key, digest.hexdigest()))
        yield pd.DataFrame(out, columns=["id", "sha256"])

    kind = repaired.schema["id"].dataType
    return (repaired.withColumn("id", F.col("id").cast("string")).mapInPandas(of_batches, "id string, sha256 string")
            .withColumn("id", F.col("id").cast(kind)))


def repair_report(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """:func:`cheapest_repairs` with repaired_sha256, the digest of each repaired transcript."""
    repairs = kept_result(cheapest_repairs(turns, id_col))
    digests = transcript_digests(repaired_turns(turns, repairs, id_col)).withColumnRenamed("id", "digest_id")
    nothing = hashlib.sha256().hexdigest()
    return (repairs.join(digests, F.col("id").eqNullSafe(F.col("digest_id")), "left")
            .select(*repairs.columns, F.coalesce("sha256", F.lit(nothing)).alias("repaired_sha256")))
