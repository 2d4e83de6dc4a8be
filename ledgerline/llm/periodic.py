"""Passages in which the same words come again and again with a fixed period.

A run is a stretch of words that equals itself shifted by its period, lasts for two
periods at least, and can't be made longer.  Loops of a generator, tables turned into
text and copied blocks all show up as runs.

A stretch with period p that lasts for 2p words holds a multiple of p, counted from the
text's start, whose word comes again p words later.  So all periods together have n log n
such grid points to look at.  How far a match extends from there, both ways, is answered by
a grammar of the texts: blocks of one repeated symbol and pairs of unlike symbols become
symbols of the next level in turn, by rules that look at neighbours only.  Equal passages
therefore have equal symbols except near their ends, and a comparison needs a few symbols
of each level instead of every word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 12


@dataclass(frozen=True)
class Level:
    """One level of the grammar: its symbols, where each begins, and the blocks of equal ones."""

    symbols: np.ndarray
    starts: np.ndarray           # first word of each symbol; the last entry is the end
    block: np.ndarray | None     # number of the block that a symbol belongs to, if blocks come next
    edges: np.ndarray            # first symbol of each block; the last entry is the end

    def at(self, words: np.ndarray) -> np.ndarray:
        """The symbol that begins with each word, or -1 where a word is inside of a symbol."""
        found = np.searchsorted(self.starts, words)
        return np.where(self.starts[found] == words, found, -1)


def recompress(words: np.ndarray, least: int) -> list[Level]:
    """Levels of the grammar of ``words``, until ``least`` symbols are left."""
    symbols, starts, levels = words, np.arange(len(words) + 1), []
    while True:
        last = symbols.max() + 2
        blocks = len(levels) % 2 == 0
        if blocks:
            begins = symbols[1:] != symbols[:-1]
        else:
            mixed = (symbols.astype(np.uint64) + np.uint64(len(levels))) * np.uint64(0x9E3779B97F4A7C15)
            left = (mixed >> np.uint64(40)) & np.uint64(1) == 1
            pairs = left[:-1] & ~left[1:], left[1:] & ~left[:-1]
            begins = ~max(pairs, key=np.count_nonzero)
        heads = np.concatenate([[0], np.nonzero(begins)[0] + 1])
        edges = np.append(heads, len(symbols))
        sizes = np.diff(edges)
        levels.append(Level(symbols, starts, np.repeat(np.arange(len(heads)), sizes) if blocks else None, edges))
        if len(symbols) <= least:
            return levels
        second = sizes if blocks else np.where(sizes > 1, symbols[np.minimum(heads + 1, len(symbols) - 1)] + 1, 0)
        symbols = np.unique(symbols[heads] * max(last, second.max() + 1) + second, return_inverse=True)[1]
        starts = starts[edges]


def matching_words(levels: list[Level], x: np.ndarray, y: np.ndarray, ahead: bool) -> np.ndarray:
    """How many words from ``x`` and ``y`` on are equal; those before them if not ``ahead``.

    Climbs to the levels where long symbols match, then descends to what is left.
    """
    x, y = x.copy(), y.copy()
    begun = x.copy()
    climb = [(k, True) for k in range(len(levels) - 1)]
    for k, up in climb + [(k, False) for k in reversed(range(len(levels)))]:
        level, active = levels[k], np.arange(len(x))
        while len(active):
            i, j = level.at(x[active]), level.at(y[active])
            going = (i >= 0) & (j >= 0)
            if up:
                going &= (levels[k + 1].at(x[active]) < 0) | (levels[k + 1].at(y[active]) < 0)
            active, i, j = active[going], i[going], j[going]
            a, b = (i, j) if ahead else (i - 1, j - 1)
            same = level.symbols[a] == level.symbols[b]
            active, i, j, a, b = active[same], i[same], j[same], a[same], b[same]
            many = 1
            if level.block is not None:
                side = 1 if ahead else 0
                edge_a, edge_b = level.edges[level.block[a] + side], level.edges[level.block[b] + side]
                many = np.minimum(edge_a - a, edge_b - b) if ahead else np.minimum(i - edge_a, j - edge_b)
            x[active] = level.starts[i + many if ahead else i - many]
            y[active] = level.starts[j + many if ahead else j - many]
    return np.abs(x - begun)


def grid_matches(words: np.ndarray, first: np.ndarray, sizes: np.ndarray, least: int,
                 at_once: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places on the grid of a period, with the period, around which words match one period later.

    A run matches itself in ``least / 2`` words in a row at least, so a quarter of ``least``
    on one side of the grid point do.
    """
    side = least // 4
    gram = np.zeros(len(words), dtype=np.uint64)
    for k in range(side + 1):
        gram = (gram ^ np.roll(words, -k).astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        gram ^= gram >> np.uint64(29)
    text = np.repeat(np.arange(len(sizes)), sizes // 2)
    period = np.arange(len(text)) - np.repeat(np.cumsum(sizes // 2) - sizes // 2, sizes // 2) + 1
    points = (sizes[text] - 1) // period
    upto = np.cumsum(points)
    cut = 0
    while cut < len(text):
        end = max(cut + 1, int(np.searchsorted(upto, (upto[cut - 1] if cut else 0) + at_once)))
        n = points[cut:end]
        p = np.repeat(period[cut:end], n)
        turn = np.arange(len(p)) - np.repeat(np.cumsum(n) - n, n)
        at = np.repeat(first[text[cut:end]], n) + turn * p
        hit = (gram[at] == gram[at + p]) | (gram[at - side] == gram[at + p - side])
        yield at[hit], p[hit]
        cut = end


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words in a row, each text's first place there, and the texts' sizes.

    A number of its own before every text and after the last keeps matches within texts.
    """
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    bounds = max((int(t.max()) for t in texts if len(t)), default=0) + 1 + np.arange(len(texts) + 1)
    parts = [part for b, t in zip(bounds, texts) for part in ([b], t)]
    return np.concatenate([*parts, bounds[-1:]]).astype(np.int64), np.cumsum(sizes + 1) - sizes, sizes


def find_runs(texts: list[np.ndarray], least: int = LEAST_WORDS) -> pd.DataFrame:
    """(text, start, length, period) of every run in ``texts``, which are arrays of word numbers.

    A run has its smallest period and ``least`` words at least.  Ordered by text, start and period.
    """
    words, first, sizes = _joined(texts)
    matched = np.zeros(len(texts), dtype=bool)
    for at, _ in grid_matches(words, first, sizes, least):
        matched[np.searchsorted(first, at, side="right") - 1] = True
    # Texts without a match have no run, so the grammar is made of the others.
    numbers = np.nonzero(matched)[0]
    words, first, sizes = _joined([texts[i] for i in numbers])
    levels = recompress(words, 2 * len(numbers) + 1)
    found = [np.zeros((0, 3), dtype=np.int64)]
    for at, period in grid_matches(words, first, sizes, least):
        while len(at):
            # One place is enough for all that follow it on the grid as far as its match extends.
            head = (np.diff(at, prepend=-1) != period) | (np.diff(period, prepend=0) != 0)
            x, y, p = at[head], at[head] + period[head], period[head]
            start = x - matching_words(levels, x, y, ahead=False)
            end = y + matching_words(levels, x, y, ahead=True)
            long = end - start >= np.maximum(least, 2 * p)
            found.append(np.stack([start, end - start, p], axis=1)[long])
            left = ~head & (at >= (end - p)[np.cumsum(head) - 1])
            at, period = at[left], period[left]
    runs = pd.DataFrame(np.concatenate(found), columns=["start", "length", "period"])
    # A stretch with a period also has its multiples, over the very same words.
    runs = runs.sort_values(["start", "length", "period"]).drop_duplicates(["start", "length"])
    text = np.searchsorted(first, runs["start"], side="right") - 1
    return (runs.assign(text=numbers[text], start=runs["start"] - first[text] if len(runs) else runs["start"])
            .sort_values(["text", "start", "period"])[["text", "start", "length", "period"]].reset_index(drop=True))


def collapsed(words: list[bytes], runs: pd.DataFrame) -> bytes:
    """The words without those that a run only repeats, joined by blanks."""
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs["start"] + runs["period"], 1)
    np.add.at(change, runs["start"] + runs["length"], -1)
    return b" ".join([words[i] for i in np.nonzero(np.cumsum(change[:-1]) == 0)[0]])


def _of_texts(ids: list, texts: list[list[bytes]], least: int) -> pd.DataFrame:
    numbers, _ = pd.factorize(np.array([w for t in texts for w in t] + [b""], dtype=object))
    cuts = np.cumsum([len(t) for t in texts])
    runs = find_runs(np.split(numbers[:-1], cuts[:-1]), least)
    edges = np.searchsorted(runs["text"], np.arange(len(texts) + 1))
    spans = runs[["start", "length", "period"]].to_dict("records")
    out = [(key, spans[a:b], (collapsed(words, runs.iloc[a:b]) if b > a else b" ".join(words)).decode("utf-8"))
           for key, words, a, b in zip(ids, texts, edges[:-1], edges[1:])]
    return pd.DataFrame(out, columns=["id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, least: int = LEAST_WORDS, id_col: str = "doc_id", text_col: str = "text",
                  words_at_once: int = 200_000) -> DataFrame:
    """(id, runs, collapsed) of every row of ``docs``.

    ``runs`` lists start (number of the first word), length and period of every run of
    ``least`` words or more, ordered by start, then period.  ``collapsed`` is the text
    without the words that a run repeats, joined by single blanks.

    Null, empty and blank texts have no runs and an empty collapsed text.  Long texts are
    looked at whole; memory grows with the longest text.  Repeated rows and ids each keep a
    row.  Extra columns are ignored; an empty table gives an empty result.
    """
    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts, size = [], [], 0
            for key, text in zip(batch["id"], batch["text"]):
                ids.append(key)
                texts.append((text or "").encode("utf-8").split())
                size += len(texts[-1])
                if size >= words_at_once:
                    yield _of_texts(ids, texts, least)
                    ids, texts, size = [], [], 0
            if ids:
                yield _of_texts(ids, texts, least)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    run = "struct<start: bigint, length: bigint, period: bigint>"
    return rows.mapInPandas(of_batches, f"id {kind}, runs array<{run}>, collapsed string")


def run_report(found: DataFrame) -> DataFrame:
    """Of every row of :func:`periodic_runs`: its number of runs, the longest one, and digests.

    The longest run is the first of equally long ones.  exponent_milli is how often its
    period fits, in thousandths.  Digests are SHA-256, of the lines ``start,length,period``
    and of the collapsed text.
    """
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    length, period = F.col("longest.length"), -F.col("longest.period")
    return (found.withColumn("longest", longest)
            .select("id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
                    length.alias("length"), period.alias("period"),
                    F.floor(length * 1000 / period).alias("exponent_milli"),
                    F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))
