"""Near-duplicate embeddings, found by counting collisions of one-dimensional projections.

Vectors are projected onto many random lines.  Sorted by one projection, the vectors
near a query's value form a window around it; a pair that lies in the same window on
enough lines is verified by its cosine.  The number of lines it takes is set so that
pairs at the threshold pass with a given recall.

Windows alone would compare a fixed share of all pairs, since even unrelated vectors
fall into one window on every third line.  So they are counted within cells: a further
set of projections names a vector's cell by those that are most extreme, and several
independent tables of cells make up for pairs that one of them parts.  The numbers of
projections per cell and of tables follow from the number of vectors and the recall.

Copies are compared once and counted as often as they occur.  A cell with very many
vectors is split into blocks, each pair of blocks being a task of its own, and tasks
return sums and links to one member per group, never pairs.
"""

from __future__ import annotations

from math import ceil, comb, erf, log, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import kept_result, table
from ledgerline.operators.graph import connected_components

SIDE = 32            # projections that compete to name a cell
CELL_ROWS = 1000     # vectors wanted in a cell
BLOCK_ROWS = 1024    # vectors of a block of a split cell
TASK_ROWS = 4000
LINES = 24           # projections with windows
STRIP = 64           # queries whose window counts are held at a time


def collisions_needed(threshold: float, recall: float) -> tuple[float, int]:
    """Half width of a window, and the collisions of ``LINES`` that pairs at the threshold reach."""
    distance = sqrt(2 - 2 * threshold)
    width = 2 * distance                       # two standard deviations of such a pair's difference
    p = erf(width / distance / sqrt(2))
    below, needed = 0.0, 0
    while (below := below + comb(LINES, needed) * p ** needed * (1 - p) ** (LINES - needed)) <= 1 - recall:
        needed += 1
    return width, needed


def cell_plan(n: int, threshold: float, recall: float) -> tuple[int, int]:
    """(parts of a cell's name, tables) for ``n`` vectors."""
    parts = max(1, ceil(log(max(1.0, n / CELL_ROWS)) / log(2 * SIDE)))
    # How often a pair at the threshold shares its most extreme projection, by simulation.
    rng = np.random.default_rng(1)
    a = rng.standard_normal((20_000, SIDE))
    b = threshold * a + sqrt(1 - threshold ** 2) * rng.standard_normal(a.shape)
    together = float((_extreme(a) == _extreme(b)).mean()) ** parts
    return parts, ceil(log(1 - recall) / log(1 - together))


def _extreme(values: np.ndarray) -> np.ndarray:
    """Number of the entry with the largest size along the last axis, told apart by sign."""
    at = np.abs(values).argmax(-1)
    return 2 * at + (np.take_along_axis(values, at[..., None], -1)[..., 0] > 0)


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _linked(x: np.ndarray, lines: np.ndarray, threshold: float, width: float, needed: int,
            allowed) -> np.ndarray:
    """Which pairs of the unit vectors ``x`` are linked, as a square of booleans."""
    n = len(x)
    order = np.argsort(lines, axis=0, kind="stable")
    windows = []
    for j in range(lines.shape[1]):
        values = lines[order[:, j], j]
        windows.append((np.searchsorted(values, lines[:, j] - width, "left"),
                        np.searchsorted(values, lines[:, j] + width, "right")))
    linked = np.zeros((n, n), dtype=bool)
    for start in range(0, n, STRIP):
        counts = np.zeros((min(STRIP, n - start), n), dtype=np.uint8)
        for j, (low, high) in enumerate(windows):
            for q in range(len(counts)):
                counts[q, order[low[start + q]:high[start + q], j]] += 1
        a, b = np.nonzero((counts >= needed) & allowed(start, start + len(counts)))
        linked[start + a, b] = np.einsum("ij,ij->i", x[start + a], x[b]) >= threshold
    return linked


def _group_heads(linked: np.ndarray) -> np.ndarray:
    """The first member of each one's connected group."""
    head = np.full(len(linked), -1)
    for i in range(len(linked)):
        if head[i] < 0:
            front = np.array([i])
            while len(front):
                head[front] = i
                front = np.nonzero(linked[front].any(0) & (head < 0))[0]
    return head


def near_vectors(vectors: DataFrame, threshold: float = 0.9, recall: float = 0.995, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """(id, n_links, component) of every row of ``vectors``.

    n_links counts the other rows found with a cosine of at least ``threshold``; component
    is the smallest id reachable through links, the row's own included.

    Vectors that are null, empty or zero or hold null or non-finite entries link with
    nothing; so do vectors of different lengths.  Repeated rows are copies of each other.
    Ids must not be null.  Extra columns are ignored; an empty table gives an empty result.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda v: v != 0), F.lit(False))
    distinct = kept_result(rows.filter(usable).groupBy("vector")
                           .agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    n = distinct.count()
    parts, tables = cell_plan(n, threshold, recall)
    width, needed = collisions_needed(threshold, 1 - (1 - recall) / 5)
    kind = rows.schema["id"].dataType.simpleString()

    def cells_of(batches):
        for batch in batches:
            for size, same in batch.groupby(batch["vector"].map(len)):
                rng = np.random.default_rng(size)
                sides = rng.standard_normal((size, tables * parts * SIDE))
                names = _extreme((_unit(same["vector"]) @ sides).reshape(len(same), tables, parts, SIDE))
                cells = (names * (2 * SIDE) ** np.arange(parts)).sum(-1)
                yield same.assign(size=size, cells=list(cells))

    vector_kind = rows.schema["vector"].dataType.simpleString()
    cells = kept_result(distinct.mapInPandas(
        cells_of, f"vector {vector_kind}, first {kind}, copies long, size int, cells array<long>"))
    placed = cells.select("*", F.posexplode("cells").alias("number", "cell"))
    place = ["size", "number", "cell"]
    full = (placed.groupBy(*place).count().filter(F.col("count") > BLOCK_ROWS)
            .select(*place, F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks")))
    tasks = n * tables // TASK_ROWS + 1
    split = (placed.join(full, place, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("block", F.pmod(F.xxhash64("first"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
             .withColumn("task", F.pmod(F.xxhash64(*place, "low", "high"), F.lit(tasks)))
             .select("task", *place, "low", "high", "block", "first", "copies", "cells", "vector"))

    def link(batch: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (size, number, _, low, high), rows in batch.groupby([*place, "low", "high"], sort=False):
            if len(rows) < 2:
                continue
            rows = rows.sort_values("first")
            x, block = _unit(rows["vector"]), rows["block"].to_numpy()
            earlier = np.stack(rows["cells"].to_numpy())[:, :number]
            lines = x @ np.random.default_rng(size + 1_000_003).standard_normal((size, LINES))

            def allowed(start: int, stop: int) -> np.ndarray:
                """Pairs of this pair of blocks that no earlier table has in one cell."""
                pairs = np.arange(start, stop)[:, None] != np.arange(len(x))
                if low != high:
                    pairs &= block[start:stop, None] != block
                for cell in earlier.T:
                    pairs &= cell[start:stop, None] != cell
                return pairs

            linked = _linked(x, lines, threshold, width, needed, allowed)
            some = np.nonzero(linked.any(1))[0]
            if len(some):
                linked, ids = linked[np.ix_(some, some)], rows["first"].to_numpy()[some]
                links = linked @ rows["copies"].to_numpy()[some]
                found.append(pd.DataFrame({"first": ids, "links": links, "head": ids[_group_heads(linked)]}))
        return pd.concat(found) if found else pd.DataFrame({"first": [], "links": [], "head": []})

    links = kept_result(split.groupBy("task").applyInPandas(link, f"first {kind}, links long, head {kind}"))
    groups = connected_components(distinct.select(F.col("first").alias("node")),
                                  links.select(F.col("first").alias("src"), F.col("head").alias("dst")))
    counted = links.groupBy("first").agg(F.sum("links").alias("links"))
    # Stored, so that the join of a vector with very many copies can be split.
    result = kept_result(distinct.join(counted, "first", "left").join(groups, F.col("first") == F.col("node"))
                         .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                 F.col("label").alias("component")))
    return (rows.withColumn("vector", F.when(usable, F.col("vector"))).join(result, "vector", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "id").alias("component")))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links, group and verdict of every embedding at a cosine of 0.9."""
    found = near_vectors(table(spark, folder, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))
