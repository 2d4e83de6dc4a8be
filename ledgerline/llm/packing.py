"""Packing of tokenised documents into sequences of a fixed length.

Documents are cut only where they are longer than a sequence.  The pieces are packed by
a grouping genetic algorithm: a solution is a set of sequences, and a crossover puts
whole well-filled sequences of one parent into the other, drops the sequences that hold
the same pieces again, and gives the pieces this displaces to the sequence where they
leave the least room, or to one that two more of them fill up.  Every group of pieces is evolved on several islands, each a
task of its own; between rounds each island's best solution moves on to the next one.

Groups have a bounded number of pieces, so that they fit in a task at any corpus size;
a group wastes less than a sequence more than all pieces packed together would.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.common import kept_result, table

# Split pattern of the byte-level vocabulary, and its only special token.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
END_OF_TEXT = ("<|endoftext|>", 50256)
VOCABULARY = "byte_bpe_50k.tiktoken"
LONG_RUN = 50_000
LONG_SPACE = re.compile(r"\s{%d}" % LONG_RUN)

CAPACITY = 2048
END = 0  # the id that ends every document


@lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=ranks,
                             special_tokens=dict([END_OF_TEXT]))


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(text: str, path: str) -> list[int]:
    """Ids of ``text``, without any that a tokenizer would add around it.

    The fast encoder can't split texts with very long runs of white space, so those go through
    the vocabulary's own tokenizer, which gives the same ids.
    """
    if len(text) > LONG_RUN and LONG_SPACE.search(text):
        return _tokenizer(os.path.splitext(path)[0] + ".json").encode(text, add_special_tokens=False).ids
    encoding = _encoding(path)
    if END_OF_TEXT[0] in text:
        return encoding.encode(text, allowed_special="all")
    return encoding.encode_ordinary(text)


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, with_ids: bool = False,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, ids_crc32) of every piece, and its ids if ``with_ids``.

    A document is its ids and the id 0.  A longer one than ``capacity`` is cut from its
    end, so that only the first piece may be shorter.
    """

    columns = ["id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out, held = [], 0
            for key, text in zip(rows["id"], rows["text"]):
                ids = array("I", token_ids(text, vocabulary))
                ids.append(END)
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    part = ids[max(0, end - capacity) if piece else 0:end]
                    out.append((key, piece, end - len(part), len(part), zlib.crc32(part), *([part] if with_ids else [])))
                held += len(ids) if with_ids else 0
                if held >= 1 << 20:                          # pieces with ids leave in parts of bounded size
                    yield pd.DataFrame(out, columns=columns)
                    out, held = [], 0
            yield pd.DataFrame(out, columns=columns)

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    ids = ", ids array<int>" if with_ids else ""
    return rows.mapInPandas(of_batches, f"id {kind}, piece int, start long, length long, ids_crc32 long{ids}")


class Packing:
    """Sequences of pieces under construction; finds the fullest one with enough room.

    ``rooms`` has a bit for every amount of room that some sequence has left.
    """

    def __init__(self, lengths: list[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.bins: list[list[int]] = []
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.rooms = 0

    def add(self, pieces: list[int], room: int) -> None:
        self.by_room[room].append(len(self.bins))
        self.rooms |= 1 << room
        self.bins.append(pieces)

    def best_fit(self, piece: int) -> None:
        length = self.lengths[piece]
        enough = self.rooms >> length
        if not enough:
            self.add([piece], self.capacity - length)
            return
        room = length + (enough & -enough).bit_length() - 1
        chosen = self.by_room[room].pop()
        if not self.by_room[room]:
            self.rooms ^= 1 << room
        self.bins[chosen].append(piece)
        self.by_room[room - length].append(chosen)
        self.rooms |= 1 << (room - length)


    def fill(self, pieces: list[int], rng: np.random.Generator) -> None:
        """Place ``pieces``, longest first: where one fits exactly, in a new sequence that two more
        fill up, or else where it leaves the least room."""
        loose: list[list[int]] = [[] for _ in range(self.capacity + 1)]
        for i in pieces:
            loose[self.lengths[i]].append(i)
        there = np.array([len(x) for x in loose])
        for length in range(self.capacity, 0, -1):
            while there[length]:
                piece, room = loose[length].pop(), self.capacity - length
                there[length] -= 1
                if not self.rooms >> length & 1 and 1 < room <= 2 * length:
                    one = np.arange(max(1, room - length), room // 2 + 1)
                    fits = one[(there[one] > 0) & (there[room - one] > (one == room - one))]
                    if len(fits):
                        a = int(fits[rng.integers(len(fits))])
                        there[[a, room - a]] -= 1 + (2 * a == room)
                        self.add([piece, loose[a].pop(), loose[room - a].pop()], 0)
                        continue
                self.best_fit(piece)


def _score(bins: list[list[int]], lengths: list[int]) -> tuple[int, int]:
    """Fewer sequences are better, then fuller full ones."""
    return len(bins), -sum(sum(lengths[i] for i in b) ** 2 for b in bins)


def crossover(giver: list[list[int]], taker: list[list[int]], lengths: list[int], capacity: int,
              rng: np.random.Generator) -> list[list[int]]:
    """``taker`` with about half of the well-filled sequences of ``giver``."""
    fills = np.array([sum(lengths[i] for i in b) for b in giver])
    chosen = np.nonzero((fills >= np.median(fills)) & (rng.random(len(fills)) < 0.5))[0]
    child, placed, displaced = Packing(lengths, capacity), bytearray(len(lengths)), []
    for k in chosen:
        child.add(list(giver[k]), capacity - int(fills[k]))
        for i in giver[k]:
            placed[i] = 1
    for b in taker:
        if any(placed[i] for i in b):
            displaced += [i for i in b if not placed[i]]
        else:
            child.add(list(b), capacity - sum(lengths[i] for i in b))
    child.fill(displaced, rng)
    return child.bins


def evolve(lengths: list[int], capacity: int, elites: list[list[list[int]]], generations: int = 12,
           population: int = 4, seed: int = 0) -> list[list[int]]:
    """The best packing found, starting from ``elites`` and best fits in varied orders.

    Ends early at the least number of sequences that can hold the pieces.
    """
    rng = np.random.default_rng(seed)
    least = -(-sum(lengths) // capacity)
    size = np.array(lengths, dtype=float)
    people = list(elites)
    while len(people) < population and not any(len(p) == least for p in people):
        packing = Packing(lengths, capacity)
        if len(people) % 2:
            packing.fill(list(range(len(lengths))), rng)
        else:
            noise = 1 + 0.1 * len(people) * rng.random(len(size))
            for i in np.argsort(-size * noise, kind="stable").tolist():
                packing.best_fit(i)
        people.append(packing.bins)
    people = sorted(((_score(p, lengths), p) for p in people), key=lambda p: p[0])
    for _ in range(generations):
        if people[0][0][0] == least:
            break
        giver, taker = rng.choice(len(people), 2, replace=len(people) < 2)
        child = crossover(people[giver][1], people[taker][1], lengths, capacity, rng)
        people = sorted([*people, (_score(child, lengths), child)], key=lambda p: p[0])[:population]
    return people[0][1]


def _bins_of(numbers: np.ndarray) -> list[list[int]]:
    order = np.argsort(numbers, kind="stable")
    cuts = np.nonzero(np.diff(numbers[order]))[0] + 1
    return [part.tolist() for part in np.split(order, cuts)]


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = 20_000, islands: int = 2,
                rounds: int = 2) -> DataFrame:
    """``pieces`` (see :func:`token_pieces`) with sequence_id and offset.

    Equal pieces are packed one by one.  An empty table gives an empty result.
    """
    keys = ["id", "piece", "start", "length", "ids_crc32"]
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.select(*keys).schema)
    groups = pieces.count() // group_pieces + 1
    out = f"{kinds}, group int, island int, migrant boolean, number int, offset long, sequences int, room long"

    def of_island(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [rows[rows["migrant"] == m].sort_values(keys + ["number"], kind="stable") for m in (False, True)]
        own = parts[0].reset_index(drop=True)
        lengths = own["length"].tolist()
        elites = [_bins_of(p["number"].to_numpy()) for p in parts if len(p) and p["number"].iloc[0] >= 0]
        seed = int(own["group"].iloc[0]) * 1000 + int(own["island"].iloc[0]) * 10 + len(elites)
        bins = evolve(lengths, capacity, elites, seed=seed)
        number, offset = np.zeros(len(own), dtype=np.int32), np.zeros(len(own), dtype=np.int64)
        for k, b in enumerate(bins):
            number[b] = k
            offset[b] = np.cumsum([0, *(lengths[i] for i in b[:-1])])
        squares = _score(bins, lengths)[1]
        return own.assign(number=number, offset=offset, sequences=len(bins), room=squares)

    state = (pieces.select(*keys)
             .withColumn("group", F.pmod(F.xxhash64(*keys), F.lit(groups)).cast("int"))
             .withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))))
             .withColumns({"migrant": F.lit(False), "number": F.lit(-1), "offset": F.lit(0).cast("long"),
                           "sequences": F.lit(0), "room": F.lit(0).cast("long")}))
    for turn in range(rounds):
        if turn:
            moved = state.withColumns({"island": (F.col("island") + 1) % islands, "migrant": F.lit(True)})
            state = state.unionByName(moved)
        state = kept_result(state.groupBy("group", "island").applyInPandas(of_island, out))
    best = state.groupBy("group").agg(F.min_by("island", F.struct("sequences", "room", "island")).alias("island"))
    return (state.join(best, ["group", "island"])
            .select(*keys, F.expr("shiftleft(cast(group as long), 32) + number").alias("sequence_id"), "offset"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each piece of each document lies: id, piece, start, length, ids_crc32, sequence_id, offset.

    ``tokenizer_dir`` (by default the one that TOKENIZER_DIR names) must be readable by
    every executor.  A null text is an empty one: a piece with the end id only.  Repeated
    rows are packed once each.  Extra columns are ignored.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = kept_result(token_pieces(docs, os.path.join(folder, VOCABULARY), capacity, False, id_col, text_col))
    return pack_pieces(pieces, capacity)


def packed_tokens(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """:func:`pack_documents` with each piece's token ids, and copy, which tells equal pieces apart.

    A sequence is the ids of its pieces in order of offset.  A document that comes several times
    has copies 1, 2 and so on of every piece.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    keys = ["id", "piece", "start", "length", "ids_crc32"]
    copy = F.row_number().over(Window.partitionBy(*keys).orderBy("piece"))
    places = pack_documents(docs, folder, capacity, id_col, text_col).withColumn("copy", copy)
    ids = token_pieces(docs, os.path.join(folder, VOCABULARY), capacity, True, id_col, text_col).withColumn("copy", copy)
    return places.join(ids, [*keys, "copy"])


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's pieces in sequences of 2048 tokens."""
    return pack_documents(table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
