"""Language-model scores from a hashed maximum-entropy model.

Every word has a code of two digits.  Frequent words have codes of their own, the others share
one with words of a like ending.  The probability of a word is that of the code's first digit
after the words before, times that of the second digit after those words and the first digit,
times the word's share of its code's places in the corpus.  Both digits have a softmax that adds
up weights of three features: the last word, the word before it (a skip), and the codes of both
(an n-gram).  Features are hashed to rows of one table of weights.

Texts are turned into numbers once and stored in blocks.  Words are counted exactly: each block
sends its words to the shards that own them, which answer with the words' counts in the whole
corpus.  Weights are learned by gradient updates over all training texts: every block learns on
its own, then shards average each row by how often the blocks used it.  The table's rows and the
blocks' size both grow with the square root of the corpus, so that blocks get fewer compared with
the corpus, and what they exchange stays in proportion to it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import kept_result, remainder, table

END = b" "  # closes every text; no word can be a blank


@dataclass(frozen=True)
class MaxentSettings:
    """Sizes of the model.  ``rows`` and ``block_tokens`` count per square root of the corpus' tokens."""

    digits: int = 24                 # values of each digit of a code
    endings: int = 64                # codes that words without one of their own share
    rows: float = 16.0
    block_tokens: float = 200.0
    most_block_tokens: int = 6_000_000   # bounds a task's memory
    rounds: int = 1
    batch: int = 4096
    rate: float = 0.8


@dataclass(frozen=True)
class Codes:
    """Codes of words, and what the training texts say about them."""

    own: np.ndarray                  # hashes of words with codes of their own, ascending
    numbers: np.ndarray              # their codes
    tokens: np.ndarray               # places of each code
    distinct: np.ndarray             # words of each code
    settings: MaxentSettings

    def of(self, keys: np.ndarray, endings: np.ndarray) -> np.ndarray:
        """Codes of words by hash and ending."""
        at = np.minimum(np.searchsorted(self.own, keys), len(self.own) - 1)
        shared = self.settings.digits ** 2 - self.settings.endings + endings.astype(np.int64)
        return np.where(self.own[at] == keys, self.numbers[at], shared)

    def usual(self) -> tuple[np.ndarray, np.ndarray]:
        """Logarithms of how often each first digit comes, and each second one after it."""
        places = (self.tokens + 1.0).reshape(self.settings.digits, -1)
        first = places.sum(1)
        return (np.log(first / first.sum()).astype(np.float32)[None],
                np.log(places / first[:, None]).astype(np.float32))


def packed(values: np.ndarray) -> bytes:
    """Whole numbers by byte planes, without the highest ones if those are all zero."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return planes[:(int(values.max(initial=1)).bit_length() + 7) // 8].tobytes()


def unpacked(data: bytes, size: int) -> np.ndarray:
    planes = np.zeros((size, 8), dtype=np.uint8)
    if size:
        given = np.frombuffer(data, dtype=np.uint8).reshape(-1, size)
        planes[:, :len(given)] = given.T
    return planes.view("<u8").ravel()


def text_words(text: str | None) -> list[bytes]:
    words = (text or "").encode("utf-8", "replace").lower().split()
    words.append(END)
    return words


def word_hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word)


@dataclass
class Block:
    """Texts as numbers: hashes and endings of distinct words, and each place's word."""

    keys: np.ndarray
    endings: np.ndarray
    places: np.ndarray
    sizes: np.ndarray
    learns: np.ndarray               # whether each text is a training text

    def row(self) -> dict:
        """As the columns of BLOCK."""
        steps = np.diff(self.keys, prepend=np.uint64(0))
        return {"n_keys": len(self.keys), "keys": packed(steps), "endings": self.endings.astype(np.uint8).tobytes(),
                "n_places": len(self.places), "places": packed(self.places), "sizes": self.sizes.astype("<u4").tobytes(),
                "learns": self.learns.tobytes()}

    @staticmethod
    def read(row) -> Block:
        return Block(unpacked(row.keys, row.n_keys).cumsum(dtype=np.uint64), np.frombuffer(row.endings, np.uint8),
                     unpacked(row.places, row.n_places).astype(np.int64), np.frombuffer(row.sizes, "<u4").astype(np.int64),
                     np.frombuffer(row.learns, bool))

    def counts(self) -> np.ndarray:
        """Places of each word in the training texts."""
        return np.bincount(self.places[np.repeat(self.learns, self.sizes)], minlength=len(self.keys))


BLOCK = ("n_keys long, keys binary, endings binary, n_places long, places binary, sizes binary, learns binary")


def as_block(batches: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]) -> Block:
    """One block of parts that each have their own distinct words."""
    keys, first, at = np.unique(np.concatenate([b[0] for b in batches]), return_index=True, return_inverse=True)
    start = np.cumsum([0, *(len(b[0]) for b in batches)])
    return Block(keys, np.concatenate([b[1] for b in batches])[first],
                 np.concatenate([at[s + b[2]] for s, b in zip(start, batches)]),
                 np.concatenate([b[3] for b in batches]), np.concatenate([b[4] for b in batches]))


def numbered(texts: list[str | None], learns: np.ndarray, endings: int) -> tuple:
    """Hashes and endings of the texts' distinct words, each place's word, sizes and ``learns``."""
    split = [text_words(t) for t in texts]
    places, words = pd.factorize(np.array([w for t in split for w in t], dtype=object))
    return (np.array([word_hash(w) for w in words], dtype=np.uint64),
            np.array([(w[-1] * 31 + (w[-2] if len(w) > 1 else 0) * 17) % endings for w in words]),
            places, np.array([len(t) for t in split]), np.asarray(learns, dtype=bool))


def _mixed(codes: np.ndarray, rows: int) -> np.ndarray:
    codes = codes * np.uint64(0x9E3779B97F4A7C15)
    return ((codes >> np.uint64(32)) * np.uint64(rows) >> np.uint64(32)).astype(np.int32)


class Examples:
    """Digits and features of the places of a block; features are made for a few places at a time."""

    def __init__(self, block: Block, codes: Codes, rows: int, training_only: bool):
        self.keys, self.rows, self.digits = block.keys, rows, codes.settings.digits
        self.of_word = codes.of(block.keys, block.endings).astype(np.int32)
        begins = np.zeros(len(block.places), dtype=bool)
        begins[np.cumsum(block.sizes) - block.sizes] = True
        # A text's first word comes after the end of another one; the second one skips to it.
        end = np.int32(np.searchsorted(block.keys, np.uint64(word_hash(END))))
        self.word = block.places.astype(np.int32)
        self.last = np.where(begins, end, np.roll(self.word, 1))
        self.before = np.where(begins | np.roll(begins, 1), end, np.roll(self.word, 2))
        if training_only:
            some = np.repeat(block.learns, block.sizes)
            self.word, self.last, self.before = self.word[some], self.last[some], self.before[some]

    def at(self, places: np.ndarray | slice) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For both digits at ``places``: rows of the features, the digit before and the digit."""
        code, last, before = self.of_word[self.word[places]], self.last[places], self.before[places]
        first, second = np.divmod(code, self.digits)
        pair = self.of_word[last].astype(np.uint64) << np.uint64(20) | self.of_word[before].astype(np.uint64)
        contexts = np.stack([self.keys[last], self.keys[before] * np.uint64(3) + np.uint64(1),
                             pair * np.uint64(0xC2B2AE3D27D4EB4F)], axis=1)
        salt = (first.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        none = np.zeros(len(code), dtype=np.int32)
        return [(_mixed(contexts, self.rows), none, first), (_mixed(contexts ^ salt[:, None], self.rows), first, second)]


def digit_scores(weights: np.ndarray, features: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """Logarithms of each value's probability, up to a constant that makes the highest one zero."""
    scores = weights[features[:, 0]]
    for k in range(1, features.shape[1]):
        scores += weights[features[:, k]]
    scores += usual
    scores -= scores.max(1, keepdims=True)
    return scores


def learn(weights: np.ndarray, examples: Examples, codes: Codes) -> np.ndarray:
    """Gradient steps over all ``examples``, in random order; returns how often each row was used."""
    settings, usual = codes.settings, codes.usual()
    squares, used = np.full(len(weights), 1e-2, dtype=np.float32), np.zeros(len(weights), dtype=np.float32)
    order = np.random.default_rng(0).permutation(len(examples.word)).astype(np.int32)
    for k in range(0, len(order), settings.batch):
        for (features, given, target), known in zip(examples.at(order[k:k + settings.batch]), usual):
            error = np.exp(digit_scores(weights, features, known[given]))
            error /= error.sum(1, keepdims=True)
            error[np.arange(len(target)), target] -= 1
            flat = features.ravel()
            by_row = np.argsort(flat)
            flat = flat[by_row]
            start = np.nonzero(np.diff(flat, prepend=-1))[0]
            rows, n = flat[start], np.diff(start, append=len(flat))
            change, many = error[by_row[start] // features.shape[1]], n > 1
            if many.any():                               # most rows are used once, which needs no sum
                ends = np.cumsum(n[many])
                change[many] = np.add.reduceat(error[by_row[np.repeat(many, n)] // features.shape[1]], ends - n[many], axis=0)
            squares[rows] += np.einsum("ij,ij->i", change, change)
            change *= (settings.rate / np.sqrt(squares[rows]))[:, None]
            weights[rows] -= change
            used[rows] += n
    return used


STEP = 16.0                          # weights are exchanged in sixteenths, as bytes
WORDS = "block long, shard int, n_keys long, keys binary, endings binary, n binary"
WEIGHTS = "block long, shard int, weights binary, used binary"


def _cuts(rows: int, shards: int) -> np.ndarray:
    return np.arange(shards + 1) * rows // shards


def _word_messages(rows: pd.DataFrame, shards: int) -> pd.DataFrame:
    """What each block tells each shard: the words that it owns, with their counts."""
    out = []
    for row in rows.itertuples():
        block = Block.read(row)
        n, owner = block.counts(), ((block.keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
        edges = np.searchsorted(owner, np.arange(shards + 1))
        for shard, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
            if b > a:
                out.append((row.block, shard, b - a, packed(np.diff(block.keys[a:b], prepend=np.uint64(0))),
                            block.endings[a:b].tobytes(), packed(n[a:b])))
    return pd.DataFrame(out, columns=["block", "shard", "n_keys", "keys", "endings", "n"])


def _counted(settings: MaxentSettings):
    """What a shard does with words: answer each block, and sum up its own in a row for block -1."""
    own = settings.digits ** 2 - settings.endings

    def add(sent: pd.DataFrame) -> pd.DataFrame:
        keys = [unpacked(m.keys, m.n_keys).cumsum(dtype=np.uint64) for m in sent.itertuples()]
        known, first, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        n = np.bincount(at, np.concatenate([unpacked(m.n, m.n_keys) for m in sent.itertuples()]), len(known)).astype(np.int64)
        endings = np.frombuffer(b"".join(sent["endings"]), np.uint8)[first]
        answers = [packed(n[part]) for part in np.split(at, np.cumsum([len(k) for k in keys])[:-1])]
        top = np.lexsort((known, -n))[:own]
        top = top[n[top] > 0]
        sums = np.concatenate([np.bincount(endings, n, settings.endings), np.bincount(endings, n > 0, settings.endings)])
        summary = (-1, sent["shard"].iloc[0], len(top), known[top].tobytes(), endings[top].tobytes(),
                   np.concatenate([n[top], sums.astype(np.int64)]).tobytes())
        out = sent.assign(n=answers, keys=b"", endings=b"")
        return pd.concat([out, pd.DataFrame([summary], columns=sent.columns)])

    return add


def _codes(summaries: list, settings: MaxentSettings) -> Codes:
    """Codes from the shards' summaries, which list at most as many words each as have their own codes."""
    own, total = settings.digits ** 2 - settings.endings, settings.digits ** 2
    keys, endings, n = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint8)], [np.zeros(0, np.int64)]
    sums = np.zeros((2, settings.endings))
    for row in summaries:
        numbers = np.frombuffer(row["n"], np.int64)
        keys.append(np.frombuffer(row["keys"], np.uint64))
        endings.append(np.frombuffer(row["endings"], np.uint8))
        n.append(numbers[:row["n_keys"]])
        sums += numbers[row["n_keys"]:].reshape(2, -1)
    keys, endings, n = map(np.concatenate, (keys, endings, n))
    # The end of a text has the first code, even where there is no training text.
    end = np.uint64(word_hash(END))
    ends = n[keys == end].sum()
    top = np.lexsort((keys, -n))
    top = top[keys[top] != end][:own - 1]
    tokens, distinct = np.zeros(total), np.ones(total)
    np.subtract.at(sums[0], endings[top], n[top])
    np.subtract.at(sums[1], endings[top], 1)
    if ends:
        sums[:, endings[keys == end][0]] -= ends, 1
    tokens[0], tokens[1:1 + len(top)] = ends, n[top]
    tokens[own:], distinct[own:] = sums
    distinct[1 + len(top):own] = 0
    distinct[0] = ends > 0
    keys = np.concatenate([[end], keys[top]])
    order = np.argsort(keys)
    return Codes(keys[order], order, tokens, distinct, settings)


def _averaged(sent: pd.DataFrame) -> pd.DataFrame:
    """What a shard does with weights: average each row by its use, and tell every block."""
    used = np.stack([np.frombuffer(u, "<f4") for u in sent["used"]])
    total = np.zeros((used.shape[1], len(sent["weights"].iloc[0]) // used.shape[1]), dtype=np.float32)
    for weights, n in zip(sent["weights"], used):
        total += np.frombuffer(weights, np.int8).reshape(total.shape) * n[:, None]
    total /= np.maximum(used.sum(0), 1)[:, None]
    return sent.assign(weights=np.rint(total).astype(np.int8).tobytes(), used=b"")


def score_texts(docs: DataFrame, training: Column, settings: MaxentSettings = MaxentSettings(),
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log-probabilities of every text, learning from the rows where ``training`` holds.

    Returns id, training, n_tokens, n_known (tokens that training texts hold), train_tokens,
    base_score (by corpus counts alone) and score, both as logarithms to base 10.

    A null text is an empty one, which has its end as its only token.  Words unknown to the
    corpus get half a count.  Long texts are scored whole; memory grows with the longest one.
    Repeated rows each keep a row.  Extra columns are ignored; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(training, F.lit(False)).alias("training"))
    kind, digits = rows.schema["id"].dataType.simpleString(), settings.digits
    # Words have about six bytes with the blank after them; sizes need no exact number.
    tokens = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / 6 + 1
    block_tokens = int(min(settings.most_block_tokens, settings.block_tokens * math.sqrt(tokens))) + 1
    blocks = math.ceil(tokens / block_tokens)
    table_rows = int(settings.rows * math.sqrt(tokens)) + 64
    shards = blocks

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, parts, ids, size = TaskContext.get().partitionId() << 32, [], [], 0

        def block() -> pd.DataFrame:
            return pd.DataFrame([{"block": number, "ids": np.concatenate(ids), **as_block(parts).row()}])

        for batch in batches:
            pieces = (batch["text"].str.len().fillna(0).cumsum() // 2_000_000).to_numpy()
            for _, piece in batch.groupby(pieces):
                parts.append(numbered(piece["text"].tolist(), piece["training"].to_numpy(), settings.endings))
                ids.append(piece["id"].to_numpy())
                size += len(parts[-1][2])
                if size >= block_tokens:
                    yield block()
                    number, parts, ids, size = number + 1, [], [], 0
        if parts:
            yield block()

    stored = kept_result(rows.coalesce(blocks).mapInPandas(encode, f"block long, ids array<{kind}>, {BLOCK}"))
    counted = kept_result(
        stored.select("block", *[c.split()[0] for c in BLOCK.split(", ")])
        .mapInPandas(lambda batches: (_word_messages(b, shards) for b in batches), WORDS)
        .groupBy("shard").applyInPandas(_counted(settings), WORDS))
    codes = _codes(counted.filter("block = -1").collect(), settings)
    cuts = _cuts(table_rows, shards)

    def weights_of(sent: pd.DataFrame) -> np.ndarray:
        parts = sent[sent["weights"].notna()].sort_values("shard")["weights"]
        if not len(parts):
            return np.zeros((table_rows, digits), dtype=np.float32)
        return np.frombuffer(b"".join(parts), np.int8).reshape(-1, digits).astype(np.float32) / np.float32(STEP)

    def learned(row, weights: np.ndarray) -> pd.DataFrame:
        used = learn(weights, Examples(Block.read(row), codes, table_rows, True), codes)
        data = np.clip(np.rint(weights * STEP), -127, 127).astype(np.int8)
        return pd.DataFrame([(row.block, shard, data[a:b].tobytes(), used[a:b].astype("<f4").tobytes())
                             for shard, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))],
                            columns=["block", "shard", "weights", "used"])

    def begin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield learned(row, np.zeros((table_rows, digits), dtype=np.float32))

    def go_on(block: pd.DataFrame, sent: pd.DataFrame) -> pd.DataFrame:
        return learned(next(block.itertuples()), weights_of(sent))

    whole = codes.tokens.sum() + 0.5 * (codes.distinct.sum() + 1)

    def score(block: pd.DataFrame, sent: pd.DataFrame) -> pd.DataFrame:
        row, weights = next(block.itertuples()), weights_of(sent)
        texts, usual = Block.read(row), codes.usual()
        told = sent[sent["n"].notna()].sort_values("shard")
        n = np.concatenate([unpacked(m.n, int(m.n_keys)) for m in told.itertuples()]).astype(np.float64)[texts.places]
        chance, step = np.zeros(len(texts.places)), 1 << 14
        examples = Examples(texts, codes, table_rows, False)
        for k in range(0, len(chance), step):
            for (features, given, target), known in zip(examples.at(slice(k, k + step)), usual):
                scores = digit_scores(weights, features, known[given])
                chance[k:k + step] += scores[np.arange(len(target)), target] - np.log(np.exp(scores).sum(1))
        code = examples.of_word[examples.word]
        shared = code >= digits ** 2 - settings.endings
        within = np.where(shared, (n + 0.5) / (codes.tokens + 0.5 * (codes.distinct + 1))[code], 1.0)
        start = np.cumsum(texts.sizes) - texts.sizes
        return pd.DataFrame({
            "id": row.ids, "training": texts.learns, "n_tokens": texts.sizes,
            "n_known": np.add.reduceat((n > 0).astype(np.int64), start), "train_tokens": int(codes.tokens.sum()),
            "base_score": np.add.reduceat(np.log10((n + 0.5) / whole), start),
            "score": np.add.reduceat(chance / np.log(10) + np.log10(within), start)})

    told = counted.filter("block >= 0").select("block", "shard", "n_keys", "n")
    by_block = stored.groupBy("block")
    for turn in range(settings.rounds):
        up = by_block.cogroup(weights.groupBy("block")).applyInPandas(go_on, WEIGHTS) if turn else \
            stored.mapInPandas(begin, WEIGHTS)
        weights = up.groupBy("shard").applyInPandas(_averaged, WEIGHTS)
    if settings.rounds:
        told = told.unionByName(weights.drop("used"), allowMissingColumns=True)
    else:
        told = told.withColumn("weights", F.lit(None).cast("binary"))
    return by_block.cogroup(told.groupBy("block")).applyInPandas(
        score, f"id {kind}, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
               "score double")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, learned from all but the held-out fifth."""
    docs = table(spark, folder, "documents")
    scored = score_texts(docs, remainder(F.col("doc_id"), 5) != 1)
    return scored.select(F.col("id").alias("doc_id"), (~F.col("training")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
