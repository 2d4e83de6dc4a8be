"""Quality of whole texts by supervised subword embeddings.

Words, pairs of neighbouring words and the character n-grams of words are hashed to rows of
one table of vectors.  A text is the mean vector of its words and their n-grams, plus that of
its pairs; a softmax gives its label.  In a pair, a word that was just said is written as a
mark, so that all repetition looks alike.

Tasks turn texts into counts of table rows, whose size has a bound whatever a text's length.
The vectors are trained in numpy by stochastic gradient descent on the counts of a bounded
sample of labelled texts.  Scoring runs in tasks, which get the trained table (a few MB).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import remainder, table


@dataclass(frozen=True)
class QualityModel:
    """Sizes of the embeddings and of their training.

    ``train_rows`` bounds the labelled texts learned from, half of them of either label at most.
    """

    buckets: int = 1 << 15
    width: int = 8
    sizes: tuple[int, ...] = (2, 3, 4)     # of character n-grams, with marks around each word
    train_rows: int = 3000
    epochs: int = 12
    batch: int = 32
    rate: float = 0.05
    cut: float = 0.3                       # the score from which a text counts as good
    seed: int = 0


@dataclass(frozen=True)
class Embeddings:
    """The trained vectors: ``table`` (buckets, width), and the softmax over both labels."""

    model: QualityModel
    table: np.ndarray
    out: np.ndarray
    bias: np.ndarray


def _mixed(codes: np.ndarray, buckets: int) -> np.ndarray:
    codes = codes * np.uint64(0x9E3779B97F4A7C15)
    return ((codes ^ (codes >> np.uint64(32))) % np.uint64(buckets)).astype(np.int32)


def word_rows(words: list[bytes], model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of each word and its character n-grams, and the word that each belongs to."""
    joined = np.frombuffer(b"".join(b"<" + w + b">" for w in words), dtype=np.uint8).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), [len(w) + 2 for w in words])
    codes, owners = [_word_codes(words)], [np.arange(len(words))]
    for n in model.sizes:
        code = np.full(max(0, len(joined) - n + 1), n, dtype=np.uint64)
        for k in range(n):
            code = code << np.uint64(8) | joined[k:k + len(code)]
        inside = owner[:len(code)] == owner[n - 1:]
        codes.append(code[inside])
        owners.append(owner[:len(code)][inside])
    return _mixed(np.concatenate(codes), model.buckets), np.concatenate(owners)


def _word_codes(words: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w) for w in words], dtype=np.uint64)


class Texts:
    """Texts as numbers of their distinct words, with the table rows of words and pairs."""

    def __init__(self, texts: list[str | None], model: QualityModel):
        split = [(t or "").encode("utf-8", "replace").split() for t in texts]
        self.sizes = np.array([len(t) for t in split])
        numbers, words = pd.factorize(np.array([w for t in split for w in t] + [b""], dtype=object))
        self.numbers, self.words = numbers[:-1], list(words)
        self.text = np.repeat(np.arange(len(texts)), self.sizes)
        self.rows, self.owner = word_rows(self.words, model)
        code = _word_codes(self.words)
        said = self.numbers[1:] == self.numbers[:-1]
        pair = code[self.numbers[:-1]] * np.uint64(0xC2B2AE3D27D4EB4F) + code[self.numbers[1:]]
        within = self.text[1:] == self.text[:-1]
        self.pairs = _mixed(np.where(said, np.uint64(1), pair)[within], model.buckets)
        self.pair_text = self.text[1:][within]
        # What a word's own row or that of an n-gram counts each time it comes, and what a pair counts.
        self.per_word = np.bincount(self.owner, minlength=len(self.words))
        self.say = 1 / np.maximum(1, np.bincount(self.text, self.per_word[self.numbers], len(texts)))
        self.pair_say = 1 / np.maximum(1, np.bincount(self.pair_text, minlength=len(texts)))

    def vectors(self, table: np.ndarray) -> np.ndarray:
        """Vector of each text; zero for one without words."""
        out = np.empty((len(self.sizes), table.shape[1]))
        for k, column in enumerate(table.T):
            of_word = np.bincount(self.owner, column[self.rows], len(self.words))
            out[:, k] = (self.say * np.bincount(self.text, of_word[self.numbers], len(self.sizes))
                         + self.pair_say * np.bincount(self.pair_text, column[self.pairs], len(self.sizes)))
        return out

    def counts(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(table rows, shares) of each text, by which its vector is a sum over the table."""
        by_word = np.argsort(self.owner, kind="stable")
        first = np.searchsorted(self.owner[by_word], np.arange(len(self.words) + 1))
        ends, pair_ends = np.cumsum(self.sizes), np.searchsorted(self.pair_text, np.arange(len(self.sizes) + 1))
        for i, end in enumerate(ends):
            words, times = np.unique(self.numbers[end - self.sizes[i]:end], return_counts=True)
            n = self.per_word[words]
            at = np.repeat(first[words] - np.cumsum(n) + n, n) + np.arange(n.sum())
            pairs = self.pairs[pair_ends[i]:pair_ends[i + 1]]
            rows, place = np.unique(np.concatenate([self.rows[by_word[at]], pairs]), return_inverse=True)
            shares = np.concatenate([self.say[i] * np.repeat(times, n), np.full(len(pairs), self.pair_say[i])])
            yield rows, np.bincount(place, shares, len(rows)).astype(np.float32)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(1, keepdims=True))
    return scores / scores.sum(1, keepdims=True)


def train(samples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray,
          model: QualityModel = QualityModel()) -> Embeddings:
    """Embeddings fitted to (table rows, shares) of texts with ``labels`` 0 or 1.

    Both labels have the same say, however many texts they have.  Without both labels all
    texts score alike.
    """
    rng = np.random.default_rng(model.seed)
    vectors = rng.uniform(-1, 1, (model.buckets, model.width)) / model.width
    out, bias = np.zeros((model.width, 2)), np.zeros(2)
    labels = np.asarray(labels, dtype=np.int64)
    if len(np.unique(labels)) < 2:
        bias[labels[:1]] = 4
        return Embeddings(model, vectors.astype(np.float32), out, bias)
    say = len(labels) / 2 / np.bincount(labels)
    # Means of many vectors are small, so steps are scaled to how large they have been so far.
    squares = [np.full(model.buckets, 1e-8), np.full(out.shape, 1e-8), np.full(2, 1e-8)]
    for epoch in range(model.epochs):
        order, rate = rng.permutation(len(labels)), model.rate * (1 - epoch / model.epochs)
        for k in range(0, len(order), model.batch):
            some = order[k:k + model.batch]
            rows = np.concatenate([samples[i][0] for i in some])
            share = np.concatenate([samples[i][1] for i in some])
            text = np.repeat(np.arange(len(some)), [len(samples[i][0]) for i in some])
            hidden = np.stack([np.bincount(text, share * vectors[rows, j], len(some)) for j in range(model.width)], 1)
            error = _softmax(hidden @ out + bias)
            error[np.arange(len(some)), labels[some]] -= 1
            error *= say[labels[some]][:, None] / len(some)
            back = error @ out.T
            known, place = np.unique(rows, return_inverse=True)
            change = np.stack([np.bincount(place, share * back[text, j], len(known)) for j in range(model.width)], 1)
            squares[0][known] += (change ** 2).mean(1)
            vectors[known] -= rate * change / np.sqrt(squares[0][known])[:, None]
            for value, gradient, square in ((out, hidden.T @ error, squares[1]), (bias, error.sum(0), squares[2])):
                square += gradient ** 2
                value -= rate * gradient / np.sqrt(square)
    return _centred(Embeddings(model, vectors.astype(np.float32), out, bias), samples, labels, say)


def _centred(found: Embeddings, samples: list, labels: np.ndarray, say: np.ndarray) -> Embeddings:
    """Shift the scores so that the model's cut parts the training texts with the fewest errors."""
    hidden = np.stack([share @ found.table[rows] for rows, share in samples])
    scores = (hidden @ found.out + found.bias) @ [-1, 1]
    order = np.argsort(scores)
    signed = np.where(labels[order] == 1, say[1], -say[0])
    errors = np.concatenate([[0], np.cumsum(signed)])
    best = np.nonzero(errors <= errors.min() + 1e-9)[0]
    edges = np.concatenate([scores[order[:1]] - 1, scores[order], scores[order[-1:]] + 1])
    widest = best[np.argmax(edges[best + 1] - edges[best])]
    cut = found.model.cut
    found.bias[1] += np.log(cut / (1 - cut)) - (edges[widest] + edges[widest + 1]) / 2
    return found


def _in_parts(batches: Iterator[pd.DataFrame], model: QualityModel, words_at_once: int):
    """(rows, their :class:`Texts`) in parts of about so many words."""
    for batch in batches:
        # A word has five letters or so; the exact number doesn't matter here.
        part = (batch["text"].str.len().fillna(0).cumsum() // (6 * words_at_once)).to_numpy()
        for _, rows in batch.groupby(part):
            yield rows, Texts(rows["text"].tolist(), model)


def labelled_sample(docs: DataFrame, labels: DataFrame, model: QualityModel = QualityModel(), label_col: str = "quality",
                    words_at_once: int = 200_000) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Counts and labels of at most ``train_rows`` labelled texts, picked by a hash of the id.

    Whole texts are counted, in tasks.  Labels other than 0 and 1 are left out, and so are
    labelled ids without a document.
    """
    known = labels.select(F.col("doc_id").alias("id"), F.col(label_col).alias("label")).filter("label in (0, 1)")
    known = known.join(docs.select(F.col("doc_id").alias("id")), "id", "left_semi")
    picked = [known.filter(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(model.train_rows // 2) for k in (0, 1)]
    chosen = F.broadcast(picked[0].unionByName(picked[1]))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, texts in _in_parts(batches, model, words_at_once):
            yield pd.DataFrame([(key, label, at.astype(np.int32).tobytes(), share.tobytes()) for key, label, (at, share)
                                in zip(rows["id"], rows["label"], texts.counts())], columns=["id", "label", "rows", "shares"])

    rows = docs.select(F.col("doc_id").alias("id"), "text").join(chosen, "id")
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInPandas(count, f"id {kind}, label int, rows binary, shares binary").collect()
    found.sort(key=lambda r: (r["id"], bytes(r["rows"])))
    return ([(np.frombuffer(r["rows"], np.int32), np.frombuffer(r["shares"], np.float32)) for r in found],
            np.array([r["label"] for r in found], dtype=np.int64))


def score_texts(docs: DataFrame, embeddings: Embeddings, id_col: str = "doc_id", text_col: str = "text",
                words_at_once: int = 200_000) -> DataFrame:
    """(id, score) of every row: how likely its whole text has label 1.

    Null, empty and blank texts have no vectors and all get the score of the bias alone.
    Texts are read whole, whatever their length.  Repeated rows each keep a row.  Extra
    columns are ignored; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(embeddings)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = shared.value
        vectors = found.table @ found.out
        for rows, texts in _in_parts(batches, found.model, words_at_once):
            yield pd.DataFrame({"id": rows["id"].to_numpy(), "score": _softmax(texts.vectors(vectors) + found.bias)[:, 1]})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(score, f"id {rows.schema['id'].dataType.simpleString()}, score double")


def document_quality_scores(spark: SparkSession, folder: str, model: QualityModel = QualityModel()) -> DataFrame:
    """Quality of every document, learned from the labelled ones outside the held-out fifth."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").filter(remainder(F.col("doc_id"), 5) != 0)
    embeddings = train(*labelled_sample(docs, labels, model), model)
    return (score_texts(docs, embeddings)
            .select(F.col("id").alias("doc_id"), (remainder(F.col("id"), 5) == 0).alias("held_out"), "score",
                    (F.col("score") >= model.cut).cast("int").alias("predicted")))
