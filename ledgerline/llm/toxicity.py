"""Toxicity of whole texts by a small recurrent network.

A text is read in overlapping windows of words.  A word enters as the vector of the word
itself, if it is a frequent one, and the mean vector of its character n-grams, so that
unseen forms of a word still count.  A gated recurrent unit reads each window in both
directions, attention weighs its states, and a text scores as its worst window.

The network is trained in numpy on a bounded sample of labelled texts.  Of a toxic text
only the window that scores highest is learned from, since most of its windows are
harmless.  Scoring runs in tasks, which get the trained arrays (a few MB).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import WORD, remainder, table


@dataclass(frozen=True)
class ToxicityModel:
    """Sizes of the network and of its training.

    ``train_rows`` bounds the labelled texts learned from, half of them toxic at most, and
    ``train_words`` the words taken from all of them, whatever their lengths.
    """

    window: int = 64
    stride: int = 56
    vocabulary: int = 5000
    buckets: int = 1 << 14
    inputs: int = 8
    hidden: int = 8
    train_rows: int = 2000
    train_words: int = 1_000_000
    epochs: int = 8
    batch: int = 64
    rate: float = 0.02
    seed: int = 0
    cut: float = 0.7              # the score from which a text counts as toxic


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().split()


def character_grams(words: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all 3- to 5-grams of bytes, with marks around each word, and each one's word."""
    joined = np.frombuffer(b"".join(b"<" + w + b">" for w in words), dtype=np.uint8).astype(np.uint32)
    sizes = np.array([len(w) + 2 for w in words])
    owner = np.repeat(np.arange(len(words)), sizes)
    grams, owners = [np.zeros(0, dtype=np.uint32)], [np.zeros(0, dtype=np.int64)]
    for n in (3, 4, 5):
        if len(joined) < n:
            continue
        h = np.full(len(joined) - n + 1, n, dtype=np.uint32)
        for k in range(n):
            h = (h ^ joined[k:len(joined) - n + 1 + k]) * np.uint32(0x01000193)
        inside = owner[:len(h)] == owner[n - 1:]
        grams.append((h[inside] ^ (h[inside] >> np.uint32(15))) % np.uint32(buckets))
        owners.append(owner[:len(h)][inside])
    return np.concatenate(grams), np.concatenate(owners)


def windows_of(sizes: np.ndarray, window: int, stride: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and length of every window; each text has one at least."""
    overlap = window - stride
    counts = np.maximum(1, -(-(sizes - overlap) // stride))
    text = np.repeat(np.arange(len(sizes)), counts)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * stride
    return text, start, np.minimum(window, sizes[text] - start)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Network:
    """A bidirectional gated recurrent unit with attention, forward and backward in numpy."""

    def __init__(self, model: ToxicityModel, vocabulary: dict[bytes, int]):
        rng = np.random.default_rng(model.seed)
        d, h = model.inputs, model.hidden

        def random(*shape: int, scale: float) -> np.ndarray:
            return (scale * rng.standard_normal(shape)).astype(np.float32)

        self.model, self.vocabulary = model, vocabulary
        self.w = {"words": random(len(vocabulary) + 1, d, scale=0.1), "grams": random(model.buckets, d, scale=0.3),
                  "attend": random(2 * h, scale=0.3), "out": random(2 * h, scale=0.3), "bias": np.zeros(1, np.float32)}
        self.w["words"][0] = 0
        for side in ("ahead", "back"):
            self.w |= {f"{side}_in": random(d, 3 * h, scale=d ** -0.5), f"{side}_start": np.zeros(3 * h, np.float32),
                       f"{side}_gates": random(h, 2 * h, scale=h ** -0.5), f"{side}_new": random(h, h, scale=h ** -0.5)}

    def word_vectors(self, words: list[bytes]) -> tuple[np.ndarray, tuple]:
        known = np.array([self.vocabulary.get(w, 0) for w in words], dtype=np.int64)
        grams, owner = character_grams(words, self.model.buckets)
        share = (1 / np.sqrt(np.maximum(1, np.bincount(owner, minlength=len(words))))).astype(np.float32)
        first = np.nonzero(np.diff(owner, prepend=-1))[0]
        vectors = np.zeros((len(words), self.model.inputs), dtype=np.float32)
        if len(first):
            # A word has a run for each gram size, so up to three sums.
            np.add.at(vectors, owner[first], np.add.reduceat(self.w["grams"][grams], first, axis=0))
        vectors = vectors * share[:, None] + self.w["words"][known]
        return vectors, (known, grams, owner, share)

    def _read(self, table: np.ndarray, ids: np.ndarray, valid: np.ndarray, side: str,
              trace: list | None) -> np.ndarray:
        """States after each word of each window; ``table`` has what each word adds to the gates."""
        h = self.model.hidden
        steps = range(len(ids)) if side == "ahead" else range(len(ids) - 1, -1, -1)
        states = np.empty((*ids.shape, h), dtype=np.float32)
        state = np.zeros((ids.shape[1], h), dtype=np.float32)
        for t in steps:
            inputs = table[ids[t]]
            gates = _sigmoid(inputs[:, :2 * h] + state @ self.w[f"{side}_gates"])
            update, reset = gates[:, :h] * valid[t][:, None], gates[:, h:]
            new = np.tanh(inputs[:, 2 * h:] + (reset * state) @ self.w[f"{side}_new"])
            if trace is not None:
                trace.append((t, state, update, gates[:, :h], reset, new))
            state = state + update * (new - state)
            states[t] = state
        return states

    def logits(self, ids: np.ndarray, lengths: np.ndarray, vectors: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Score of each window; ``ids`` is (steps, windows) of rows of ``vectors``."""
        valid = (np.arange(len(ids))[:, None] < lengths).astype(np.float32)
        sides, traces, h = [], {}, self.model.hidden
        for side in ("ahead", "back"):
            traces[side] = [] if keep is not None else None
            sides.append(self._read(vectors @ self.w[f"{side}_in"] + self.w[f"{side}_start"], ids, valid, side,
                                    traces[side]))
        weight = np.where(valid > 0, sides[0] @ self.w["attend"][:h] + sides[1] @ self.w["attend"][h:], np.float32(-30))
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = np.concatenate([np.einsum("tb,tbh->bh", weight, states) for states in sides], axis=1)
        if keep is not None:
            keep |= {"valid": valid, "traces": traces, "states": np.concatenate(sides, axis=2), "weight": weight,
                     "pooled": pooled}
        return pooled @ self.w["out"] + self.w["bias"][0]

    def gradients(self, ids: np.ndarray, lengths: np.ndarray, words: list[bytes], labels: np.ndarray) -> dict:
        """Gradient of the mean log loss of windows with ``labels``."""
        h, kept = self.model.hidden, {}
        vectors, (known, grams, owner, share) = self.word_vectors(words)
        error = (_sigmoid(self.logits(ids, lengths, vectors, kept)) - labels).astype(np.float32) / len(labels)
        states, weight = kept["states"], kept["weight"]
        g = {"out": error @ kept["pooled"], "bias": np.array([error.sum()])}
        d_pooled = error[:, None] * self.w["out"]
        along = np.einsum("bh,tbh->tb", d_pooled, states)
        d_weight = weight * (along - (weight * along).sum(0))
        g["attend"] = np.einsum("tb,tbh->h", d_weight, states)
        d_states = weight[:, :, None] * d_pooled + d_weight[:, :, None] * self.w["attend"]
        d_vectors = np.zeros_like(vectors)
        for k, side in enumerate(("ahead", "back")):
            gates, new_w = self.w[f"{side}_gates"], self.w[f"{side}_new"]
            d_gates, d_new_w = np.zeros_like(gates), np.zeros_like(new_w)
            d_in = np.zeros((*ids.shape, 3 * h), dtype=np.float32)
            d_state = np.zeros((ids.shape[1], h), dtype=np.float32)
            for t, state, update, raw, reset, new in reversed(kept["traces"][side]):
                d_state = d_state + d_states[t, :, k * h:(k + 1) * h]
                d_new = d_state * update * (1 - new ** 2)
                d_update = d_state * (new - state) * kept["valid"][t][:, None] * raw * (1 - raw)
                d_mixed = d_new @ new_w.T
                d_both = np.concatenate([d_update, d_mixed * state * reset * (1 - reset)], axis=1)
                d_new_w += (reset * state).T @ d_new
                d_gates += state.T @ d_both
                d_in[t] = np.concatenate([d_both, d_new], axis=1)
                d_state = d_state * (1 - update) + d_mixed * reset + d_both @ gates.T
            flat = d_in.reshape(-1, 3 * h)
            summed = np.stack([np.bincount(ids.ravel(), flat[:, j], len(words)) for j in range(3 * h)], 1)
            g |= {f"{side}_gates": d_gates, f"{side}_new": d_new_w, f"{side}_start": flat.sum(0),
                  f"{side}_in": vectors.T @ summed}
            d_vectors += (summed @ self.w[f"{side}_in"].T).astype(np.float32)
        g["words"], g["grams"] = np.zeros_like(self.w["words"]), np.zeros_like(self.w["grams"])
        np.add.at(g["words"], known, d_vectors)
        g["words"][0] = 0
        for j, column in enumerate((d_vectors * share[:, None]).T):
            g["grams"][:, j] = np.bincount(grams, column[owner], self.model.buckets)
        return g

    def window_scores(self, texts: list[list[bytes]], at_once: int = 2048) -> tuple[np.ndarray, ...]:
        """Text, first word, length and score of every window of ``texts``."""
        sizes = np.array([len(t) for t in texts])
        numbers, words = pd.factorize(np.array([w for t in texts for w in t] + [b""], dtype=object))
        vectors, _ = self.word_vectors(list(words))
        text, start, length = windows_of(sizes, self.model.window, self.model.stride)
        first = (np.cumsum(sizes) - sizes)[text] + start
        scores = np.empty(len(text), dtype=np.float32)
        order = np.argsort(length, kind="stable")
        for k in range(0, len(order), at_once):
            some = order[k:k + at_once]
            steps = np.arange(max(1, length[some].max()))[:, None]
            scores[some] = self.logits(numbers[np.minimum(first[some] + steps, len(numbers) - 1)], length[some], vectors)
        return text, start, length, scores

    def text_scores(self, texts: list[list[bytes]]) -> np.ndarray:
        """The highest window score of every text."""
        text, _, _, scores = self.window_scores(texts)
        worst = np.full(len(texts), -np.inf)
        np.maximum.at(worst, text, scores)
        return worst


def train(texts: list[str], labels: np.ndarray, model: ToxicityModel = ToxicityModel()) -> Network:
    """A network fitted to labelled texts.  Without both labels it scores every text alike."""
    rng = np.random.default_rng(model.seed)
    texts = [words_of(t) for t in texts]
    spread = Counter(w for t in texts for w in set(t))
    frequent = [w for w, n in sorted(spread.items(), key=lambda x: (-x[1], x[0])) if n > 1][:model.vocabulary]
    network = Network(model, {w: i + 1 for i, w in enumerate(frequent)})
    labels = np.asarray(labels, dtype=np.float32)
    if not len(texts) or labels.min() == labels.max():
        network.w["out"][:] = 0
        network.w["bias"][:] = 0 if not len(texts) else 8 * labels[0] - 4
        return network
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.w.items()}
    step = 0
    epochs = max(model.epochs, 200 * model.batch // len(texts))
    for epoch in range(epochs):
        text, start, length, scores = network.window_scores(texts)
        order = np.lexsort((rng.random(len(text)) if epoch == 0 else -scores, text))
        chosen = order[np.unique(text[order], return_index=True)[1]]
        shuffled = rng.permutation(chosen)
        for k in range(0, len(shuffled), model.batch):
            some = shuffled[k:k + model.batch]
            parts = [texts[text[i]][start[i]:start[i] + length[i]] for i in some]
            numbers, words = pd.factorize(np.array([w for p in parts for w in p] + [b""], dtype=object))
            ids = np.full((max(1, length[some].max()), len(some)), len(words) - 1)
            ends = np.cumsum(length[some])
            for j, end in enumerate(ends):
                ids[:length[some[j]], j] = numbers[end - length[some[j]]:end]
            step += 1
            rate = model.rate * (1 - epoch / epochs)
            for name, g in network.gradients(ids, length[some], list(words), labels[text[some]]).items():
                m, v = moments[name]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                network.w[name] -= (rate * m / (1 - 0.9 ** step) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    _centre(network, texts, labels)
    return network


def _centre(network: Network, texts: list[list[bytes]], labels: np.ndarray) -> None:
    """Shift the scores so that the cut parts the training texts with the fewest errors."""
    scores = network.text_scores(texts)
    order = np.argsort(scores)
    errors = np.concatenate([[0], np.cumsum(2 * labels[order] - 1)]) + (1 - labels).sum()
    best = np.nonzero(errors == errors.min())[0]
    edges = np.concatenate([[scores.min() - 1], scores[order], [scores.max() + 1]])
    widest = best[np.argmax(edges[best + 1] - edges[best])]
    cut = (edges[widest] + edges[widest + 1]) / 2
    network.w["bias"] += np.float32(np.log(network.model.cut / (1 - network.model.cut)) - cut)


def thinned(text: str | None, words: int, window: int) -> str:
    """``text``, or evenly spaced windows of it with about so many words in all if it has more."""
    split = (text or "").split()
    if len(split) <= words:
        return text or ""
    kept = np.linspace(0, len(split) // window, max(1, words // window), endpoint=False).astype(int)
    return " ".join(" ".join(split[k * window:(k + 1) * window]) for k in kept)


def labelled_sample(docs: DataFrame, labels: DataFrame, model: ToxicityModel) -> pd.DataFrame:
    """(text, toxic) of at most ``train_rows`` labelled rows, picked by a hash of the id.

    Each label has half of ``train_words``.  Texts of any length are taken whole in the hash's
    order until that is used up; the last one gives windows spread over all of it.
    """
    half = model.train_rows // 2
    known = labels.select(F.col("doc_id").alias("id"), "toxic").filter(F.col("toxic").isin(0, 1))
    picked = [known.filter(F.col("toxic") == t).orderBy(F.xxhash64("id")).limit(half) for t in (0, 1)]
    chosen = F.broadcast(picked[0].unionByName(picked[1]))
    rows = docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text")).join(chosen, "id")
    sizes = (rows.select("id", "toxic", F.xxhash64("id").alias("turn"), F.regexp_count("text", F.lit(WORD)).alias("words"))
             .toPandas().sort_values(["turn", "words"], kind="stable").drop_duplicates("id"))
    earlier = sizes.groupby("toxic")["words"].cumsum() - sizes["words"]
    room = np.minimum(sizes["words"], model.train_words // 2 - earlier)
    taken = sizes.assign(room=room)[(room > 0) | (sizes["words"] == 0)]
    if taken.empty:
        return pd.DataFrame({"text": [], "toxic": []})

    def thin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [thinned(t, n, model.window) for t, n in zip(batch["text"], batch["room"])]
            yield batch[["id", "toxic"]].assign(text=texts)

    kind = rows.schema["id"].dataType.simpleString()
    rooms = docs.sparkSession.createDataFrame(taken[["id", "room"]].astype({"room": int}), f"id {kind}, room long")
    found = rows.join(F.broadcast(rooms), "id").mapInPandas(thin, f"id {kind}, toxic int, text string").toPandas()
    return found.sort_values(["id", "text"], kind="stable").drop_duplicates("id")


def score_texts(docs: DataFrame, network: Network, id_col: str = "doc_id", text_col: str = "text",
                words_at_once: int = 400_000) -> DataFrame:
    """(id, score) of every row: how likely its whole text is toxic.

    Null, empty and blank texts score as a window without words.  Repeated rows each keep
    a row.  Extra columns are ignored; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts, held, size = batch["id"].to_numpy(), [], 0, 0
            for i, text in enumerate(batch["text"]):
                texts.append(words_of(text))
                size += len(texts[-1])
                if size >= words_at_once or i == len(batch) - 1:
                    scores = _sigmoid(shared.value.text_scores(texts).astype(np.float64))
                    yield pd.DataFrame({"id": ids[held:i + 1], "score": scores})
                    texts, held, size = [], i + 1, 0

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(of_batches, f"id {rows.schema['id'].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, folder: str, model: ToxicityModel = ToxicityModel()) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out third."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").filter(remainder(F.col("doc_id"), 3) != 1)
    sample = labelled_sample(docs, labels, model)
    network = train(sample["text"].tolist(), sample["toxic"].to_numpy(), model)
    return (score_texts(docs, network)
            .select(F.col("id").alias("doc_id"), (remainder(F.col("id"), 3) == 1).alias("held_out"), "score",
                    (F.col("score") >= model.cut).cast("int").alias("predicted")))
