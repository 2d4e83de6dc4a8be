"""Operators on single texts: quality rules, fingerprints, language, toxicity, likelihood."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import language, maxent, quality, simhash, toxicity
from tests.llm.conftest import ROWS

WORD = re.compile(r"[^\x20\x09-\x0d]+")


def measures(text):
    words = WORD.findall(text or "")
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_quality_measures_match_plain_python(spark, odd_docs, sf_small):
    given = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text")
    for docs in (odd_docs, given):
        rows = quality.judge_quality(docs).select("row.text", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                  "n_repeat_words").collect()
        assert len(rows) == docs.count()
        assert all(tuple(r)[1:] == measures(r[0]) for r in rows)


def test_quality_cleans_lines_and_rejects_noise(odd_docs, no_docs):
    rules = quality.QualityRules(min_words=1, max_repeated=1.0)
    kept = {r["doc_id"]: r["text"] for r in quality.cleaned_documents(odd_docs, rules).collect()}
    assert set(kept) == {1, 2, 6, 7, 8, 10}
    assert "About" not in kept[8] and kept[8].startswith("The river")
    assert quality.judge_quality(no_docs).count() == 0


def test_menus_with_a_line_for_each_entry_go(spark):
    # Made-up pages.
    prose = "The river runs past the old mill.\nChildren watch the boats go by every evening."
    menu = "\n".join(["Home", "About us", "Our shop", "", "- Contact", "News", "Log in"])
    poem = "\n".join(["The boats go by on summer nights", "and children watch their little lights"] * 4)
    steps = "\n".join(["Boil water.", "Add salt;", "Stir.", "Wait.", "Taste it.", "Serve.", "Eat!"])
    texts = [f"{menu}\n{prose}", f"{prose}\n{menu}", poem, steps, steps.replace("\n", "\r\n"), f"{prose}\nThe end",
             "Entry\n" * 500_000 + prose]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    clean = {r["row"]["doc_id"]: r["clean_text"].strip() for r in quality.judge_quality(docs).collect()}
    assert clean == {0: prose, 1: prose, 2: poem, 3: steps, 4: texts[4], 5: texts[5], 6: prose}


def test_fingerprints_group_like_all_pairs(spark, odd_docs, no_docs):
    rng = np.random.default_rng(3)
    base = rng.integers(-2**63, 2**63 - 1, 40)
    near = [int(b) ^ (1 << int(i)) ^ (1 << int(j)) for b in base[:20] for i, j in rng.integers(0, 63, (30, 2))]
    prints = sorted({*map(int, base), *near, 0, 1, 3, 7, 15, -1})
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = {(r["src"], r["dst"]) for r in simhash.close_links(df).collect()}
    assert all((a ^ b).bit_count() <= 2 or ((a ^ b) % 2**64).bit_count() <= 2 for a, b in links)

    def groups(pairs):
        head = {p: p for p in prints}
        for _ in prints:
            for a, b in pairs:
                head[a] = head[b] = min(head[a], head[b])
        return head

    every = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) % 2**64).bit_count() <= 2]
    assert groups(links) == groups(every)
    found = simhash.near_duplicates(odd_docs).collect()
    component = {r["id"]: r["component"] for r in found}
    assert len(found) == len(ROWS) and component[1] == component[2] == 1
    assert component[3] == component[4] == component[5] == 3
    assert simhash.near_duplicates(no_docs).count() == 0


def test_language_uses_every_kind_of_evidence(spark, sf_small, odd_docs, no_docs):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    hidden = docs.withColumn("lang", F.when(F.col("doc_id") % 3 > 0, F.col("lang")))
    found = language.identify_languages(hidden).join(docs.select(F.col("doc_id").alias("id"), "lang"), "id")
    held_out = found.filter("id % 3 = 0").agg(F.avg((F.col("language") == F.col("lang")).cast("int"))).first()[0]
    assert held_out > 0.97
    assert language.identify_languages(odd_docs).count() == len(ROWS)
    assert language.identify_languages(no_docs).count() == 0
    pages = language.page_evidence(spark.read.parquet(f"{sf_small}/pages.parquet"))
    judged = language.page_languages(spark, sf_small)
    assert judged.count() == pages.count()
    assert judged.join(pages, "page_id").filter("language = declared").count() > 0.95 * pages.count()


def test_gradients_match_differences():
    network = toxicity.Network(toxicity.ToxicityModel(inputs=3, hidden=3, buckets=64), {b"aa": 1, b"bb": 2})
    network.w = {k: v.astype(float) for k, v in network.w.items()}
    words, lengths, labels = [b"aa", b"bb", b"ccc", b""], np.array([3, 2, 1]), np.array([1.0, 0.0, 1.0])
    ids = np.array([[0, 1, 2], [2, 0, 3], [1, 3, 3]])

    def loss():
        p = 1 / (1 + np.exp(-network.logits(ids, lengths, network.word_vectors(words)[0])))
        return -(labels * np.log(p) + (1 - labels) * np.log(1 - p)).mean()

    for name, g in network.gradients(ids, lengths, words, labels).items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        value = network.w[name][at]
        network.w[name][at] = value + 0.01
        up = loss()
        network.w[name][at] = value - 0.01
        assert g[at] == pytest.approx((up - loss()) / 0.02, abs=1e-3)
        network.w[name][at] = value


def test_toxicity_on_held_out_texts(odd_docs, no_docs):
    rng = np.random.default_rng(0)
    plain = ["river", "boat", "summer", "mill", "child", "bread", "stone", "garden", "winter", "road"]

    def text(toxic):
        words = [plain[i] for i in rng.integers(0, 10, rng.integers(20, 200))]
        for i in rng.integers(0, len(words), 3 if toxic else 0):
            words[i] = f"zorg{rng.integers(0, 50)}"       # a made-up insult in many forms
        return " ".join(words)

    labels = np.arange(400) % 2
    network = toxicity.train([text(t) for t in labels[:300]], labels[:300], toxicity.ToxicityModel(epochs=4))
    scores = network.text_scores([toxicity.words_of(text(t)) for t in labels[300:]])
    assert ((scores > math.log(0.7 / 0.3)) == labels[300:]).mean() > 0.95
    scored = toxicity.score_texts(odd_docs, network).collect()
    assert len(scored) == len(ROWS) and all(0 <= r["score"] <= 1 for r in scored)
    assert toxicity.score_texts(no_docs, network).count() == 0


def test_likelihood_counts_and_beats_plain_counts(spark, sf_small, odd_docs, no_docs):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    found = {r["doc_id"]: r for r in maxent.document_likelihood(spark, sf_small).collect()}
    texts = {r["doc_id"]: maxent.text_words(r["text"]) for r in docs.collect()}
    counts = Counter(w for i, t in texts.items() if zlib.crc32(str(i).encode()) % 5 != 1 for w in t)
    n, distinct = sum(counts.values()), len(counts)
    for i, words in texts.items():
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (distinct + 1))) for w in words)
        assert found[i]["base_score"] == pytest.approx(base)
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (len(words), sum(counts[w] > 0 for w in words))
    held_out = [r for r in found.values() if r["held_out"]]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)
    assert maxent.score_texts(odd_docs, F.col("doc_id") != 6).count() == len(ROWS)
    assert maxent.score_texts(no_docs, F.lit(True)).count() == 0


def test_likelihood_learns_from_all_training_texts(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")

    def scores(**sizes):
        found = maxent.score_texts(docs, F.col("doc_id") % 5 > 0, maxent.MaxentSettings(**sizes)).collect()
        return {r["id"]: r["score"] for r in found if r["training"]}

    counted, parted = scores(rounds=0), scores(rounds=0, block_tokens=20.0)
    assert all(parted[i] == pytest.approx(score) for i, score in counted.items())
    once, twice = scores(block_tokens=100.0), scores(rounds=2, block_tokens=100.0)
    assert sum(once[i] > score for i, score in counted.items()) > 0.9 * len(counted)
    assert sum(twice.values()) > sum(once.values()) > sum(counted.values())


def test_likelihood_tells_words_of_a_class_apart_by_context(spark):
    # Made-up texts; both last words have the same ending and share their code's first digit.
    texts = ["salt boating", "pepper coating"] * 20 + ["salt boating", "salt coating"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scored = maxent.score_texts(docs, F.col("doc_id") < 40)
    found = {r["id"]: r for r in scored.filter("id >= 40").collect()}
    assert found[40]["base_score"] == pytest.approx(found[41]["base_score"])
    assert found[40]["score"] > found[41]["score"] + 0.1


def test_toxicity_learns_from_long_texts_only(spark):
    # Made-up texts of 3,000 words; the toxic ones have a few insults in one place.
    rng = np.random.default_rng(0)
    plain = ["river", "boat", "summer", "mill", "child", "bread", "stone", "garden", "winter", "road"]
    rows = []
    for i in range(60):
        words = rng.choice(plain, 3000).astype(object)
        if i % 2:
            words[1000:1010] = "zorgful"
        rows.append((i, " ".join(words), i % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.ToxicityModel(epochs=4)
    sample = toxicity.labelled_sample(docs, docs.select("doc_id", "toxic"), model)
    assert len(sample) == 60 and sample["text"].str.count("zorgful").sum() == 300
    network = toxicity.train(sample["text"].tolist(), sample["toxic"].to_numpy(), model)
    scored = toxicity.score_texts(docs, network).collect()
    assert all((r["score"] >= model.cut) == bool(r["id"] % 2) for r in scored)
    tight = toxicity.labelled_sample(docs, docs.select("doc_id", "toxic"), toxicity.ToxicityModel(train_words=8000))
    assert set(tight["toxic"]) == {0, 1} and tight["text"].str.split().str.len().sum() <= 8000
