"""Periodic runs, subword embeddings and conversation repair on small made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import conversations, periodic, subwords
from tests.llm.conftest import ROWS


def runs_by_periods(words, least=12):
    """Every run, found by comparing all words with those one period later."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        same = np.concatenate([[0], words[:-p] == words[p:], [0]]).astype(int)
        edges = np.nonzero(np.diff(same))[0].reshape(-1, 2)
        for a, b in edges.tolist():
            if b - a + p >= max(least, 2 * p):
                found.setdefault((a, b - a + p), p)
    return sorted((start, length, p) for (start, length), p in found.items())


def test_runs_equal_those_of_a_plain_search():
    rng = np.random.default_rng(0)
    for _ in range(100):
        texts = []
        for n, kinds in zip(rng.integers(0, 150, 6), rng.integers(1, 6, 6)):
            text = rng.integers(0, kinds, n)
            if n and rng.random() < 0.5:
                a = rng.integers(0, n)
                text[a:] = text[a + np.arange(n - a) % rng.integers(1, n - a + 1)]
            texts.append(text)
        runs = periodic.find_runs(texts)
        for i, text in enumerate(texts):
            got = runs.loc[runs["text"] == i, ["start", "length", "period"]]
            assert sorted(map(tuple, got.to_numpy().tolist())) == runs_by_periods(text)


def test_one_word_a_hundred_thousand_times():
    assert periodic.find_runs([np.zeros(100_000, int)]).to_numpy().tolist() == [[0, 0, 100_000, 1]]


def test_runs_of_odd_rows(spark, odd_docs, no_docs):
    found = {r["id"]: r for r in periodic.run_report(periodic.periodic_runs(odd_docs)).collect()}
    assert set(found) == {r[0] for r in ROWS}
    assert all((found[i]["n_runs"], found[i]["start"]) == (0, None) for i in (3, 4, 5, 6))
    assert (found[7]["n_runs"], found[7]["period"], found[7]["exponent_milli"]) == (1, 17, 3_000_000)
    texts = {r["id"]: r["collapsed"] for r in periodic.periodic_runs(odd_docs).collect()}
    assert texts[7].split() == ROWS[0][1].split()[:17] and texts[3] == texts[5] == ""
    assert periodic.periodic_runs(no_docs).count() == 0


def made_up_text(rng, good):
    """Words in random order; bad texts say some of them over and over."""
    words = rng.choice(["river", "boat", "summer", "mill", "child", "bread", "stone", "garden"], rng.integers(20, 200))
    return " ".join(words if good else np.repeat(words, 6))


def test_embeddings_tell_held_out_texts_apart(spark, odd_docs, no_docs):
    rng = np.random.default_rng(0)
    rows = [(i, made_up_text(rng, i % 4 > 0), int(i % 4 > 0)) for i in range(600)] + [(600, "x", None), (601, "x", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = docs.filter("doc_id < 400 or doc_id >= 600").select("doc_id", "quality").unionByName(
        spark.createDataFrame([(9999, 1)], "doc_id long, quality int"))
    model = subwords.QualityModel(train_rows=200)
    samples, known = subwords.labelled_sample(docs, labels, model)
    assert np.bincount(known).tolist() == [100, 100]
    embeddings = subwords.train(samples, known, model)
    scored = subwords.score_texts(docs, embeddings).filter("id between 400 and 599")
    right = scored.filter((F.col("score") >= model.cut) == (F.col("id") % 4 > 0)).count()
    assert right >= 190
    odd = subwords.score_texts(odd_docs, embeddings).collect()
    assert len(odd) == len(ROWS) and all(0 <= r["score"] <= 1 for r in odd)
    assert subwords.score_texts(no_docs, embeddings).count() == 0


def test_counted_rows_give_a_text_its_vector():
    model = subwords.QualityModel(buckets=512)
    texts = subwords.Texts(["a river a river runs", None, "one", "to to to to"], model)
    table = np.random.default_rng(0).random((512, 3))
    sums = np.stack([share @ table[rows] for rows, share in texts.counts()])
    assert np.allclose(sums, texts.vectors(table), atol=1e-5) and (sums[1] == 0).all()


@pytest.mark.parametrize("labels", [[], [1, 1], [0]])
def test_without_both_labels_all_texts_score_alike(labels):
    samples = [(np.array([1, 2]), np.array([0.5, 0.5]))] * len(labels)
    found = subwords.train(samples, np.array(labels, dtype=int), subwords.QualityModel(buckets=16))
    assert np.ptp(found.table @ found.out) == 0


def test_repairs_of_made_up_turns(spark):
    turns = [
        # A lost answer, a text that breaks off, a repeated turn, and one given to the wrong side.
        (1, 0, "user", "Where is the mill?"), (1, 2, "user", "And the boat?"), (1, 3, "assistant", "At the"),
        (2, 0, "system", "Be kind."), (2, 1, "user", "Hello."), (2, 1, "user", "Hello."), (2, 2, "user", "Hello to you."),
        (3, None, None, None), (3, 5, "tool", " \t"), (None, 0, "user", "Who?"), (None, 1, "assistant", "Me."),
    ]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("id", F.lit("x"))
    repairs = conversations.cheapest_repairs(df)
    found = {r["id"]: r for r in repairs.collect()}
    assert {k: (r["cost"], r["audit"]) for k, r in found.items()} == {
        1: (3, "KRD"), 2: (3, "KKDR"), 3: (4, "DD"), None: (0, "KK")}
    assert found[1]["gaps"] == 1 and found[2]["duplicate"] == 1 and found[3]["blank"] == 2
    kept = conversations.repaired_turns(df, repairs).orderBy("id", "place").select("id", "role", "text").collect()
    assert [tuple(r) for r in kept] == [
        (None, "user", "Who?"), (None, "assistant", "Me."), (1, "user", "Where is the mill?"),
        (1, "assistant", "And the boat?"), (2, "system", "Be kind."), (2, "user", "Hello."), (2, "assistant", "Hello to you.")]
    assert conversations.repair_report(df.limit(0)).count() == 0


def test_a_long_conversation_in_parts_has_the_same_repair(spark):
    rows = [(i // 3000, i, "user" if i % 7 % 2 else "assistant", f"Turn {i}" + "." * (i % 5 > 0)) for i in range(6000)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole, parts = (sorted(conversations.cheapest_repairs(df, at_once=n).collect()) for n in (50_000, 70))
    assert whole == parts and len(whole) == 2


def test_rules_stand_for_the_same_symbols():
    rng = np.random.default_rng(0)
    sequences = [bytes(rng.integers(0, 3, n).tolist()) for n in rng.integers(0, 40, 200)] + [b"\x01" * 33]
    rows, rules = conversations.re_pair(sequences)

    def spelled(symbol):
        if symbol < len(conversations.TURNS):
            return bytes([symbol])
        return b"".join(map(spelled, rules[symbol - len(conversations.TURNS)]))

    assert rules and [b"".join(map(spelled, row)) for row in rows] == sequences
