"""Operators on whole collections: mixing, packing, vectors, addresses, archives."""

import hashlib
import math
import os
import re
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import archives, mixing, near_vectors, packing, url_rules
from tests.llm.conftest import ROWS


def shares(sizes, weights, budget, most=2):
    """Targets by sharing again and again what is above a limit."""
    fixed = {}
    while True:
        free = [s for s in sizes if s not in fixed]
        left = budget - sum(fixed.values())
        target = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        over = [s for s in free if target[s] > most * sizes[s]]
        if not over:
            return fixed | target
        fixed |= {s: most * sizes[s] for s in over}


def test_mix_reaches_targets_and_reruns_agree(spark, sf_small):
    rows = mixing.document_mix(spark, sf_small).collect()
    sizes, taken = {}, {}
    for r in rows:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        assert r["taken"] <= 2 * r["size"]
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes))}
    want = shares(sizes, weights, 1.5 * sum(sizes.values()))
    for r in rows:
        assert math.isclose(r["target"], want[r["source"]], rel_tol=1e-9) and r["source_size"] == sizes[r["source"]]
    assert all(abs(taken[s] / want[s] - 1) < 0.02 for s in sizes)
    assert sorted(rows) == sorted(mixing.document_mix(spark, sf_small).collect())


def test_permutation_moves_every_number_once(spark):
    sizes = [*range(1, 40), 4096, 5003]
    rows = (spark.createDataFrame([(n,) for n in sizes], "size long")
            .withColumn("number", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1)))
            .withColumn("at", mixing.permuted(F.col("number"), F.col("size"), F.lit(7), F.col("size")))).collect()
    for n in sizes:
        assert sorted(r["at"] for r in rows if r["size"] == n) == list(range(n))
    places = [r["at"] for r in sorted(rows) if r["size"] == 5003]
    steps = np.diff(places) % 5003
    assert len(set(steps.tolist())) > 2500 and abs(np.corrcoef(places, range(5003))[0, 1]) < 0.05


def test_slots_of_a_dominant_source_are_spread_over_tasks_and_shards(spark):
    sources = spark.createDataFrame([(0, 64 * 2_000_000, 64 * 1_500_000.0, 2_000_000), (1, 640, 1280.0, 10),
                                     (2, 64 * 500_000, 64 * 500_000.0, 500_000), (3, 0, 0.0, 0)],
                                    "source_no int, source_size long, target double, n_blocks long")
    slots = mixing.draw_slots(sources, 4096, 2.0, 0, task_slots=200_000).persist()
    assert slots.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 700_000
    drawn = {r[0]: r[1:] for r in slots.groupBy("source_no").agg(F.count("*"), F.countDistinct("block", "turn")).collect()}
    assert drawn == {0: (1_500_000,) * 2, 1: (20, 20), 2: (500_000,) * 2}
    shards = slots.groupBy("shard").agg(F.count("*").alias("n"), F.countDistinct("slot").alias("slots"),
                                        F.count_if(F.col("source_no") == 2).alias("third")).filter("n = 4096").toPandas()
    assert len(shards) == 2_000_020 // 4096 and (shards["slots"] == 4096).all()
    # A quarter of all slots: a draw of 4096 varies by about 28.
    assert abs(shards["third"].mean() - 1024) < 6 and 22 < shards["third"].std() < 34
    slots.unpersist()


def test_mixed_texts_are_words_of_their_documents(odd_docs, no_docs):
    texts = {r[0]: re.findall(r"\S+", r[1] or "") for r in ROWS}
    mixed = mixing.mixed_documents(odd_docs, (5, 2, 1), block_words=8).collect()
    assert {r["doc_id"] for r in mixed} <= {i for i, words in texts.items() if words}
    assert all(set(r["text"].split()) <= set(texts[r["doc_id"]]) for r in mixed)
    assert mixing.mixed_documents(no_docs, (1,)).count() == 0


def test_packing_keeps_every_token(odd_docs, no_docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = sorted(packing.pack_documents(odd_docs).collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    ends = {}
    for r in rows:
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 2048 and len(ends) <= sum(ends.values()) // 2048 + 2
    texts = dict((r[0], r[1] or "") for r in ROWS)
    for r in rows:
        ids = np.array([*tokenizer.encode(texts[r["id"]], add_special_tokens=False).ids, 0], "<u4")
        assert zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes()) == r["ids_crc32"]
    assert packing.pack_documents(no_docs).count() == 0


def test_crossover_keeps_every_piece_once():
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 100, 300).tolist()
    parents = [packing.evolve(lengths, 100, [], generations=0, seed=s) for s in (1, 2)]
    child = packing.crossover(*parents, lengths, 100, rng)
    assert sorted(i for b in child for i in b) == list(range(300))
    assert max(sum(lengths[i] for i in b) for b in child) <= 100


def test_evolved_packing_beats_best_fit():
    rng = np.random.default_rng(0)
    lengths = []
    for _ in range(1000):                                   # three pieces each that fill a sequence exactly
        a = int(rng.integers(778, 1000))
        b = int(rng.integers(512, (2048 - a) // 2 + 1))
        lengths += [a, b, 2048 - a - b]
    lengths = rng.permutation(lengths).tolist()
    plain = packing.Packing(lengths, 2048)
    for i in np.argsort(-np.array(lengths), kind="stable").tolist():
        plain.best_fit(i)
    bins = packing.evolve(lengths, 2048, [])
    assert len(plain.bins) > 1100 and len(bins) < 1010
    assert sorted(i for b in bins for i in b) == list(range(3000)) and max(sum(lengths[i] for i in b) for b in bins) <= 2048


def test_packing_takes_texts_with_long_runs_of_white_space(spark):
    # Made-up texts; the tokenizer's own ids are expected.
    texts = ["a" + "\n" * 1_500_000 + "b", "c" + " " * 60_000 + "d e"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = {(r["id"], r["piece"]): r for r in packing.pack_documents(docs).collect()}
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        pieces = [r for (key, _), r in found.items() if key == i]
        assert sum(r["length"] for r in pieces) == len(ids)
        assert all(zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes()) == r["ids_crc32"] for r in pieces)


def test_vectors_link_like_all_pairs(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((600, 16))
    x[300:500] = x[:200] + 0.3 * rng.standard_normal((200, 16))
    x[500:] = x[0]                                          # copies
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [1.0]), (1004, [None] * 16), (1005, [])]
    df = spark.createDataFrame([*enumerate(x.tolist()), *odd], "vec_id long, embedding array<double>")
    found = {r["id"]: r for r in near_vectors.near_vectors(df).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    got = np.array([found[i]["n_links"] for i in range(600)])
    assert (got <= links).all() and got.sum() >= 0.97 * links.sum()
    assert all((found[i]["n_links"], found[i]["component"]) == (0, i) for i, _ in odd)
    assert near_vectors.near_vectors(df.limit(0)).count() == 0


def test_rules_decide_like_trying_every_one(spark):
    urls = ["https://www.Example.com/en/1?x#y", "http://a.example.com/en/", "http://example.com", "http://x.net/es/a",
            "http://x.net/es", "http://casino.example.org/", "http://casinos.org/", "no address", None, "http://com/a"]
    rules = url_rules.rule_table(spark, [url_rules.site_rule(*r) for r in url_rules.SITE_RULES]
                                 + [url_rules.phrase_rule("casino", "block"), ("any digit", False, "[0-9]{3}", [], "block")])
    pages = spark.createDataFrame([*enumerate(urls), (0, urls[0])], "page_id long, url string").withColumn("word", F.lit(1))
    rows = url_rules.judge_urls(pages, rules).collect()
    assert len(rows) == len(urls) + 1
    verdicts = {r["id"]: (r["rule"], r["verdict"]) for r in rows}
    assert verdicts == {0: ("www.example.com/en/", "allow"), 1: ("example.com/en/", "block"), 2: (None, "allow"),
                        3: ("net/es/", "block"), 4: (None, "allow"), 5: (None, "block"), 6: (None, "allow"),
                        7: (None, "allow"), 8: (None, "allow"), 9: ("com/", "allow")}


def test_usual_rules_judge_pages_like_trying_every_one(spark, sf_small):
    phrases = {p: re.compile(f"(?:^|[^0-9A-Za-z]){re.escape(p)}(?:[^0-9A-Za-z]|$)") for p in url_rules.spam_phrases()}
    assert len(phrases) > 300
    rows = url_rules.page_verdicts(spark, sf_small).collect()
    assert len(rows) == spark.read.parquet(f"{sf_small}/pages.parquet").count()
    for r in rows:
        sites = [(len(h + p), h + p, verdict) for h, p, verdict in url_rules.SITE_RULES
                 if f".{r['host']}".endswith(f".{h}") and r["path"].startswith(p)]
        found = [(len(p), p, "block") for p, pattern in phrases.items() if pattern.search(r["host"] + r["path"])]
        assert r["rule"] == (max(sites)[1] if sites else None) and r["phrase"] == (max(found)[1] if found else None)
        assert r["verdict"] == max(sites or found or [(0, "", "allow")])[2]
    no_pages = spark.createDataFrame([], "page_id long, url string")
    assert url_rules.judge_urls(no_pages, url_rules.rule_table(spark, [url_rules.phrase_rule("casino", "block")])).count() == 0


def test_archives_round_trip(spark, scratch):
    def capture(fields, url, payload):
        block = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + payload
        values = {"URL": url, "Archive-date": "20240131120000", "Archive-length": str(len(block))}
        return " ".join(values.get(f, "-") for f in fields).encode() + b"\n" + block + b"\n"

    payloads = [b"x" * 200, b"WARC/1.0\r\n\r\n" * 20, b"x" * 200, b"", "é\x00".encode() * 60, b"tiny", b"tiny", b"\xff\xfe" * 80]
    files = []
    for version, fields in archives.ARC_FIELDS.items():
        about = f"{version} 0 made-up\n{' '.join(fields)}\n".encode()
        head = b"filedesc://a.arc 0.0.0.0 20240131 text/plain %d\n" % len(about) + about + b"\n"
        files.append((f"{version}.arc", bytearray(head + b"".join(
            capture(fields, f"http://a.b/{version}/{i} c", p) for i, p in enumerate(payloads)))))
    records = archives.read_arc(spark.createDataFrame(files, "path string, content binary"))
    archives.write_warc(archives.to_warc(records), f"{scratch}/warc")
    found = {r["url"]: r for r in archives.read_warc(spark, f"{scratch}/warc").collect()}
    assert len(found) == 2 * len(payloads)
    for version in archives.ARC_FIELDS:
        for i, payload in enumerate(payloads):
            r = found[f"http://a.b/{version}/{i} c"]
            first = version == "1" and i != 2 or len(payload) < 100
            assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
            assert r["warc_type"] == ("response" if first else "revisit")
            assert r["refers_to"] == (None if first else found[f"http://a.b/1/{0 if i == 2 else i} c"]["record_id"])
            assert not first or bytes(r["payload"]) == payload
