"""Stages of the corpus pipeline."""

from collections import defaultdict

import pytest

import corpus_pipeline
from ledgerline.llm import quality


def test_rejected_documents_leave_the_corpus(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    judged = quality.document_quality(spark, sf_small).collect()
    kept = {r["doc_id"] for r in corpus_pipeline.clean_lines(spark, docs, sf_small).select("doc_id").collect()}
    assert kept == {r["doc_id"] for r in judged if r["kept"]}
    assert any(0 < r["n_words"] < 50 for r in judged)


def test_a_row_delivered_twice_stays_once(spark, odd_docs):
    docs = odd_docs.filter("doc_id in (1, 2, 8)").select("doc_id", "text", "lang", "source", "n_chars")
    kept = corpus_pipeline.one_of_each_group(spark, docs.unionByName(docs), "").collect()
    assert sorted(r["doc_id"] for r in kept) == [1, 8]


def test_sequences_can_be_put_together(spark, odd_docs):
    docs = odd_docs.select("doc_id", "text", "lang", "source", "n_chars")
    rows = corpus_pipeline.pack(spark, docs.unionByName(docs.filter("doc_id = 8")), "").collect()
    sequences = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == len(sequences[r["sequence_id"]]) and len(r["ids"]) == r["length"]
        sequences[r["sequence_id"]] += r["ids"]
    assert max(map(len, sequences.values())) <= 2048
    assert sorted(r["copy"] for r in rows if r["doc_id"] == 8) == [1, 2]
    assert sum(ids.count(0) for ids in sequences.values()) == docs.count() + 1


@pytest.mark.parametrize("rows", ["all", "none"])
def test_all_stages_take_odd_and_empty_tables(spark, sf_small, odd_docs, scratch, rows):
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    given = spark.read.parquet(f"{sf_small}/documents.parquet").filter("doc_id between 100 and 200")
    docs = odd_docs.select(*columns).unionByName(given.select(*columns))
    (docs if rows == "all" else docs.limit(0)).write.parquet(f"{scratch}/documents.parquet")
    found = {r["doc_id"] for r in corpus_pipeline.run(spark, scratch).collect()}
    # The odd rows are short, say the same again and again, or shout, so none of them is training text.
    assert found <= set(range(100, 201)) and len(found) > 50 * (rows == "all") - 1
