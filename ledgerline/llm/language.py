"""Language of texts by Bayesian fusion of what speaks for it.

Four kinds of evidence are combined: how likely the text's character trigrams are in
each language, the language that its markup or metadata declares, the suffix of its
address, and the host it comes from.  Suffix and host count as priors: grouped
aggregation adds up the text evidence of each host, of each suffix and of everything;
a host with few texts leans on its suffix, a suffix with few on the whole.  A row's own
text is taken out of its host's sums, so that it doesn't count twice.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import kept_result, table

BUCKETS = 1 << 15
CHUNK = 1_000_000  # characters held as trigrams at a time
LANGUAGES = ("de", "en", "es", "fr")


@dataclass(frozen=True)
class LanguageRules:
    """``train_rows`` bounds the labelled texts (expected number) that the text model learns from."""

    train_rows: int = 4000
    text_weight: float = 20.0     # trigrams whose evidence a whole text carries; they depend on each other
    declared_trust: float = 0.9   # how often a declared language is right
    host_rows: float = 5.0        # texts after which a host outweighs its suffix, and a suffix the whole
    min_probability: float = 0.5
    max_misfit: float = 4.0       # nats by which a trigram may on average be less likely than in training texts


def trigrams(text: str) -> Iterator[np.ndarray]:
    """Buckets of the text's trigrams of letters and blanks, lower-cased, in chunks."""
    for start in range(0, len(text), CHUNK):
        part = text[max(0, start - 2):start + CHUNK].lower()
        c = np.frombuffer(f" {part} ".encode("utf-32-le", "replace"), dtype=np.uint32)
        mixed = c[:-2] * np.uint32(0x9E3779B1) ^ c[1:-1] * np.uint32(0x85EBCA77) ^ c[2:] * np.uint32(0xC2B2AE3D)
        letter = (c >= ord("a")) | (c == ord(" "))
        yield ((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(17))[letter[:-2] & letter[1:-1] & letter[2:]]


def fit_text_model(docs: DataFrame, languages: Sequence[str], rules: LanguageRules, text: str,
                   declared: str) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of every trigram bucket by language, and the languages' usual mean.

    Learns from about ``train_rows`` texts that declare one of ``languages``, picked by a hash.
    """
    labelled = docs.filter(F.lower(declared).isin(*languages))
    share = min(1.0, rules.train_rows / max(1, labelled.count()))
    picked = labelled.filter(F.pmod(F.xxhash64(text), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(languages), BUCKETS), dtype=np.int64)
        for batch in batches:
            for value, language in zip(batch["text"], batch["language"]):
                for grams in trigrams(value or ""):
                    sums[languages.index(language)] += np.bincount(grams, minlength=BUCKETS)
        at, gram = np.nonzero(sums)
        yield pd.DataFrame({"language": at, "gram": gram, "n": sums[at, gram]})

    counts = (picked.select(F.col(text).alias("text"), F.lower(declared).alias("language"))
              .mapInPandas(count, "language int, gram int, n long")
              .groupBy("language", "gram").agg(F.sum("n").alias("n")).toPandas())
    n = np.zeros((len(languages), BUCKETS))
    n[counts["language"], counts["gram"]] = counts["n"]
    usual = n + 0.5
    model = np.log(usual / usual.sum(1, keepdims=True))
    mean = (n * model).sum(1) / np.maximum(1, n.sum(1))
    return model.T.astype(np.float32), mean


def _softmax(scores: Column) -> Column:
    top = F.array_max(scores)
    raised = F.transform(scores, lambda s: F.exp(s - top))
    return F.transform(raised, lambda e: e / F.aggregate(raised, F.lit(0.0), lambda a, b: a + b))


def identify_languages(docs: DataFrame, languages: Sequence[str] = LANGUAGES, rules: LanguageRules = LanguageRules(),
                       id_col: str = "doc_id", text_col: str = "text", declared_col: str | None = "lang",
                       host_col: str | None = "source", suffix_col: str | None = None) -> DataFrame:
    """(id, language, probability, misfit, kept) of every row.

    ``language`` is the likeliest of ``languages``; ``misfit`` is by how many nats the text's
    trigrams are on average less likely in it than usual.  A row is kept if its language
    is likely enough and its text fits; so is one with fewer than three characters, whose
    language the other evidence decides.

    Null texts are empty.  Null or unknown declared languages say nothing; null hosts and
    suffixes are one group each.  Repeated rows each keep a row.  Extra columns are
    ignored; an empty table gives an empty result.
    """
    languages, spread = list(languages), range(len(languages))

    def column(name: str | None) -> Column:
        return F.col(name).cast("string") if name else F.lit(None).cast("string")

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       F.lower(F.regexp_extract(column(declared_col), "^[A-Za-z]+", 0)).alias("declared"),
                       column(host_col).alias("host"), column(suffix_col).alias("suffix"))
    model, usual = fit_text_model(rows, languages, rules, "text", "declared")

    def likelihoods(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums = np.zeros((len(batch), len(languages)))
            sizes = np.zeros(len(batch))
            for i, text in enumerate(batch["text"]):
                if len(text) > 2:
                    for grams in trigrams(text):
                        sums[i] += model[grams].sum(0, dtype=np.float64)
                        sizes[i] += len(grams)
            means = sums / np.maximum(1, sizes)[:, None]
            weight = np.minimum(sizes, rules.text_weight)[:, None]
            misfit = np.where(sizes[:, None] > 0, usual - means, 0.0)
            yield batch[["id", "declared", "host", "suffix"]].assign(evidence=list(means * weight), misfit=list(misfit))

    kind = rows.schema["id"].dataType.simpleString()
    read = kept_result(rows.mapInPandas(
        likelihoods, f"id {kind}, declared string, host string, suffix string, evidence array<double>, "
                     "misfit array<double>").withColumn("says", _softmax(F.col("evidence"))))

    def sums(*by: str) -> DataFrame:
        return read.groupBy(*by).agg(F.array(*[F.sum(F.get("says", F.lit(i))) for i in spread]).alias("sums"))

    def smoothed(own: Column, parent: Column) -> Column:
        total = F.aggregate(own, F.lit(0.0), lambda a, b: a + b)
        return F.transform(own, lambda n, i: (n + rules.host_rows * F.get(parent, i)) / (total + rules.host_rows))

    whole = (sums().first() or [None])[0]
    whole = np.array([x or 0.0 for x in whole]) + 1.0
    overall = F.array(*[F.lit(float(p)) for p in whole / whole.sum()])
    suffixes = sums("suffix").select(F.col("suffix").alias("of"), smoothed(F.col("sums"), overall).alias("parent"))
    # Stored, so that the join of a host with very many texts can be split.
    hosts = kept_result(sums("suffix", "host").alias("h").join(suffixes, F.col("suffix").eqNullSafe(F.col("of")))
                        .select(F.col("suffix").alias("of"), F.col("host").alias("at"), "sums", "parent"))
    others = F.transform("sums", lambda n, i: F.greatest(n - F.get("says", i), F.lit(0.0)))
    right, wrong = log(rules.declared_trust), log((1 - rules.declared_trust) / max(1, len(languages) - 1))
    declares = F.array(*[F.when(F.col("declared") == name, right).otherwise(wrong) for name in languages])
    declares = F.when(F.col("declared").isin(*languages), declares)
    fused = F.transform("evidence", lambda e, i: e + F.log(F.get("prior", i)) + F.coalesce(
        F.get("declares", i), F.lit(0.0)))
    return (read.join(hosts, F.col("suffix").eqNullSafe(F.col("of")) & F.col("host").eqNullSafe(F.col("at")))
            .withColumn("prior", smoothed(others, F.col("parent"))).withColumn("declares", declares)
            .withColumn("chances", _softmax(fused)).withColumn("probability", F.array_max("chances"))
            .withColumn("best", F.array_position("chances", F.col("probability")).cast("int"))
            .withColumn("language", F.element_at(F.array(*map(F.lit, languages)), F.col("best")))
            .withColumn("misfit", F.element_at("misfit", F.col("best")))
            .withColumn("kept", (F.col("probability") >= rules.min_probability) & (F.col("misfit") <= rules.max_misfit))
            .select("id", "language", "probability", "misfit", "kept"))


def page_evidence(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with text, declared, host and suffix, as :func:`identify_languages` takes them."""
    html = F.coalesce(F.col(html_col), F.lit(""))
    hidden = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"://([^/?#:]*)", 1))
    return (pages.withColumn("text", F.regexp_replace(html, hidden, " "))
            .withColumn("declared", F.regexp_extract(html, r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([A-Za-z-]+)", 1))
            .withColumn("host", host).withColumn("suffix", F.regexp_extract(host, r"([^.]*)$", 1)))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language and verdict of every web page, from its text, markup, host and address suffix."""
    pages = page_evidence(table(spark, folder, "pages"))
    return identify_languages(pages, id_col="page_id", declared_col="declared", host_col="host",
                              suffix_col="suffix").withColumnRenamed("id", "page_id")
