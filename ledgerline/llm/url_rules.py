"""Allow and block rules for web addresses, at the cost of a few patterns per address.

A rule is a regular expression that comes with the whole words which every match must
hold.  Each rule is filed under the one of its words that the addresses use least.  An
address looks up its own words, and only the rules found there run their expression.
Rules without such a word are tried on every address.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import ascii_lower, kept_result, table

BREAK = "[^0-9A-Za-z]"
SCHEMA = "rule string, site boolean, pattern string, words array<string>, verdict string"


def _words(text: str) -> list[str]:
    return [w for w in re.split(f"{BREAK}+", text) if w]


def site_rule(host: str, path: str, verdict: str) -> tuple:
    """A rule for ``host`` and its subdomains, for paths that start with ``path``."""
    whole = path if re.search(f"{BREAK}$", path) else re.sub("[0-9A-Za-z]+$", "", path)
    pattern = rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}"
    return host + path, True, pattern, _words(host) + _words(whole), verdict


def phrase_rule(phrase: str, verdict: str) -> tuple:
    """A rule for addresses that hold ``phrase`` as whole words, in host or path."""
    return phrase, False, f"(?:^|{BREAK}){re.escape(phrase)}(?:{BREAK}|$)", _words(phrase), verdict


def rule_table(spark: SparkSession, rules: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rules), SCHEMA)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters lower-cased) and path; both empty without a ``://``."""
    text = F.coalesce(url, F.lit(""))
    after = r"(?s)^.*?://"
    return (ascii_lower(F.regexp_extract(text, f"{after}([^/?#]*)", 1)),
            F.regexp_extract(text, f"{after}[^/?#]*([^?#]*)", 1))


def _filed_rules(rules: DataFrame, words: DataFrame) -> DataFrame:
    """Each rule with the ``word`` to file it under: its rarest in ``words``, or '' without one.

    Words are counted within each task first, so that common ones don't meet in one.
    """
    own = rules.select("rule", "pattern", F.explode("words").alias("word"))
    uses = words.groupBy("word").count()
    rarest = (own.join(uses, "word", "left").groupBy("rule", "pattern")
              .agg(F.min_by("word", F.struct(F.coalesce("count", F.lit(0)), "word")).alias("word")))
    return (rules.join(rarest, ["rule", "pattern"], "left")
            .select("rule", "site", "pattern", "verdict", F.coalesce("word", F.lit("")).alias("word")))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, phrase, verdict) of every row of ``pages``.

    Of the site rules that fit an address the longest decides; without one, the longest
    fitting phrase rule; without any, ``default``.  ``rule`` and ``phrase`` name the best
    fit of either kind, else null.

    A null address, or one without ``://``, has an empty host and path, which no site rule
    fits.  Repeated rows each keep a row.  Extra columns are ignored; empty tables are fine.
    """
    host, path = host_and_path(F.col(url_col))
    placed = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    place = F.concat("host", "path")
    tokens = F.array_distinct(F.concat(F.array(F.lit("")), F.split(place, f"{BREAK}+")))
    filed = kept_result(_filed_rules(rules, placed.select(F.explode(tokens).alias("word"))))

    # The null word meets no rule: it keeps addresses without candidates and counts rows.
    looked_up = placed.withColumn("word", F.explode(F.concat(F.array(F.lit(None).cast("string")), tokens)))
    fits = F.expr("concat(host, path) rlike pattern")

    def best(site: bool) -> Column:
        found = F.struct(F.length("rule").alias("length"), "rule", "verdict")
        return F.max(F.when((F.col("site") == site) & fits, found))

    judged = (looked_up.join(filed, "word", "left").groupBy("id", "host", "path")
              .agg(F.count_if(F.col("word").isNull()).alias("rows"), best(True).alias("by_site"),
                   best(False).alias("by_phrase")))
    return (judged.withColumn("row", F.explode(F.expr("sequence(1L, rows)")))
            .select("id", "host", "path", F.col("by_site.rule").alias("rule"), F.col("by_phrase.rule").alias("phrase"),
                    F.coalesce("by_site.verdict", "by_phrase.verdict", F.lit(default)).alias("verdict")))


SITE_RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
              ("net", "/es/", "block"), ("net", "/fr/", "block"))

# Names that mark a site as spam by themselves, and what spam sites praise and sell: every
# pair of the latter two, such as "cheap-pills", is a phrase of its own.
SPAM_NAMES = ("adult-chat", "ads-track", "casino", "link-farm", "spam-farm")
SPAM_PRAISE = ("best", "bonus", "buy", "cheap", "discount", "easy", "fast", "free", "hot", "instant", "legal", "live",
               "online", "payday", "quick", "top", "win")
SPAM_WARES = ("bets", "betting", "blackjack", "cigarettes", "diplomas", "escorts", "followers", "gambling", "jackpot",
              "loans", "lottery", "pills", "poker", "porn", "replicas", "roulette", "slots", "steroids", "viagra", "webcams")


def spam_phrases() -> list[str]:
    return [*SPAM_NAMES, *(f"{praise}-{ware}" for praise in SPAM_PRAISE for ware in SPAM_WARES)]


def page_verdicts(spark: SparkSession, folder: str, rules: DataFrame | None = None) -> DataFrame:
    """Host, path and verdict of every page's address, by ``rules`` (see :func:`rule_table`) or the usual ones."""
    if rules is None:
        rules = rule_table(spark, [site_rule(*r) for r in SITE_RULES] + [phrase_rule(p, "block") for p in spam_phrases()])
    judged = judge_urls(table(spark, folder, "pages"), rules)
    return judged.withColumnRenamed("id", "page_id")
