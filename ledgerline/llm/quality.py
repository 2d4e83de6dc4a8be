"""Quality rules that clean a document line by line before judging it.

Each line is tested on its own: marks that don't belong to prose, menus and
breadcrumbs, and boilerplate phrases.  A menu may also have a line for each entry: a run
of lines of a few words that end without a mark.  Lines that fail are removed; repeated lines
are counted and stay.  A document is rejected when too little of its text is left, when it is
short, or when it mostly repeats itself.  Everything is a column expression over
the whole text: no shuffle and no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import SPACE, WORD, table

SYMBOLS = r"[#*$%&|<>]"

# A word that carries two or more marks in a row, such as "now!!" or "buy$$$".
NOISY_WORD = r"[!?#*$%&|<>=_~^]{2,}"

# Separators between the entries of a menu or a breadcrumb.
MENU_MARK = r"(?<![^\x20\t])[|»›>•·](?![^\x20\t\r])"

# A line of one to four words without a mark at its end, with the blank lines after it.
MENU_ENTRY = r"[ \t]{0,8}(?:[^\s]{1,30}[ \t]{1,3}){0,3}[^\s]{0,30}[\p{L}\p{N}][ \t\r]{0,8}(?:\n[ \t\r\n]*+|\z)"

# Phrases of site furniture.  A line holding one is boilerplate when it is short.
BOILERPLATE = (
    "all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy",
    "uses cookies", "accept cookies", "enable javascript", "sign up for", "subscribe to our", "click here",
    "back to top", "skip to content", "share this", "powered by", "lorem ipsum",
)


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules; shares are of words."""

    min_words: int = 50
    max_repeated: float = 0.5          # of words in three-word runs that occur twice or more
    max_noisy: float = 0.3             # of a line's words carrying runs of marks
    max_menu_marks: float = 0.2        # of a line's words that are menu separators
    menu_entries: int = 6              # so many lines of a menu's kind in a row are one
    boilerplate_chars: int = 200       # a longer line is text that mentions the phrase
    min_left: float = 0.5              # of a document's words that must pass the line rules


def _count(text: Column | str, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _line_passes(line: Column, rules: QualityRules) -> Column:
    """Whether a line reads as text: the punctuation, navigation and boilerplate rules.

    Words are counted only for lines that hold such marks at all.
    """
    def too_many(pattern: str, share: float) -> Column:
        return line.rlike(pattern) & (_count(line, pattern) > _count(line, WORD) * share)

    furniture = (F.length(line) <= rules.boilerplate_chars) & F.lower(line).rlike("|".join(BOILERPLATE))
    return ~(too_many(NOISY_WORD, rules.max_noisy) | too_many(MENU_MARK, rules.max_menu_marks) | furniture)


def _without_menus(text: Column, rules: QualityRules) -> Column:
    """``text`` without menus that have a line for each entry.

    The run of entries never gives one back, so its length doesn't matter to the matcher's stack.
    """
    return F.regexp_replace(text, rf"(?<![^\n])(?:{MENU_ENTRY}){{{rules.menu_entries},}}+", "")


def _with_measures(rows: DataFrame) -> DataFrame:
    """Counts over ``text``.

    For repeated words, the hashes of all three-word runs are sorted with their places,
    so that equal runs are neighbours.  The places of runs with an equal neighbour, in
    order, each cover three words less what the next one covers.
    """
    words = F.filter(F.split("text", f"{SPACE}+"), lambda w: w != "")
    runs = F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
                       lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    ordered = F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def has_twin(run: Column, i: Column) -> Column:
        return run["h"].eqNullSafe(F.get("ordered", i - 1)["h"]) | run["h"].eqNullSafe(F.get("ordered", i + 1)["h"])

    places = F.sort_array(F.transform(F.filter("ordered", has_twin), lambda run: run["i"]))
    covers = F.transform("places", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("places", i + 1) - p, F.lit(3))))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    return (rows.withColumn("words", words).withColumn("runs", runs)
            .withColumn("ordered", F.when(F.size("runs") > F.size(F.array_distinct("runs")), ordered))
            .withColumn("places", places).withColumn("lines", lines)
            .withColumn("n_words", F.size("words").cast("long"))
            .withColumn("word_chars", (F.length("text") - _count("text", SPACE)).cast("long"))
            .withColumn("n_symbols", _count("text", SYMBOLS).cast("long"))
            .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
            .withColumn("n_repeat_words", F.coalesce(F.aggregate(
                covers, F.lit(0), lambda total, n: total + n), F.lit(0)).cast("long"))
            .drop("words", "runs", "ordered", "places", "lines"))


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text") -> DataFrame:
    """Clean and judge every document.

    Returns a row per input row: ``row`` (the input's columns as one struct, so that no
    name can clash), clean_text (the lines that pass), n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, n_left (words in clean_text), base_failed (too short or
    too repetitive) and kept.

    A null or empty text has no words and is rejected as too short.  Equal rows get equal
    verdicts; an empty table gives an empty result.
    """
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    clean = F.array_join(F.filter(F.split(_without_menus(F.col("text"), rules), "\n"),
                                  lambda line: _line_passes(line, rules)), "\n")
    short = F.col("n_words") < rules.min_words
    repetitive = F.col("n_repeat_words") > F.col("n_words") * rules.max_repeated
    return (_with_measures(rows).withColumn("clean_text", clean)
            .withColumn("n_left", F.when(F.col("clean_text") == F.col("text"), F.col("n_words"))
                        .otherwise(_count("clean_text", WORD)))
            .withColumn("base_failed", short | repetitive)
            .withColumn("kept", ~F.col("base_failed") & (F.col("n_left") >= F.col("n_words") * rules.min_left))
            .drop("text"))


def cleaned_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The documents that pass, with their cleaned text: doc_id, text, lang, source and n_chars.

    The verdict picks entries of an array, since a filter would be moved below the measures
    it rests on, with a copy of their expressions for every use.
    """
    made = F.struct("row.doc_id", F.col("clean_text").alias("text"), "row.lang", "row.source",
                    F.length("clean_text").cast("long").alias("n_chars"))
    return judge_quality(docs, rules).select(F.inline(F.when(F.col("kept"), F.array(made))))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    judged = judge_quality(table(spark, folder, "documents"))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "n_left")
