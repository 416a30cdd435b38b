"""Line-first cleaning: drop bad lines, then documents that lose too much text.

Every line is tested for punctuation, navigation and boilerplate on its own.
Lines that fail are removed, and a document goes only if too much of its text
went with them, or if it is too short or repeats itself too much as a whole.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Word separators: space and the ASCII controls from tab to carriage return.
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"

# Phrases of page furniture and legal notices, in the languages that web text mostly has.
BOILERPLATE = (
    "all rights reserved", "cookie policy", "enable javascript", "javascript is disabled", "lorem ipsum",
    "privacy policy", "subscribe to our newsletter", "terms of service", "terms of use", "we use cookies",
    "alle rechte vorbehalten", "tous droits réservés", "todos los derechos reservados",
)
NAVIGATION = r"^\s*(?:home|menu|log ?in|sign (?:in|up)|next|previous|back to top|read more|share|contact(?: us)?|search)\s*$"

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
# Share of a document's non-space characters that may go with its bad lines.
MAX_LOST = 0.5


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def text_words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def text_lines(text: Column) -> Column:
    """The lines of a text that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def word_chars(text: Column) -> Column:
    return F.char_length(F.regexp_replace(text, SPACE, ""))


def symbol_count(text: Column) -> Column:
    return F.char_length(text) - F.char_length(F.regexp_replace(text, SYMBOLS, ""))


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in windows of ``window`` words that occur more than once.

    Windows are compared by a 64-bit hash. Only texts with a repeated window pay
    for finding its places: windows are sorted by hash, so equal ones are
    neighbours, and each place covers the words up to the next one, at most ``window``.
    """

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))

        def repeated(s: Column) -> Column:
            same = lambda x, j: F.coalesce(F.get(s, j)["h"] == x["h"], F.lit(False))
            return F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1))

        places = F.sort_array(F.transform(_let(placed, repeated), lambda x: x["at"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last"))
        return F.aggregate(
            places,
            start,
            lambda acc, at: F.struct((acc["n"] + F.least(F.lit(window), at - acc["last"])).alias("n"), at.alias("last")),
            lambda acc: acc["n"],
        )

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - window)
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(window))))

    def count(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(covered(found))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= window, 0).otherwise(_let(_let(hashes, windows), count))


def bad_line(line: Column) -> Column:
    """Whether a line fails a rule; an empty line fails none."""
    lower, chars = F.lower(line), F.char_length(line)
    boilerplate = reduce(or_, (lower.contains(phrase) for phrase in BOILERPLATE))
    separators = chars - F.char_length(F.replace(F.replace(line, F.lit("|")), F.lit("»")))
    navigation = lower.rlike(NAVIGATION) | (separators >= 3)
    # Prose has an ASCII mark or digit in some 25 characters; the allowance of three is for short lines.
    marks = chars - F.char_length(F.regexp_replace(line, r"[!-@\[-`{-~]+", ""))
    return boilerplate | navigation | ((marks - 3) * 8 > chars)


def clean_text(text: Column) -> Column:
    """The text without its bad lines."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda line: ~bad_line(line)), "\n")


def score_documents(docs: DataFrame, max_lost: float = MAX_LOST) -> DataFrame:
    """One row per document: doc_id, the rules' counts, cleaned (text), base_failed and kept.

    A null text counts as empty, has no words and is rejected. Rows with null or
    repeated ids are judged on their own, and other columns are ignored.
    """
    text = F.col("text")
    counts = {
        "words": _let(text_words(text), lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("repeated"))),
        "word_chars": word_chars(text).cast("long"),
        "n_symbols": symbol_count(text).cast("long"),
        "n_dup_lines": _let(text_lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "cleaned": clean_text(text),
    }
    # Generating the one-row array computes each expensive column once, although the rules below use several twice.
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", F.inline(F.array(F.struct(*(c.alias(n) for n, c in counts.items()))))
    )
    n_words, n_repeat_words = F.col("words.n").cast("long"), F.col("words.repeated").cast("long")
    failed = (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)
    return found.select(
        "doc_id",
        n_words.alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        n_repeat_words.alias("n_repeat_words"),
        failed.alias("base_failed"),
        (~failed & (word_chars(F.col("cleaned")) >= (1 - max_lost) * F.col("word_chars"))).alias("kept"),
        "cleaned",
    )


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and verdicts for all stored documents."""
    return score_documents(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("cleaned")
