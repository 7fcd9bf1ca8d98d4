"""Statistics of a text's surface, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm.columns import let, whole_text, words

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8


def count_of(text: Column, characters: str) -> Column:
    """How many characters of the text belong to a class such as ``!`` or ``a-z``."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long")


def repeated_words(text_words: Column, window: int = WINDOW_WORDS) -> Column:
    """Words inside windows of ``window`` words that occur twice or more in the text, first occurrences included."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
        again = let(
            placed,
            lambda p: F.filter(
                p, lambda x, i: x["h"].eqNullSafe(F.get(p, i - 1)["h"]) | x["h"].eqNullSafe(F.get(p, i + 1)["h"])
            ),
        )
        starts = F.sort_array(F.transform(again, lambda x: x["at"].cast("long")))
        return F.aggregate(
            starts,
            F.struct(F.lit(-window).cast("long").alias("last"), F.lit(0).cast("long").alias("total")),
            lambda so_far, at: F.struct(
                at.alias("last"), (so_far["total"] + F.least(F.lit(window), at - so_far["last"])).alias("total")
            ),
            lambda so_far: so_far["total"],
        )

    def hashed(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(w) - (window - 1)), lambda i: F.xxhash64(F.slice(w, i, window)))

    def count(w: Column) -> Column:
        return let(hashed(w), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0)))

    return let(text_words, lambda w: F.when(F.size(w) > window, count(w)).otherwise(F.lit(0))).cast("long")


def statistics(docs: DataFrame, carry: str = "doc_id") -> DataFrame:
    """The column ``carry`` with the statistics of each whole text; a null text counts as empty.

    Counts: n_words, word_chars (code points in words), n_symbols, n_dup_lines,
    n_repeat_words, n_exclaims and n_distinct words.
    """
    split = docs.select(carry, whole_text().alias("text"), words(whole_text()).alias("words"))
    return split.select(
        carry,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count_of(F.col("text"), SYMBOLS).alias("n_symbols"),
        repeated_lines(F.col("text")).alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        count_of(F.col("text"), "!").alias("n_exclaims"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct"),
    )
