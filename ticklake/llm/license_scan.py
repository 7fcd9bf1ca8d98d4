"""Finding license notices by an exact set-similarity join.

A notice is found where a run of consecutive words, half as long again as the
notice, holds at least ``CONTAINMENT`` of its distinct words; line breaks don't
matter.  The blocks of the join are overlapping runs, long enough that each such
run lies within one of them.  Words are ordered by their frequency in the
corpus, rarest first, so a matching block must share one of the notice's first
few words (prefix filter), have enough words left at all (length filter) and
enough of them after the shared one (positional filter).  In the pairs that pass,
the notice is compared with every run of the block.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm.columns import ascii_lower, let, stored, whole_text

#: Phrases that state a license or a reservation by themselves.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: License notices by label, as they are commonly written.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("gpl-3.0", "this work is licensed under the gnu general public license version 3"),
    ("lgpl", "licensed under the gnu lesser general public license"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl-2.0", "subject to the terms of the mozilla public license version 2 0"),
    ("public-domain", "this work has been dedicated to the public domain"),
]
CONTAINMENT = 0.9
#: Length of the run of words that may hold a notice, in lengths of the notice.
SPREAD = 1.5
#: Between words: ASCII other than digits and letters.
GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def license_words(text: Column) -> Column:
    """Lower-cased words of ASCII letters, digits and all characters beyond ASCII."""
    spaced = F.btrim(F.regexp_replace(text, GAPS, " "))
    return F.when(spaced == "", F.array().cast("array<string>")).otherwise(F.split(ascii_lower(spaced), " "))


def phrase_places(text_words: Column, phrase: str) -> Column:
    """Where the phrase's words stand consecutively, counting words from 0."""
    wanted = [F.lit(word) for word in phrase.split()]
    starts = F.sequence(F.lit(0), F.size(text_words) - len(wanted))
    found = F.filter(starts, lambda at: F.slice(text_words, at + 1, len(wanted)) == F.array(*wanted))
    possible = F.size(text_words) >= len(wanted)
    for word in wanted:
        possible = possible & F.array_contains(text_words, word)
    return F.when(possible, found).otherwise(F.array().cast("array<int>"))


def notice_prefixes(blocks: DataFrame, notices: list[tuple[str, str]], containment: float) -> tuple[list[str], DataFrame]:
    """The notices' words from the rarest in the corpus on, and each notice's prefix with its filters' bounds."""
    universe = {word for _, notice in notices for word in notice.split()}
    counted = blocks.select(F.explode(F.array_distinct("words")).alias("word")).where(F.col("word").isin(*universe)).groupBy("word").count()
    seen = {row["word"]: row["count"] for row in counted.collect()}
    ordered = sorted(universe, key=lambda word: (seen.get(word, 0), word))
    rows = []
    for label, notice in notices:
        mine = [word for word in ordered if word in notice.split()]
        need = least_shared(notice, containment)
        rows += [(label, mine, need, run_length(notice), word, at) for at, word in enumerate(mine[: len(mine) - need + 1])]
    schema = "label string, notice_words array<string>, need int, run int, word string, notice_at int"
    return ordered, blocks.sparkSession.createDataFrame(rows, schema)


def least_shared(notice: str, containment: float) -> int:
    """How many distinct words of the notice a block must hold."""
    return ceil(containment * len(set(notice.split())) - 1e-9)


def run_length(notice: str) -> int:
    """How many consecutive words may hold the notice."""
    return ceil(SPREAD * len(notice.split()))


def may_match(block: Column) -> Column:
    """Whether a block of words holds enough of any notice's words, wherever they stand in it."""
    universe = F.array(*[F.lit(word) for word in sorted({word for _, notice in NOTICES for word in notice.split()})])

    def enough(known: Column) -> Column:
        found = F.lit(False)
        for _, notice in NOTICES:
            shared = F.array_intersect(known, F.array(*[F.lit(word) for word in sorted(set(notice.split()))]))
            found = found | (F.size(shared) >= least_shared(notice, CONTAINMENT))
        return (F.size(known) >= min(least_shared(notice, CONTAINMENT) for _, notice in NOTICES)) & found

    return let(F.array_intersect(universe, block), enough)


def similar_blocks(
    blocks: DataFrame, notices: list[tuple[str, str]] = NOTICES, containment: float = CONTAINMENT
) -> DataFrame:
    """Every pair of a block and a notice that reaches the containment in a run of the block, with its highest value.

    ``blocks`` has an id column ``row`` and ``words``, the block's words in order.  The notices are a short list held in
    code, so their prefixes are broadcast.  Returns row, label and containment;
    a pair that shares several words of the prefix comes once for each.
    """
    ordered, prefixes = notice_prefixes(blocks, notices, containment)
    sorted_blocks = blocks.select("row", "words", F.array_intersect(F.array(*map(F.lit, ordered)), F.col("words")).alias("known"))
    keyed = sorted_blocks.select("row", "words", "known", F.posexplode("known").alias("at", "word"))
    # Up to the shared word at most the smaller number of words before it is common, after it likewise.
    possible = F.least("at", "notice_at") + F.least(
        F.size("known") - F.col("at"), F.size("notice_words") - F.col("notice_at")
    )
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - F.col("run") + 1))
    in_runs = F.transform(starts, lambda at: F.size(F.array_intersect("notice_words", F.slice("words", at, F.col("run")))))
    return (
        keyed.join(F.broadcast(prefixes), "word")
        .where((F.size("known") >= F.col("need")) & (possible >= F.col("need")))
        .withColumn("shared", F.array_max(in_runs))
        .where("shared >= need")
        .select("row", "label", (F.col("shared") / F.size("notice_words")).alias("containment"))
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License phrases and notices in every whole text.

    Returns doc_id, n_words, n_base (places of a phrase), first_word and
    last_word (their smallest and largest start, null without any),
    base_labels, labels (with those of similar notices), and score, the highest
    containment found; a phrase counts as 1.  Null and empty texts have no
    words.  Repeated rows are scanned and reported each.
    """
    longest = max(run_length(notice) for _, notice in NOTICES)

    def scan(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(w)), F.lit(longest))
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            *[phrase_places(w, phrase).alias(label) for phrase, label in PHRASES.items()],
            F.filter(F.transform(starts, lambda at: F.slice(w, at, 2 * longest)), may_match).alias("blocks"),
        )

    scanned = stored(
        docs.select("doc_id", F.monotonically_increasing_id().alias("row"), let(license_words(whole_text()), scan).alias("found")).select(
            "doc_id", "row", "found.*"
        )
    )
    similar = similar_blocks(scanned.select("row", F.explode("blocks").alias("words")))
    notices = similar.groupBy("row").agg(F.collect_set("label").alias("similar"), F.max("containment").alias("containment"))

    base = F.array_compact(F.array(*[F.when(F.size(F.col(f"`{label}`")) > 0, F.lit(label)) for label in PHRASES.values()]))
    places = F.concat(*[F.col(f"`{label}`") for label in PHRASES.values()])
    no_labels = F.array().cast("array<string>")
    return (
        scanned.join(notices, "row", "left")
        .withColumn("base", base)
        .select(
            "doc_id",
            "n_words",
            F.size(places).cast("long").alias("n_base"),
            F.array_min(places).cast("long").alias("first_word"),
            F.array_max(places).cast("long").alias("last_word"),
            F.array_join(F.array_sort("base"), ",").alias("base_labels"),
            F.array_join(F.array_sort(F.array_union("base", F.coalesce("similar", no_labels))), ",").alias("labels"),
            F.when(F.size("base") > 0, F.lit(1.0)).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
        )
    )
