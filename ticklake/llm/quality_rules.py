"""Quality rules learned from labelled documents.

Sequential covering builds an ordered list of rules that describe bad
documents.  A rule is a conjunction of thresholds on text statistics.  It is
grown condition by condition on two thirds of the labelled rows, pruned on
the other third, and kept only if it is precise there; the rows it covers are
then set aside and the next rule is grown.  The list becomes one ordered Spark
conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm.columns import whole_row
from ticklake.llm.text_statistics import statistics

#: The features that rules may test, as expressions over the statistics.
FEATURES = {
    "words": "cast(n_words as double)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "exclaims_per_word": "n_exclaims / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "vocabulary_growth": "ln(greatest(n_distinct, 1)) / ln(greatest(n_words, 2))",
    "repeated_lines": "cast(n_dup_lines as double)",
}
#: At most this many labelled documents train the rules; with more, those with the smallest hashes do.
MOST_LABELLED = 20_000
MOST_CONDITIONS = 3
MOST_RULES = 12
THRESHOLDS = 256
#: A rule must be right this often on rows that did not grow it.
LEAST_PRECISION = 0.98
FEWEST_COVERED = 3

#: Labelled documents by column: the features, bad and part.
Rows = dict[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, rows: Rows) -> np.ndarray:
        return (rows[self.feature] > self.threshold) == self.above

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _where(rows: Rows, chosen: np.ndarray) -> Rows:
    return {name: values[chosen] for name, values in rows.items()}


def _covers(rule: Rule, rows: Rows) -> np.ndarray:
    return np.all([condition.holds(rows) for condition in rule], axis=0)


def _precision(rule: Rule, rows: Rows) -> float:
    """Share of bad rows among those covered, drawn slightly towards one half."""
    covered = rows["bad"][_covers(rule, rows)]
    return (covered.sum() + 0.1) / (len(covered) + 0.2)


def _candidates(rows: Rows) -> list[Condition]:
    found = []
    for feature in FEATURES:
        values = np.unique(rows[feature])
        cuts = (values[1:] + values[:-1]) / 2
        cuts = cuts[:: max(1, len(cuts) // THRESHOLDS)]
        found += [Condition(feature, above, float(cut)) for cut in cuts for above in (True, False)]
    return found


def _gain(condition: Condition, rows: Rows) -> float:
    """How much purer the bad rows are under the condition, times how many it keeps."""
    covered = rows["bad"][condition.holds(rows)]
    hits = covered.sum()
    return float(hits * (np.log2(hits / len(covered)) - np.log2(rows["bad"].mean()))) if hits else 0.0


def _grow(rows: Rows) -> Rule:
    """Adds the condition with the largest gain until only bad rows are covered."""
    rule: Rule = ()
    while len(rule) < MOST_CONDITIONS and not rows["bad"].all():
        gain, best = max(((_gain(c, rows), c) for c in _candidates(rows)), key=lambda x: x[0], default=(0.0, None))
        if best is None or gain <= 0:
            break
        rule += (best,)
        rows = _where(rows, best.holds(rows))
    return rule


def _prune(rule: Rule, held: Rows, rows: Rows) -> Rule:
    """The shortest beginning of the rule that is precise on all rows and as precise as any on the held ones."""
    starts = [rule[: n + 1] for n in range(len(rule))]
    precise = [start for start in starts if _precision(start, rows) >= LEAST_PRECISION]
    return max(precise, key=lambda start: _precision(start, held), default=())


def learn_rules(rows: Rows) -> list[Rule]:
    """An ordered decision list for bad documents.

    ``rows`` holds an array for each feature, ``bad``, and ``part`` (0 to 2;
    part 2 prunes).  Without rows, or without bad ones, the list is empty.
    """
    rules: list[Rule] = []
    while len(rules) < MOST_RULES and rows["bad"][rows["part"] != 2].any():
        grown = _where(rows, rows["part"] != 2)
        rule = _prune(_grow(grown), _where(rows, rows["part"] == 2), rows)
        if not rule or _covers(rule, grown).sum() < FEWEST_COVERED:
            break
        rules.append(rule)
        rows = _where(rows, ~_covers(rule, rows))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """True for documents that no rule rejects, tried in order."""
    chain = None
    for rule in rules:
        test = F.lit(True)
        for condition in rule:
            test = test & condition.column()
        chain = F.when(test, F.lit(False)) if chain is None else chain.when(test, F.lit(False))
    return F.lit(True) if chain is None else chain.otherwise(F.lit(True))


def labelled_rows(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> Rows:
    """Features of at most ``most`` labelled documents; those without a quality label or without words are left out."""
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = statistics(texts).where("n_words > 0").join(F.broadcast(chosen), "doc_id").select(
        *[F.expr(value).alias(name) for name, value in FEATURES.items()],
        (F.col("quality") == 0).cast("int").alias("bad"),
        F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(3)).alias("part"),
    )
    found = rows.collect()
    return {name: np.array([row[name] for row in found], float if name in FEATURES else int) for name in rows.columns}


def repeats_itself() -> Column:
    """Whether over 30 % of a text's words are in repeated windows."""
    return 100 * F.col("n_repeat_words") > 30 * F.col("n_words")


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The statistics of every document, base_failed and kept.

    base_failed: fewer than 20 words, or over 30 % of them in repeated windows.
    kept is false if base_failed, else the verdict of the learned rules.  Null
    and empty texts have no words and fail.  Repeated rows are judged each.
    """
    rules = learn_rules(labelled_rows(docs, labels))
    failed = (F.col("n_words") < 20) | repeats_itself()
    return statistics(docs).withColumn("base_failed", failed).withColumn("kept", ~failed & verdict(rules))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the rules keep and that don't repeat themselves, with all their columns.

    Short documents stay unless a rule rejects them.
    """
    rules = learn_rules(labelled_rows(docs, labels))
    whole = docs.select("text", whole_row(docs).alias("row"))
    return statistics(whole, carry="row").where(~repeats_itself() & verdict(rules)).select("row.*")
