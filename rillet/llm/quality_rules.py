"""Quality rules: a decision list learned from labelled documents.

Every document gets word, symbol, line and repetition statistics.  Sequential
covering turns labelled statistics into an ordered list of rules, each a
conjunction of thresholds ("symbols_per_word >= 0.8 and mean_word_chars < 9"),
and the list becomes one ``when`` expression.  All documents are measured and
judged by Spark expressions; only the fit, on a bounded sample of labelled
statistics, happens in the driver.

Two fixed limits come first: texts under 50 words, and texts with more than
half of their words in repeated three-word windows, are always rejected.

Defined results for odd input: a null or empty text has no words and is
rejected; repeated rows are judged alike; without labels of both classes no
rule is learned and the fixed limits alone decide.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm import text_stats
from rillet.llm.tables import with_results

#: Statistics that rules may test, each a ratio of two counts.
FEATURES = {
    "mean_word_chars": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_lines_per_word": ("n_dup_lines", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
}


@dataclass(frozen=True)
class Condition:
    feature: str
    at_least: bool
    threshold: float

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        values = rows[self.feature]
        return values >= self.threshold if self.at_least else values < self.threshold

    def column(self, ratios: dict[str, Column]) -> Column:
        value = ratios[self.feature]
        return value >= self.threshold if self.at_least else value < self.threshold


Rule = tuple[Condition, ...]


def text_counts(text: Column) -> dict[str, Column]:
    """The counted statistics of whole texts, all long; zero for null."""
    return {"n_words": text_stats.word_count(text),
            "word_chars": F.coalesce(F.length(text), F.lit(0)) - text_stats.matches(text, r"[\x20\x09-\x0D]"),
            "n_symbols": text_stats.matches(text, r"[#*$%&|<>]"),
            "n_dup_lines": text_stats.repeated_lines(text),
            "n_repeat_words": text_stats.words_in_repeated_windows(text_stats.words(text)),
            "n_upper": text_stats.matches(text, r"\p{Lu}"),
            "n_marks": text_stats.matches(text, r"[!?]")}


def _ratios(counts: dict[str, Column]) -> dict[str, Column]:
    return {name: F.coalesce(F.try_divide(counts[a], counts[b]), F.lit(0.0)) for name, (a, b) in FEATURES.items()}


def _covers(rule: Rule, rows: dict[str, np.ndarray], size: int) -> np.ndarray:
    return reduce(np.logical_and, (c.holds(rows) for c in rule), np.ones(size, bool))


def _grow(rows: dict[str, np.ndarray], bad: np.ndarray, inside: np.ndarray, most: int) -> Rule:
    """Add the threshold with the largest information gain until no good row is left inside."""
    rule: list[Condition] = []
    while len(rule) < most and (~bad & inside).any():
        share = np.log2((bad & inside).sum() / inside.sum())
        best, chosen = 1e-9, None
        for name, values in rows.items():
            order = np.argsort(values[inside], kind="stable")
            ranked, hit = values[inside][order], bad[inside][order]
            cut = np.flatnonzero(ranked[1:] > ranked[:-1]) + 1
            below = np.cumsum(hit)[cut - 1]
            for at_least, p, n in ((False, below, cut), (True, hit.sum() - below, len(hit) - cut)):
                if len(cut):
                    gain = np.where(p > 0, p * (np.log2(np.maximum(p, 1) / n) - share), 0)
                    k = int(np.argmax(gain))
                    if gain[k] > best:
                        best = gain[k]
                        chosen = Condition(name, at_least, float((ranked[cut[k]] + ranked[cut[k] - 1]) / 2))
        if chosen is None:
            break
        rule.append(chosen)
        inside = inside & chosen.holds(rows)
    return tuple(rule)


def learn_rules(rows: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.95, least: int = 5,
                most_conditions: int = 4, most_rules: int = 24) -> list[Rule]:
    """Sequential covering: rules for bad rows, best first.

    Each rule grows on two thirds of the rows still uncovered and is pruned on
    the other third, dropping last conditions while that does not lower its
    worth there.  A rule stays if at least ``precision`` of all rows it
    covers, and of those it was not grown on, are bad, and it covers ``least``
    bad rows; the first that doesn't ends the list.
    """
    size = len(bad)
    growing = np.arange(size) % 3 != 0
    left, rules = np.ones(size, bool), []
    while len(rules) < most_rules and (bad & left & growing).sum() >= least:
        rule = _grow(rows, bad, left & growing, most_conditions)

        def worth(candidate: Rule) -> float:
            inside = _covers(candidate, rows, size) & left & ~growing
            return ((bad & inside).sum() - (~bad & inside).sum()) / max(1, inside.sum())

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        inside = _covers(rule, rows, size) & left
        unseen = inside & ~growing
        if (not rule or (bad & inside).sum() < least or bad[inside].mean() < precision
                or (unseen.any() and bad[unseen].mean() < precision)):
            break
        rules.append(rule)
        left &= ~inside
    return rules


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality",
        sample_rows: int = 8000) -> list[Rule]:
    """Learn rules from documents labelled 0 (bad) or 1 (good).

    The fit uses at most ``sample_rows`` labelled keys, those with the smallest
    hashes: a fixed, random choice that a broadcast can carry.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
              .groupBy(F.col(key).alias("_key")).agg(F.min(label).alias("_label"))
              .orderBy(F.xxhash64("_key"), "_key").limit(sample_rows))
    joined = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_key")
    measured = joined.select("_key", "_label", *[c.alias(n) for n, c in text_counts(F.col("_text")).items()])
    ratios = _ratios({name: F.col(name) for name in measured.columns})
    rows = measured.where(~base_failed(measured["n_words"], measured["n_repeat_words"])).select(
        "_key", "_label", *[c.alias(n) for n, c in ratios.items()]).collect()
    rows.sort(key=lambda row: tuple(row))
    return learn_rules({name: np.array([row[name] for row in rows], float) for name in FEATURES},
                       np.array([row["_label"] == 0 for row in rows], bool))


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < 50) | (100 * n_repeat_words > 50 * n_words)


def judge(docs: DataFrame, rules: list[Rule], text: str = "text") -> DataFrame:
    """Add the counts, ``base_failed``, ``rule`` (number of the first rule that rejects, else null) and ``kept``."""
    counted = with_results(docs, text_counts(F.col(f"`{text}`")))
    counts = {name: F.col(name) for name in text_counts(F.lit(""))}
    ratios = _ratios(counts)
    first = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        first = F.when(reduce(Column.__and__, (c.column(ratios) for c in rule)), F.lit(number)).otherwise(first)
    failed = base_failed(counts["n_words"], counts["n_repeat_words"])
    return with_results(counted, {"base_failed": failed, "rule": first, "kept": ~failed & first.isNull()})
