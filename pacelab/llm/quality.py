"""Text quality by weak supervision, in DataFrame expressions only.

Simple rules vote for or against a text, or abstain. Expectation maximisation
over the counts of vote patterns estimates how often each rule is right about
good and about bad texts; the posterior probability then decides, so no single
rule has to pass.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacelab.session import materialize

ROUNDS = 12
LEAST_WORDS = 50
REPEATED_PERCENT = 50

#: Per rule: when it votes against a text, and when for it; otherwise it abstains.
RULES = {
    "length": (f"n_words < {LEAST_WORDS}", "n_words >= 100"),
    "word_length": ("word_chars < 2 * n_words OR word_chars > 15 * n_words", "word_chars <= 10 * n_words"),
    "symbols": ("10 * n_symbols > n_words", "50 * n_symbols <= n_words"),
    "letters": ("100 * n_letters < 80 * word_chars", "100 * n_letters >= 92 * word_chars"),
    "marked_lines": ("2 * n_marked_lines > n_lines", "5 * n_marked_lines <= n_lines"),
    "capitals": ("n_capitals * 100 > 30 * word_chars", "n_capitals * 100 <= 10 * word_chars"),
    "shouting": ("n_marks * 100 > 10 * n_words", "n_marks * 100 <= 2 * n_words"),
    "repeated_words": ("n_repeat_words * 100 > 30 * n_words", "n_repeat_words * 100 <= 10 * n_words"),
    "repeated_lines": ("n_dup_lines * 100 > 30 * n_lines", "n_dup_lines * 100 <= 10 * n_lines"),
}


def words(text: str = "text") -> Column:
    """The text's words: runs of anything but the six ASCII white-space characters."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x09-\x0D\x20]+"), lambda w: w != "")


def _left(pattern: str) -> Column:
    """How many characters stay when all runs of the pattern are taken out."""
    return F.length(F.regexp_replace("text", pattern, "")).cast("long")


def text_measures(documents: DataFrame) -> DataFrame:
    """Counts per document: words, characters, symbols, capitals, repeated lines and repeated words."""
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("words", words()).withColumn(
        "lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x09-\x0D\x20]"))
    )
    rows = rows.withColumn(
        "runs",
        F.expr(
            """CASE WHEN size(words) < 3 THEN array() ELSE transform(
                 array(words), w -> transform(sequence(0, size(w) - 3), i -> xxhash64(w[i], w[i + 1], w[i + 2]))
               )[0] END"""
        ),
    )
    # Equal runs stand side by side once sorted; most texts have none and skip this.
    repeated = F.expr(
        """CASE WHEN size(array_distinct(runs)) = size(runs) THEN 0L ELSE size(array_distinct(flatten(transform(
             transform(
               array(sort_array(transform(runs, (h, i) -> struct(h, i)))),
               s -> filter(s, (x, k) -> x.h <=> get(s, k - 1).h OR x.h <=> get(s, k + 1).h)
             )[0],
             x -> array(x.i, x.i + 1, x.i + 2)
           )))) END"""
    )
    return rows.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _left(r"[^#*$%&|<>]+").alias("n_symbols"),
        _left(r"[^\p{L}]+").alias("n_letters"),
        _left(r"[^\p{Lu}]+").alias("n_capitals"),
        _left(r"[^!]+").alias("n_marks"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(F.filter("lines", lambda line: line.rlike("[#*$%&|<>]"))).cast("long").alias("n_marked_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated.cast("long").alias("n_repeat_words"),
    )


def _posterior(good: float, rates: dict[str, tuple[float, float]]) -> Column:
    """The probability of a good text, given how often each rule votes for good and for bad texts.

    The log odds of every vote stand in one constant array, so that the plan stays
    small and the code which Spark generates is the same in every round.
    """
    odds = [x for a, b in rates.values() for x in (math.log((1 - a) / (1 - b)), 0.0, math.log(a / b))]
    odds = ", ".join(f"{x!r}D" for x in [*odds, math.log(good / (1 - good))])
    votes = " + ".join(f"odds[{3 * i + 1} + {rule}]" for i, rule in enumerate(rates))
    return F.expr(f"transform(array(array({odds})), odds -> 1 / (1 + exp(-(odds[{3 * len(rates)}] + {votes}))))[0]")


def estimate_rates(votes: DataFrame) -> Column:
    """Fit the rules' rates on all votes; returns the posterior as a column over the votes.

    Votes are counted by pattern first, so a round reads at most 3 ** rules rows.
    """
    patterns = materialize(votes.groupBy(*RULES).agg(F.count("*").alias("n")), "vote-patterns")
    counts = [F.sum("part"), *(F.sum(F.expr(f"if({r} {vote}, part, 0D)")) for r in RULES for vote in ("!= 0", "= -1"))]
    everything = [x or 0 for x in patterns.withColumn("part", F.col("n").cast("double")).agg(*counts).first()]
    good, rates = 0.8, dict.fromkeys(RULES, (0.95, 0.5))
    for _ in range(ROUNDS):
        shared = patterns.withColumn("part", F.col("n") * _posterior(good, rates))
        in_good = [x or 0 for x in shared.agg(*counts).first()]
        in_bad = [max(x - y, 0) for x, y in zip(everything, in_good)]
        good = (in_good[0] + 8) / (everything[0] + 10)
        # One vote each way is added, so a rule that never errs keeps finite odds.
        for i, rule in enumerate(RULES):
            voted, against = 1 + 2 * i, 2 + 2 * i
            rates[rule] = (
                1 - (in_good[against] + 1) / (in_good[voted] + 20),
                1 - (in_bad[against] + 1) / (in_bad[voted] + 2),
            )
    return _posterior(good, rates)


def quality_verdicts(documents: DataFrame) -> DataFrame:
    """Judge every text by voting rules whose accuracies are estimated from the same texts.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    the counts of ``text_measures``, one vote per rule (1 for, -1 against, 0
    abstains), ``base_failed`` (under 50 words, or over half of them in repeated
    three-word runs), ``quality`` (posterior probability) and ``kept``. A null or
    empty text has zero counts and fails; an empty table gives an empty result.
    """
    votes = text_measures(documents).withColumns(
        {rule: F.expr(f"CASE WHEN {bad} THEN -1 WHEN {ok} THEN 1 ELSE 0 END") for rule, (bad, ok) in RULES.items()}
    )
    votes = materialize(votes, "votes")
    failed = F.expr(f"n_words < {LEAST_WORDS} OR 100 * n_repeat_words > {REPEATED_PERCENT} * n_words")
    judged = votes.withColumn("base_failed", failed).withColumn("quality", estimate_rates(votes))
    return judged.withColumn("kept", F.expr("NOT base_failed AND quality >= 0.5"))
