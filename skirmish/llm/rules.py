"""Quality rules with statistically guaranteed cutoffs, implemented with built-in DataFrame functions only.

Each rule rejects a text if a ratio, such as its fraction of symbols, exceeds a cutoff. Cutoffs are
calibrated per stratum on labelled documents, as in Angelopoulos et al., "Learn then test" (2021). A cutoff
is *certified* if an exact binomial test rejects the hypothesis that its false rejection rate exceeds the
rule's share of the allowed rate. The significance level is split across all rules and strata (Bonferroni).
A rule's cutoffs are tested in a fixed sequence from the most lenient, which needs no further correction.
All certified cutoffs are therefore valid simultaneously, so the one that best separates the labels can be used.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    ceil,
    coalesce,
    concat_ws,
    create_map,
    exp,
    explode,
    factorial,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from skirmish.scratch import store

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
RULES = ("symbols", "capitals", "dup_lines", "repeats")
GRID_STEPS = 200

_SPACE = r"\x20\x09-\x0D"
_SYMBOLS = "#*$%&|<>"
_TAIL_TERMS = 4096


def compute_text_metrics(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return `doc_id`, `stratum`, the counts used by the rules, and `base_failed` for each document.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_symbols` those in
    `#*$%&|<>` and `n_capitals` the uppercase letters. `n_lines` counts non-blank lines, and `n_dup_lines` those
    that duplicate an earlier line. `n_repeat_words` counts words in a trigram that occurs more than once in
    the text. A text fails the base rules if it has fewer than 50 words or more than half are repeat words.

    Null text has no words. Each row is processed independently, and other columns are ignored.
    """
    text = coalesce(F.col("text").cast("string"), lit(""))
    tokenized = docs.select(
        "doc_id",
        F.col(stratum).alias("stratum"),
        array_remove(split(text, f"[{_SPACE}]+"), "").alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]")).alias(
            "lines"
        ),
    )
    features = tokenized.withColumns(
        {"letters": concat_ws("", "words"), "windows": _sorted_windows(F.col("words"))}
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length("letters"),
        "n_symbols": regexp_count("letters", lit(f"[{_SYMBOLS}]")),
        "n_capitals": regexp_count("letters", lit(r"\p{Lu}")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_covered_words(F.col("repeated")),
    }
    metrics = features.withColumn(
        "repeated", _repeated_starts(F.col("windows"))
    ).select(
        "doc_id",
        "stratum",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def calibrate_rules(
    metrics: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.1,
    alpha: float = 0.1,
) -> DataFrame:
    """Return cutoffs per `stratum`, with one column per rule that is null where the rule is disabled.

    With probability `1 - alpha`, in every stratum the rules together reject at most
    `max_false_rejection` of the good documents that pass the base rules. `labels` has a `quality` of 0 or
    1 for a random holdout of ids. A rule is disabled if there are too few labels to certify it, or if it
    would not help. Null labels are ignored, and an id with any good label is good. Null is its own stratum.
    Rows with the same id in a stratum count as one trial, which a rule fails if it rejects any of them.
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("quality").cast("int")).alias("good"))
        .dropna()
    )
    max_steps = create_map(
        *(
            col
            for rule, step in _grid_steps().items()
            for col in (lit(rule), F.max(step))
        )
    )
    labelled = metrics.filter(~F.col("base_failed")).join(doc_labels, "doc_id")
    holdout = labelled.groupBy("doc_id", "stratum", "good").agg(
        max_steps.alias("steps")
    )
    histogram = store(
        holdout.select("stratum", "good", explode("steps").alias("rule", "step"))
        .groupBy("stratum", "rule", "step")
        .agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad"))
    ).rows
    n_tests = max(histogram.select("stratum", "rule").distinct().count(), 1)

    # Each window partition has at most one row per grid step, regardless of stratum size.
    rule_window = Window.partitionBy("stratum", "rule")
    higher_steps = rule_window.orderBy("step").rowsBetween(1, Window.unboundedFollowing)
    candidates = histogram.select(
        "stratum",
        "rule",
        (
            floor((F.col("step") + F.min("step").over(higher_steps)) / 2) / GRID_STEPS
        ).alias("cutoff"),
        F.sum("good").over(rule_window).alias("n_good"),
        F.sum("good").over(higher_steps).alias("wronged"),
        (F.sum("bad").over(higher_steps) - F.sum("good").over(higher_steps)).alias(
            "gain"
        ),
    )
    p_value = binomial_tail(
        F.col("wronged"), F.col("n_good"), max_false_rejection / len(RULES)
    )
    certified = candidates.filter(F.col("gain") > 0).filter(p_value <= alpha / n_tests)
    best_cutoffs = (
        F.max(when(F.col("rule") == rule, struct("gain", "cutoff")))["cutoff"].alias(
            rule
        )
        for rule in RULES
    )
    return certified.groupBy("stratum").agg(*best_cutoffs)


def apply_rules(metrics: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add `failed_rules` to `metrics`, and a `kept` flag for rows that pass both calibrated and base rules.

    A ratio equal to its cutoff passes. Only the base rules apply to a stratum without cutoffs.
    """
    cutoff_lookup = store(
        cutoffs.select(struct("stratum", *RULES).alias("limits"))
    ).lookup
    joined = metrics.drop("limits").join(
        cutoff_lookup, F.col("stratum").eqNullSafe(F.col("limits.stratum")), "left"
    )
    violations = [
        when(step / GRID_STEPS > F.col("limits")[rule], rule)
        for rule, step in _grid_steps().items()
    ]
    results = joined.withColumn("failed_rules", array_compact(array(*violations))).drop(
        "limits"
    )
    return results.withColumn(
        "kept", ~F.col("base_failed") & (size("failed_rules") == 0)
    )


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Return the probability of at most `k` successes in `n` trials if `k` is below the mean, otherwise 1.

    Terms are summed from `k` downwards. After 4,096 terms, a geometric series upper-bounds the remainder.
    """

    def accumulate_term(acc: Column, successes: Column) -> Column:
        term = acc["term"] * successes * (1 - p) / ((n - successes + 1) * p)
        return struct(term.alias("term"), (acc["total"] + acc["term"]).alias("total"))

    log_pmf = (
        _log_factorial(n)
        - _log_factorial(k)
        - _log_factorial(n - k)
        + k * math.log(p)
        + (n - k) * math.log1p(-p)
    )
    total = aggregate(
        sequence(k, greatest(k - _TAIL_TERMS, lit(0))),
        struct(lit(1.0).alias("term"), lit(0.0).alias("total")),
        accumulate_term,
        lambda acc: acc["total"] + acc["term"] / (1 - k * (1 - p) / ((n - k + 1) * p)),
    )
    return when(k < n * p, exp(log_pmf) * total).otherwise(1.0)


def _log_factorial(n: Column) -> Column:
    """Compute log(n!) exactly up to n = 20, and to twelve digits with Stirling's series above that."""
    x = greatest(n.cast("double"), lit(1.0))
    series = (
        x * log(x)
        - x
        + log(2 * math.pi * x) / 2
        + 1 / (12 * x)
        - 1 / (360 * x**3)
        + 1 / (1260 * x**5)
    )
    return when(n <= 20, log(factorial(n.cast("int")))).otherwise(series)


def _grid_steps() -> dict[str, Column]:
    """Return each rule's ratio, rounded up to a grid step."""
    ratio_cols = [
        ("n_symbols", "word_chars"),
        ("n_capitals", "word_chars"),
        ("n_dup_lines", "n_lines"),
        ("n_repeat_words", "n_words"),
    ]
    return {
        rule: ceil(GRID_STEPS * F.col(num) / greatest(denom, lit(1)))
        for rule, (num, denom) in zip(RULES, ratio_cols)
    }


def _sorted_windows(words: Column) -> Column:
    """Return the `hash` and `start` of each word trigram, sorted so that duplicates are adjacent."""

    def hash_trigram(word: Column, start: Column) -> Column:
        return struct(
            xxhash64(word, words[start + 1], words[start + 2]).alias("hash"),
            start.alias("start"),
        )

    return sort_array(
        transform(F.slice(words, 1, greatest(size(words) - 2, lit(0))), hash_trigram)
    )


def _repeated_starts(trigrams: Column) -> Column:
    def is_duplicate(trigram: Column, i: Column) -> Column:
        return (trigram["hash"] == get(trigrams, i - 1)["hash"]) | (
            trigram["hash"] == get(trigrams, i + 1)["hash"]
        )

    return sort_array(F.filter(trigrams, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the trigrams at `starts`, which must be in ascending order."""
    word_counts = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(3))
    )
    return aggregate(word_counts, lit(0), lambda acc, count: acc + count)
