"""Tests for text quality metrics and the false rejection bounds of calibrated thresholds."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import avg, col, explode, lit, sequence

from skirmish.llm import rules
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    prose,
    with_conflicting_columns,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_counts(text: str) -> tuple:
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for j in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def make_metrics_df(spark, rows):
    """Build metrics and labels DataFrames from (stratum, symbols per 1,000 characters, label) tuples."""
    df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id long, stratum string, n_symbols long, quality int",
    )
    fixed = {
        "word_chars": 1000,
        "n_words": 200,
        "n_lines": 1,
        "n_capitals": 0,
        "n_dup_lines": 0,
        "n_repeat_words": 0,
    }
    metrics_df = df.drop("quality").withColumns(
        {name: lit(value) for name, value in fixed.items()}
    )
    return metrics_df.withColumn("base_failed", lit(False)), df.select(
        "doc_id", "quality"
    )


def test_text_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x\n \n \nx\nx\r\nx \n",
        prose(rng, 100_000),
    ]
    texts += [
        "".join(
            rng.choices(["a", "b", "#", "😀", " ", " ", "\n", "\x0b", "\xa0"], k=300)
        )
        for _ in range(40)
    ]
    metrics_df = rules.compute_text_metrics(
        with_conflicting_columns(corpus(spark, texts), "lang", "words", "n_words")
    )
    rows = collect_by_id(metrics_df)
    assert [
        tuple(rows[n][name] for name in COUNT_COLUMNS) for n in range(len(texts))
    ] == [compute_expected_counts(text or "") for text in texts]


def test_binomial_tail_matches_exact_values(spark):
    cases = [(0, 5), (0, 300), (3, 300), (7, 300), (20, 1000), (60, 3000), (8, 300)]
    p = Fraction(1, 40)
    tail_df = spark.createDataFrame(cases, "k long, n long").select(
        rules.binomial_tail(col("k"), col("n"), float(p))
    )
    exact = [
        float(sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)))
        for k, n in cases[:-1]
    ]
    assert [row[0] for row in tail_df.collect()] == pytest.approx(
        [*exact, 1.0], rel=1e-9
    )


def test_thresholds_are_calibrated_per_stratum(spark):
    rng = random.Random(1)
    rows = [("few", 10, 1)] * 50 + [("few", 500, 0)] * 50 + [("few", 500, None)]
    for stratum, good_range, bad_range in (
        ("prose", (0, 50), (150, 300)),
        (None, (0, 300), (400, 600)),
        ("murky", (0, 500), (250, 750)),
    ):
        rows += [(stratum, rng.randint(*good_range), 1) for _ in range(3000)]
        rows += [(stratum, rng.randint(*bad_range), 0) for _ in range(6000)]
    metrics_df, labels_df = make_metrics_df(spark, rows)
    result_df = rules.apply_rules(
        metrics_df,
        rules.calibrate_rules(metrics_df, labels_df.filter("doc_id % 2 = 0")),
    )
    held_out = result_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id").groupBy(
        "stratum", "quality"
    )
    reject_rates = {
        (row[0], row[1]): row[2]
        for row in held_out.agg(avg((~col("kept")).cast("int"))).collect()
    }
    assert [
        reject_rates[stratum, label]
        for stratum in ("prose", None, "few")
        for label in (1, 0)
    ] == [0, 1, 0, 1, 0, 0]
    assert (
        reject_rates["murky", 1] <= 0.1 / len(rules.RULES)
        and reject_rates["murky", 0] > 0.45
    )


def test_calibration_ignores_duplicate_rows(spark):
    metrics_df, labels_df = make_metrics_df(
        spark, [("few", 10, 1)] * 20 + [("few", 500, 0)] * 20
    )
    duplicated_df = metrics_df.withColumn("copy", explode(sequence(lit(1), lit(100))))
    assert rules.calibrate_rules(duplicated_df, labels_df).collect() == []


def test_empty_tables(spark):
    metrics_df, labels_df = make_metrics_df(spark, [("any", 900, None)])
    assert (
        rules.apply_rules(
            metrics_df, rules.calibrate_rules(metrics_df, labels_df.limit(0))
        )
        .first()
        .kept
    )
    empty_df = rules.compute_text_metrics(
        with_conflicting_columns(corpus(spark, []), "lang")
    )
    assert (
        rules.apply_rules(
            empty_df, rules.calibrate_rules(empty_df, labels_df)
        ).collect()
        == []
    )
