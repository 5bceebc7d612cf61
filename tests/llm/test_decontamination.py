"""Tests that verbatim and value-substituted benchmark items are detected without flagging clean texts."""

import random

from skirmish.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.made_up import EDGE_CASE_TEXTS, corpus, prose, with_conflicting_columns

# These questions are synthetic test data.
QUESTION_TEMPLATE = "{} walks {} {} to a shop and {} walks {} {}. If {} rests, how far is {} ahead of {}?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Tom", 3, "miles", "Ann", 12, "miles", "Tom", "Ann", "Tom"
)
SHORT_ITEM = "what colour is a ripe lemon"
CHINESE_TEXT = "我们今天去公园散步看见很多人在放风筝"


def benchmark(spark, texts):
    return corpus(spark, texts).withColumnRenamed("doc_id", "item_id")


def test_detects_copies_and_consistent_variants(spark):
    rng = random.Random(0)
    passage = prose(rng, 45)
    cases = {
        "copy": (BENCHMARK_ITEM, 0),
        "upper case": (BENCHMARK_ITEM.upper(), 0),
        "lower case, rewrapped": (
            BENCHMARK_ITEM.lower().replace(" ", "\n").replace(",", " —"),
            0,
        ),
        "new values": (
            QUESTION_TEMPLATE.format(
                "Mary Jane",
                4.5,
                "km",
                "Émile",
                "nine",
                "km",
                "Mary Jane",
                "Émile",
                "Mary Jane",
            ),
            0,
        ),
        "strangers": (
            QUESTION_TEMPLATE.format(
                "Bo", 4, "km", "Cy", 9, "hours", "Di", "Ed", "Flo"
            ),
            None,
        ),
        "one person": (
            QUESTION_TEMPLATE.format("Bo", 4, "km", "Bo", 9, "hours", "Bo", "Bo", "Bo"),
            None,
        ),
        "short item": (SHORT_ITEM, 1),
        "most of a short item": (SHORT_ITEM.removesuffix("lemon"), None),
        "half a passage": (" ".join(passage.split()[10:32]), 2),
        "a few words": (" ".join(passage.split()[10:20]), None),
        "no spaces": (CHINESE_TEXT, 3),
        "end of a long text": (f"{prose(rng, 300_000)} {passage}", 2),
    }
    texts = [
        f"{prose(rng, 40)} {text} {prose(rng, 20).lower()}"
        for text, _ in cases.values()
    ]
    docs = corpus(spark, texts + EDGE_CASE_TEXTS + [prose(rng, 300) for _ in range(50)])
    items = benchmark(
        spark, [BENCHMARK_ITEM, SHORT_ITEM, passage, CHINESE_TEXT, "ka lo", None, ""]
    )
    matches = find_contamination(docs.union(docs), items.union(items)).collect()
    expected = [
        (doc_id, item_id)
        for doc_id, (_, item_id) in enumerate(cases.values())
        if item_id is not None
    ]
    assert sorted((row.doc_id, row.item_id) for row in matches) == expected
    assert {
        row.doc_id: (row.coverage, row.n_changed)
        for row in matches
        if row.doc_id in (0, 3)
    } == {0: (1, 0), 3: (1, 9)}


def test_detects_variants_with_substituted_pronouns_ordinals_and_prices(spark):
    template = "{} pays {} for {} {} ticket of the season, so how much has {} spent on {} hobby by the {} match?"
    item = template.format("Tom", "$1,200.50", "his", "3rd", "he", "his", "fifth")
    variants = [
        template.format("Ann", "40 euros", "her", "21st", "she", "her", "9th"),
        template.format("Kim", "£7", "their", "first", "they", "their", "2nd"),
        item.replace("$", "$ ").replace("his", "his$$"),
    ]
    unrelated_text = "Ann pays 40 euros for her 21st birthday cake, and she has spent a day on her way to the 9th floor."
    matches = find_contamination(
        corpus(spark, [*variants, unrelated_text]), benchmark(spark, [item])
    ).collect()
    assert sorted((row.doc_id, row.coverage) for row in matches) == [
        (0, 1.0),
        (1, 1.0),
        (2, 1.0),
    ]


def test_variants_in_same_document_are_scored_independently(spark):
    variants = [
        QUESTION_TEMPLATE.format(a, 1, "km", b, 2, "km", a, b, a)
        for a, b in (("Bo", "Cy"), ("Di", "Ed"))
    ]
    matches_df = find_contamination(
        corpus(spark, [" and again: ".join(variants)]),
        benchmark(spark, [BENCHMARK_ITEM]),
    )
    assert [row.consistency for row in matches_df.collect()] == [1.0]


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    docs = with_conflicting_columns(
        corpus(spark, [BENCHMARK_ITEM, "clean", None, "no id"], [1, 2, 3, None]),
        "item_id",
        "key",
        "id",
    )
    clean_df = drop_contaminated(
        docs, with_conflicting_columns(benchmark(spark, [BENCHMARK_ITEM]), "doc_id")
    )
    assert (clean_df.columns, {row.doc_id for row in clean_df.collect()}) == (
        docs.columns,
        {2, 3, None},
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            corpus(spark, [BENCHMARK_ITEM]), benchmark(spark, [])
        ).collect()
        == []
    )
    assert (
        find_contamination(
            corpus(spark, []), benchmark(spark, [BENCHMARK_ITEM])
        ).collect()
        == []
    )
