"""Tests that the Jaccard similarity join matches a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from skirmish.llm import jaccard
from skirmish.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    corpus,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)


def cluster_by_brute_force(
    texts: list[str | None], width: int, threshold: float
) -> list[tuple]:
    token_lists = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in token_lists
    ]
    component_ids, degrees = list(range(len(texts))), Counter()
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and len(shingles[a] & shingles[b]) >= Fraction(
            str(threshold)
        ) * len(shingles[a] | shingles[b]):
            degrees.update((a, b))
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id], degrees[doc_id])
        for doc_id in range(len(texts))
    ]


@pytest.mark.parametrize(
    ("width", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.5), (2, 1.0)]
)
def test_clusters_and_link_counts_match_brute_force(spark, width, threshold):
    rng = random.Random(width)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A b", "a\tB", "É b", "é b"]
    for length in (4, 12, 30, 60, 150, 700):
        base = prose(rng, length)
        texts += [apply_random_edits(rng, base, rng.randint(0, 4)) for _ in range(25)]
        texts += [f"{base} stamp{length}-{i}" for i in range(4)]
        for _ in range(10):
            texts.append(base := apply_random_edits(rng, base, 1))
    rng.shuffle(texts)
    clusters_df = cluster_near_duplicates(
        corpus(spark, texts), width, threshold, block_bytes=20_000, cell_sets=6
    )
    assert sorted(map(tuple, clusters_df.collect())) == cluster_by_brute_force(
        texts, width, threshold
    )


def test_similarity_threshold_is_inclusive(spark):
    tokens = [f"w{i}" for i in range(10)]
    docs = corpus(spark, [" ".join(tokens), " ".join(tokens[:9]), " ".join(tokens[2:])])
    assert [
        row.component_id
        for row in cluster_near_duplicates(docs, 1, 0.9).orderBy("doc_id").collect()
    ] == [0, 0, 2]


def test_handles_large_clusters_and_long_texts(spark):
    rng = random.Random(1)
    short_text = prose(rng, 80)
    long_text = prose(rng, 150_000)
    texts = (
        [short_text] * 3000
        + [f"{short_text} visitor{i}" for i in range(3000)]
        + [long_text, apply_random_edits(rng, long_text, 50)]
    )
    cluster_sizes_df = (
        cluster_near_duplicates(corpus(spark, texts))
        .groupBy("component_id", "n_links")
        .count()
    )
    assert sorted(map(tuple, cluster_sizes_df.collect())) == [
        (0, 5999, 6000),
        (6000, 1, 2),
    ]


def test_deduplicates_dense_cluster_without_comparing_all_pairs(spark, monkeypatch):
    rng = random.Random(3)
    base = prose(rng, 300)
    texts = [apply_random_edits(rng, base, 2 if i % 40 else 7) for i in range(300)] * 2
    link_counts = []
    original_compare = jaccard._compare

    def spy_compare(*args):
        links_df = original_compare(*args)
        link_counts.append(links_df.groupBy().sum("partners").first()[0] or 0)
        return links_df

    monkeypatch.setattr(jaccard, "_compare", spy_compare)
    deduplicated_df = drop_near_duplicates(corpus(spark, texts), cell_sets=8)
    expected = cluster_by_brute_force(texts, 5, 0.8)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        {component_id for _, _, component_id, _ in expected}
    )
    assert sum(link_counts) < sum(n_links for *_, n_links in expected) / 8


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    rng = random.Random(2)
    text = prose(rng, 200)
    unrelated_text = prose(rng, 200)
    docs = corpus(
        spark,
        [text, text, apply_random_edits(rng, text, 1), unrelated_text, None, "", text],
        [5, 5, 9, 7, 1, 2, None],
    )
    docs = with_conflicting_columns(docs, "component_id", "size", "block", "leads")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [5, 7, 1, 2, None]
    )


def test_empty_corpus_has_no_clusters(spark):
    assert cluster_near_duplicates(corpus(spark, [])).collect() == []
