"""Tests that substring deduplication by prefix doubling removes the same bytes as a brute-force reference."""

import random
import re
from collections import Counter

import pytest

from skirmish.llm import census, suffixes
from skirmish.llm.suffixes import remove_duplicate_substrings
from skirmish.llm.tables import load
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    corpus,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)
from tests.support import sample_dir


def match_windows_by_brute_force(texts: list[str | None], size: int) -> list[tuple]:
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[i : i + size] for text in encoded for i in range(len(text) - size + 1)
    )
    results = []
    for text in encoded:
        mask = bytearray(len(text))
        for i in range(len(text) - size + 1):
            if window_counts[text[i : i + size]] > 1:
                mask[i : i + size] = b"\1" * size
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        results.append(
            (
                len(text),
                sum(mask),
                spans,
                bytes(byte for byte, removed in zip(text, mask) if not removed),
            )
        )
    return results


def outcome(deduplicated_df) -> list[tuple]:
    rows = sorted(deduplicated_df.collect(), key=lambda row: row.doc_id or 0)
    return [
        (
            row.n_bytes,
            row.n_removed,
            [tuple(span) for span in row.spans],
            bytes(row.kept),
        )
        for row in rows
    ]


@pytest.mark.parametrize("size", [200, 31, 2])
def test_matches_brute_force(spark, size):
    rng = random.Random(size)
    passage, base = prose(rng, 120), prose(rng, 500)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * size,
        "b" * (size + 1),
        "é" * 700,
        "xy z" * 300,
        base,
        base,
    ]
    texts += [apply_random_edits(rng, base, 12) for _ in range(5)]
    for length in (size - 1, size, size + 1, size + 40):
        for _ in range(8):
            snippet = prose(rng, 80)[:length]
            texts += [
                f"{prose(rng, 30)}<{snippet}>{prose(rng, 9)}",
                f"[{snippet}]",
                snippet[: length // 2],
                snippet[length // 2 :],
            ]
    for _ in range(30):
        start = rng.randrange(400)
        texts.append(
            prose(rng, 20)
            + passage[start : start + rng.randint(150, 400)]
            + prose(rng, 20)
        )
    deduplicated_df = remove_duplicate_substrings(
        corpus(spark, texts), size, block_bytes=15_000
    )
    assert outcome(deduplicated_df) == match_windows_by_brute_force(texts, size)


def test_matches_brute_force_on_sample_corpus(spark):
    docs = load(spark, sample_dir("sf0.01"), "documents")
    texts = [row.text for row in docs.orderBy("doc_id").collect()]
    assert outcome(remove_duplicate_substrings(docs)) == match_windows_by_brute_force(
        texts, 200
    )


def test_prefix_doubling_covers_long_duplicate_except_at_boundaries(spark):
    text = prose(random.Random(1), 200_000)
    window_sizes = suffixes._WindowSizes(200)
    seeds = suffixes._find_shared_seeds(
        census.partition_into_blocks(corpus(spark, [text, text])), window_sizes
    )
    n_covered = sum(
        row.stop - row.position
        for row in suffixes._run_prefix_doubling(seeds, window_sizes).rows.collect()
    )
    assert 0.999 * 2 * len(text) < n_covered <= 2 * len(text)


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    text = prose(random.Random(2), 100)
    docs = with_conflicting_columns(
        corpus(spark, [text, text, "alone"], [4, 4, None]), "block", "position", "kept"
    )
    assert outcome(remove_duplicate_substrings(docs)) == match_windows_by_brute_force(
        ["alone", text, text], 200
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_corpus_and_empty_texts(spark, texts):
    assert outcome(
        remove_duplicate_substrings(corpus(spark, texts))
    ) == match_windows_by_brute_force(texts, 200)
