"""Tests that each block receives the corpus-wide frequencies of its keys."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from skirmish.llm import arrays, census
from tests.llm.made_up import corpus, words


@pytest.mark.parametrize(
    "fan_in", [census.FAN_IN, 4], ids=["directly", "through two levels of relays"]
)
def test_frequency_levels_match_global_counts(spark, monkeypatch, fan_in):
    monkeypatch.setattr(census, "FAN_IN", fan_in)
    texts = words(random.Random(0), 2000) + ["hot"] * 1000
    blocks = census.partition_into_blocks(corpus(spark, texts), block_bytes=5000)
    key_counter = blocks.census(keys_per_byte=0.5)

    def build_requests(block, rows):
        return key_counter.ask(block, arrays.hashes(rows["text"]))

    def look_up_levels(_, rows, responses):
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "level": census.levels(arrays.hashes(rows["text"]), responses).astype(
                    int
                ),
            }
        )

    levels_df = blocks.apply_with(
        key_counter.answer(blocks.apply(build_requests, census.REQUEST_SCHEMA)),
        look_up_levels,
        "doc_id long, level long",
    )
    text_counts = Counter(texts)
    assert 16 < blocks.count <= 64
    assert dict(levels_df.collect()) == {
        doc_id: math.ceil(2 * math.log2(text_counts[text]))
        for doc_id, text in enumerate(texts)
    }


@pytest.mark.parametrize("doc_id", [7, None])
def test_duplicate_rows_are_partitioned_deterministically_without_skew(spark, doc_id):
    texts = words(random.Random(0), 2000) + ["hot " * 10] * 1001
    docs = corpus(spark, texts, [*range(2000), *[doc_id] * 1001])
    first_run, second_run = (
        census.partition_into_blocks(df, block_bytes=10_000).rows.collect()
        for df in (docs, docs.repartition(3))
    )
    assert Counter((row.doc_id, row.text.decode()) for row in first_run) == Counter(
        map(tuple, docs.collect())
    )
    assert Counter(first_run) == Counter(second_run)
    assert max(Counter(row.block for row in first_run).values()) < 200
