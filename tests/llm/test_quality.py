"""Tests that the convolutional quality classifier learns from labels and scores the full text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from skirmish.llm import arrays, quality
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    prose,
    with_conflicting_columns,
    words,
)

LABELS_SCHEMA = "doc_id long, quality int"


def junk(rng: random.Random, count: int) -> str:
    """Generate low-quality text: `count` random words separated by symbols."""
    return rng.choice(("$$$ ", " | ", "!! ")).join(words(rng, count))


def mixed(rng: random.Random, count: int) -> list[str]:
    return [(prose if i % 2 else junk)(rng, rng.randint(20, 200)) for i in range(count)]


@pytest.fixture(scope="module")
def network(spark) -> quality.Network:
    labels = spark.createDataFrame(
        [(i, i % 2) for i in range(200)] + [(0, 0), (1, None), (None, 1), (999, 1)],
        LABELS_SCHEMA,
    )
    return quality.fit_quality(
        with_conflicting_columns(corpus(spark, mixed(random.Random(0), 200)), "target"),
        labels,
        steps=150,
    )


def test_classifies_unseen_texts(spark, network):
    scored = quality.score_quality(
        corpus(spark, mixed(random.Random(1), 100)), network
    ).collect()
    assert all((row.quality_score >= 0.5) == row.doc_id % 2 for row in scored)


def test_drops_long_low_quality_text_with_clean_prefix(spark, network):
    rng = random.Random(2)
    docs = with_conflicting_columns(
        corpus(spark, [prose(rng, 20_000) + junk(rng, 400_000), prose(rng, 50_000)]),
        "quality_score",
        "row",
    )
    filtered_df = quality.drop_low_quality(docs, network)
    assert filtered_df.columns == docs.columns
    assert [(row.doc_id, row.quality_score) for row in filtered_df.collect()] == [
        (1, "extra")
    ]


def test_edge_case_texts_get_valid_probabilities(spark, network):
    rows = collect_by_id(quality.score_quality(corpus(spark, EDGE_CASE_TEXTS), network))
    assert len(rows) == len(EDGE_CASE_TEXTS) and all(
        0 <= row.quality_score <= 1 for row in rows.values()
    )
    assert rows[0].quality_score == rows[1].quality_score


def test_untrained_model_returns_neutral_score(spark):
    untrained = quality.fit_quality(
        corpus(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert (
        quality.score_quality(corpus(spark, ["text"]), untrained).first().quality_score
        == 0.5
    )
    assert quality.score_quality(corpus(spark, []), untrained).collect() == []


@pytest.mark.parametrize("length", [128, 129, 252, 253, 1000])
def test_chunks_cover_every_convolution_window(length):
    text = random.Random(length).randbytes(length)
    width = quality.FILTER_BYTES
    num_chunks = quality._count_chunks(np.array([length]))[0]
    chunks = quality._extract_chunks(
        *arrays.to_utf8_buffer(pa.array([text])),
        np.zeros(num_chunks, int),
        np.arange(num_chunks),
    )
    windows = {
        bytes(chunk[i : i + width])
        for chunk in chunks
        for i in range(len(chunk) - width + 1)
    }
    assert windows == {text[i : i + width] for i in range(length - width + 1)}


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    chunks = rng.integers(256, size=(5, quality.CHUNK_BYTES))
    counts = np.array([2, 3])
    targets = np.array([0.0, 1.0])
    shapes = [weight.shape for weight in quality._train(chunks, counts, targets[:0], 0)]
    weights, direction = (
        [0.2 * rng.standard_normal(shape) for shape in shapes] for _ in range(2)
    )

    def compute_loss(step: float) -> float:
        perturbed = quality.Network(
            *(weight + step * delta for weight, delta in zip(weights, direction))
        )
        pooled = quality._convolve(
            quality._extract_patches(chunks, perturbed), perturbed
        ).max(axis=0)
        return -np.log(
            np.abs(1 - targets - quality._forward_head(pooled, counts, perturbed)[2])
        ).mean()

    gradient = quality._compute_gradient(
        chunks, counts, targets, quality.Network(*weights)
    )
    directional_derivative = sum(
        (grad * delta).sum() for grad, delta in zip(gradient, direction)
    )
    assert directional_derivative == pytest.approx(
        (compute_loss(1e-7) - compute_loss(-1e-7)) / 2e-7, rel=1e-4
    )
