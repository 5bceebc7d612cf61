"""A text quality classifier based on a small byte-level convolutional network.

Each text is split into overlapping chunks that cover it fully. Learned filters are convolved over each
chunk's byte embeddings and max-pooled per chunk. The mean and maximum across chunks feed a hidden layer,
which produces a single probability. The network is trained on a bounded sample of labelled texts, and
Spark applies it to every text without a shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, struct, xxhash64

from skirmish.llm import arrays
from skirmish.llm.descent import minimize
from skirmish.llm.frames import Fields, map_texts, with_struct_fields

MIN_QUALITY_SCORE = 0.3
CHUNK_BYTES = 128
FILTER_BYTES = 5

_STRIDE = CHUNK_BYTES - FILTER_BYTES + 1
_EMBEDDING, _FILTERS, _HIDDEN = 8, 32, 16
_CHUNKS_PER_BATCH = 32
_TRAIN_BATCH_SIZE = 32


class Network(NamedTuple):
    """Layer weights, ordered from input to output."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    max_chunks: int = 8,
    steps: int = 600,
) -> Network:
    """Train a network to predict `labels.quality` (0 or 1) from the text with the same `doc_id`.

    Training uses at most `max_examples` texts, sampled by id hash, and at most `max_chunks` evenly spaced
    chunks per text. This bounds the data collected to the driver, by default to 8 MB. Null labels are
    ignored, and multiple labels for one id are averaged. Without labels, every score is 0.5.
    """
    is_valid = col("quality").isNotNull() & col("doc_id").isNotNull()
    targets = (
        labels.filter(is_valid)
        .groupBy("doc_id")
        .agg(avg(col("quality").cast("double")).alias("target"))
    )
    matched = targets.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled = broadcast(
        matched.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )

    def sample_chunks(batches: Iterator[pa.Array]) -> Iterator[Fields]:
        return ([_sample_chunks_evenly(texts, max_chunks)] for texts in batches)

    chunked = with_struct_fields(
        docs.select("doc_id", "text").join(sampled, "doc_id"),
        map_texts(sample_chunks, "chunks binary"),
    )
    examples = (
        chunked.groupBy("doc_id", "target")
        .agg(F.min("chunks").alias("chunks"))
        .toArrow()
        .sort_by("doc_id")
    )
    data, offsets = arrays.to_utf8_buffer(examples["chunks"].combine_chunks())
    return _train(
        data.reshape(-1, CHUNK_BYTES),
        offsets // CHUNK_BYTES,
        examples["target"].to_numpy(),
        steps,
    )


def score_quality(docs: DataFrame, network: Network) -> DataFrame:
    """Add `quality_score` to `docs`: the probability, based on the full text, that its label is 1.

    The score depends only on the text, so identical texts get the same score. Null text is treated as empty.
    """

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[Fields]:
        return ([_predict_probabilities(texts, network)] for texts in batches)

    return with_struct_fields(docs, map_texts(score_batches, "quality_score double"))


def drop_low_quality(
    docs: DataFrame, network: Network, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows of `docs` that score at least `min_score`, with their columns unchanged."""
    scored = score_quality(docs.select("text", struct("*").alias("row")), network)
    return scored.filter(col("quality_score") >= min_score).select("row.*")


def _count_chunks(lengths: np.ndarray) -> np.ndarray:
    return 1 + np.maximum(-((CHUNK_BYTES - lengths) // _STRIDE), 0)


def _extract_chunks(
    data: np.ndarray, offsets: np.ndarray, row_idx: np.ndarray, chunk_idx: np.ndarray
) -> np.ndarray:
    """Extract chunks by index. The last chunk is aligned to the end of its text; short texts are zero-padded."""
    lengths = np.diff(offsets)[row_idx]
    starts = offsets[row_idx] + np.minimum(
        chunk_idx * _STRIDE, np.maximum(lengths - CHUNK_BYTES, 0)
    )
    chunks = sliding_window_view(
        np.append(data, np.zeros(CHUNK_BYTES, np.uint8)), CHUNK_BYTES
    )[starts]
    is_short = lengths < CHUNK_BYTES
    chunks[is_short] *= np.arange(CHUNK_BYTES) < lengths[is_short, None]
    return chunks


def _sample_chunks_evenly(texts: pa.Array, max_chunks: int) -> pa.Array:
    data, offsets = arrays.to_utf8_buffer(texts)
    n_chunks = _count_chunks(np.diff(offsets))
    n_sampled = np.minimum(n_chunks, max_chunks)
    row_idx = arrays.segment_ids(n_sampled)
    chunk_idx = (
        (2 * arrays.concat_ranges(np.zeros_like(n_sampled), n_sampled) + 1)
        * n_chunks[row_idx]
        // (2 * n_sampled[row_idx])
    )
    return arrays.from_utf8_buffer(
        _extract_chunks(data, offsets, row_idx, chunk_idx).ravel(),
        arrays.lengths_to_offsets(n_sampled) * CHUNK_BYTES,
    )


def _extract_patches(chunks: np.ndarray, network: Network) -> np.ndarray:
    """Return the convolution input at each position of each chunk, with shape (position, chunk, input)."""
    embedded = network.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
    windows = sliding_window_view(embedded, FILTER_BYTES * _EMBEDDING, axis=1)[
        :, ::_EMBEDDING
    ]
    return np.ascontiguousarray(windows.swapaxes(0, 1))


def _convolve(patches: np.ndarray, network: Network) -> np.ndarray:
    return (patches.reshape(-1, patches.shape[2]) @ network.filters).reshape(
        *patches.shape[:2], _FILTERS
    )


def _forward_head(
    pooled: np.ndarray, counts: np.ndarray, network: Network
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute each text's features, hidden activations and probability from its pooled chunk activations."""
    starts = arrays.lengths_to_offsets(counts)[:-1]
    mean = np.add.reduceat(pooled, starts, dtype=np.float64) / counts[:, None]
    features = np.hstack([mean, np.maximum.reduceat(pooled, starts)])
    hidden = np.tanh(features @ network.hidden + network.hidden_bias)
    return (
        features,
        hidden,
        1 / (1 + np.exp(-(hidden @ network.output + network.output_bias))),
    )


def _predict_probabilities(texts: pa.Array, network: Network) -> np.ndarray:
    data, offsets = arrays.to_utf8_buffer(texts)
    counts = _count_chunks(np.diff(offsets))
    chunks = _extract_chunks(
        data,
        offsets,
        arrays.segment_ids(counts),
        arrays.concat_ranges(np.zeros_like(counts), counts),
    )
    batches = (
        chunks[start : start + _CHUNKS_PER_BATCH]
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH)
    )
    pooled = np.vstack(
        [
            _convolve(_extract_patches(batch, network), network).max(axis=0)
            for batch in batches
        ]
    )
    return _forward_head(pooled, counts, network)[2]


def _compute_gradient(
    chunks: np.ndarray, counts: np.ndarray, targets: np.ndarray, network: Network
) -> Network:
    """Compute the gradient of the mean cross-entropy. Max-pooling backpropagates only to the argmax position."""
    patches = _extract_patches(chunks, network)
    activations = _convolve(patches, network)
    max_idx = activations.argmax(axis=0)
    pooled = activations.max(axis=0)
    features, hidden, probability = _forward_head(pooled, counts, network)

    grad_logit = (probability - targets) / len(targets)
    grad_hidden = grad_logit[:, None] * network.output * (1 - hidden**2)
    grad_mean, grad_max = np.hsplit(grad_hidden @ network.hidden.T, 2)
    row_idx = arrays.segment_ids(counts)
    chunk_idx = np.arange(len(chunks))[:, None]
    grad_pooled = (grad_mean / counts[:, None])[row_idx] + grad_max[row_idx] * (
        pooled == features[row_idx, _FILTERS:]
    )
    grad_input = (grad_pooled[:, :, None] * network.filters.T).reshape(-1, _EMBEDDING)
    input_bytes = sliding_window_view(chunks, FILTER_BYTES, axis=1)[
        chunk_idx, max_idx
    ].ravel()
    return Network(
        embedding=np.column_stack(
            [np.bincount(input_bytes, column, 256) for column in grad_input.T]
        ),
        filters=np.einsum("cfi,cf->if", patches[max_idx, chunk_idx], grad_pooled),
        hidden=features.T @ grad_hidden,
        hidden_bias=grad_hidden.sum(axis=0),
        output=hidden.T @ grad_logit,
        output_bias=grad_logit.sum(keepdims=True),
    )


def _train(
    chunks: np.ndarray, offsets: np.ndarray, targets: np.ndarray, steps: int
) -> Network:
    rng = np.random.default_rng(0)

    def init_weights(scale: float, *shape: int) -> np.ndarray:
        return scale * rng.standard_normal(shape, np.float32)

    network = Network(
        embedding=init_weights(0.3, 256, _EMBEDDING),
        filters=init_weights(0.15, FILTER_BYTES * _EMBEDDING, _FILTERS),
        hidden=init_weights(0.1, 2 * _FILTERS, _HIDDEN),
        hidden_bias=np.zeros(_HIDDEN),
        output=np.zeros(_HIDDEN),
        output_bias=np.zeros(1),
    )

    def compute_batch_gradient() -> Network:
        batch = rng.integers(len(targets), size=_TRAIN_BATCH_SIZE)
        counts = offsets[batch + 1] - offsets[batch]
        # Sample a random number of chunks per text so that scores are consistent across text lengths.
        n_sampled = rng.integers(1, counts + 1)
        chunk_idx = np.repeat(offsets[batch], n_sampled) + rng.integers(
            np.repeat(counts, n_sampled)
        )
        return _compute_gradient(chunks[chunk_idx], n_sampled, targets[batch], network)

    if len(targets):
        minimize(network, compute_batch_gradient, steps, rate=0.01, decay=0.2)
    return network
