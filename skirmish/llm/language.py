"""Language identification for multilingual text.

Each word's candidate languages are restricted to those that use its script in the training data. A naive
Bayes model over byte n-grams scores the candidates, and Viterbi decoding finds the best label sequence
with a penalty for each language switch. Spark aggregates the feature counts over all training texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skirmish.llm import arrays
from skirmish.llm.frames import (
    SLICE_BYTES,
    Fields,
    map_texts,
    iter_text_slices,
    sanitize_text,
    with_struct_fields,
)
from skirmish.llm.viterbi import best_paths

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Maps the first code point of each range of Unicode blocks to its script.
SCRIPT_RANGES = {
    0x0000: "Latin",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0780: "Other",
    0x0900: "Devanagari",
    0x0980: "Bengali",
    0x0A00: "Gurmukhi",
    0x0A80: "Gujarati",
    0x0B00: "Oriya",
    0x0B80: "Tamil",
    0x0C00: "Telugu",
    0x0C80: "Kannada",
    0x0D00: "Malayalam",
    0x0D80: "Sinhala",
    0x0E00: "Thai",
    0x0E80: "Lao",
    0x0F00: "Tibetan",
    0x1000: "Myanmar",
    0x10A0: "Georgian",
    0x1100: "Hangul",
    0x1200: "Ethiopic",
    0x13A0: "Other",
    0x1780: "Khmer",
    0x1800: "Other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: "Other",
    0x3040: "Kana",
    0x3100: "Other",
    0x3400: "Han",
    0xA000: "Other",
    0xAC00: "Hangul",
    0xF900: "Han",
    0xFB00: "Other",
    0xFB50: "Arabic",
    0xFF00: "Other",
    0x20000: "Han",
}

_SCRIPTS, _SCRIPT_OF_RANGE = np.unique(
    list(SCRIPT_RANGES.values()), return_inverse=True
)
_FEATURE_BITS = 15
_N_FEATURES = 2**_FEATURE_BITS
_NGRAM_BYTES = (2, 4)
# Each byte contributes to this many features, so unscaled naive Bayes scores would be overconfident.
_FEATURES_PER_BYTE = 1 + sum(_NGRAM_BYTES)
_SMOOTHING = 0.05
_MIN_SCRIPT_SHARE = 0.02
_MIN_LOG_SCORE = -1e4
_IS_WORD_BYTE = bytes(byte >= 128 or bytes([byte]).isalpha() for byte in range(256))
_PREDICTION_SCHEMA = "lang_pred string, lang_score double, lang_spans array<struct<start: long, stop: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Feature log-probabilities (`weights`) and a mask of allowed scripts (`candidates`), one column per language."""

    languages: list[str]
    weights: np.ndarray
    candidates: np.ndarray


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model on the rows with a non-null `lang`. The driver collects a fixed-size count vector per language."""
    labelled_df = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), sanitize_text().alias("text")
    )
    languages = sorted(
        row.lang
        for row in labelled_df.select("lang")
        .distinct()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"the texts are labelled with more than {MAX_LANGUAGES} languages"
        )
    partial_counts_df = labelled_df.mapInArrow(
        lambda batches: _count(batches, languages), "cell int, count double"
    )
    total_counts = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros((len(languages), _N_FEATURES + len(_SCRIPTS)))
    counts.ravel()[total_counts["cell"].to_numpy()] = total_counts["count"].to_numpy()

    has_counts = counts.any(axis=1)
    feature_counts, script_counts = np.split(counts[has_counts].T, [_N_FEATURES])
    weights = np.log(
        (1 - _SMOOTHING) * feature_counts / feature_counts.sum(axis=0)
        + _SMOOTHING / _N_FEATURES
    )
    candidates = script_counts >= _MIN_SCRIPT_SHARE * script_counts.sum(axis=0)
    candidates |= ~candidates.any(axis=1, keepdims=True)
    trained_languages = [
        language for language, has_words in zip(languages, has_counts) if has_words
    ]
    return LanguageModel(
        trained_languages, np.ascontiguousarray(weights, np.float32), candidates
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 40.0
) -> DataFrame:
    """Add `lang_spans`, the dominant language `lang_pred` and its `lang_score`, computed over each full text.

    Span offsets are in code points, from the start of the first word to the end of the last. The dominant
    language covers the most word bytes, with ties broken by name. The score is its fraction of word bytes
    multiplied by the probability that those words are in that language. The result is `und`, 0 and no
    spans if the text is null, the text has no letters, or the model has no languages.
    """
    languages = model.languages
    broadcast_params = docs.sparkSession.sparkContext.broadcast(
        (model.weights, model.candidates)
    )

    def identify_batches(batches: Iterator[pa.Array]) -> Iterator[Fields]:
        return (
            _identify_batch(
                texts, LanguageModel(languages, *broadcast_params.value), switch_penalty
            )
            for texts in batches
        )

    return with_struct_fields(
        docs,
        map_texts(
            identify_batches,
            _PREDICTION_SCHEMA,
            16 * SLICE_BYTES // max(len(languages), 8),
        ),
    )


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, arrays.Tokens]:
    """Tokenize into runs of letters and marks containing a letter. Return the buffer, text offsets and tokens."""
    data, offsets = arrays.to_utf8_buffer(
        pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM]", " ")
    )
    tokens = arrays.tokenize(data, offsets, arrays.translate(data, _IS_WORD_BYTE))
    is_word = pc.match_substring_regex(tokens.distinct, r"\pL").to_numpy(
        zero_copy_only=False
    )[tokens.code]
    columns = (
        column[is_word]
        for column in (tokens.row, tokens.start, tokens.stop, tokens.code)
    )
    return data, offsets, arrays.Tokens(*columns, pc.utf8_lower(tokens.distinct))


def _detect_scripts(words: pa.Array) -> np.ndarray:
    first_chars = (
        arrays.to_utf8_buffer(pc.utf8_slice_codeunits(words, 0, 1))[0]
        .tobytes()
        .decode()
        .encode("utf-32-le")
    )
    return _SCRIPT_OF_RANGE[
        np.searchsorted(list(SCRIPT_RANGES), np.frombuffer(first_chars, "<u4"), "right")
        - 1
    ]


def _extract_features(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashed features in word order and their count per word, for whole words and then each n-gram size."""
    data, offsets = arrays.to_utf8_buffer(words)
    shift = np.uint64(64 - _FEATURE_BITS)
    yield (arrays.hashes(words) >> shift).view(np.int64), np.ones(len(words), np.int64)
    padded = np.insert(data, offsets, ord(" ")).tobytes() + bytes(8)
    byte_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    for width in _NGRAM_BYTES:
        counts = np.maximum(np.diff(offsets) + 3 - width, 0)
        ngrams = byte_windows[
            arrays.concat_ranges(offsets[:-1] + np.arange(len(words)), counts)
        ] << np.uint64(64 - 8 * width)
        yield (arrays.mix64(arrays.mix64(ngrams)) >> shift).view(np.int64), counts


def _count(
    batches: Iterator[pa.RecordBatch], languages: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's feature and script counts, keyed by flat index into a matrix with one row per language."""
    counts = np.zeros((len(languages), _N_FEATURES + len(_SCRIPTS)))
    for batch in batches:
        for language in batch["lang"].unique():
            language_counts = counts[languages.index(language.as_py())]
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for text_slice in iter_text_slices(texts):
                words = _words(texts[text_slice])[2]
                word_counts = np.bincount(words.code, minlength=len(words.distinct))
                language_counts[_N_FEATURES:] += np.bincount(
                    _detect_scripts(words.distinct), word_counts, len(_SCRIPTS)
                )
                for features, n_per_word in _extract_features(words.distinct):
                    language_counts[:_N_FEATURES] += np.bincount(
                        features, np.repeat(word_counts, n_per_word), _N_FEATURES
                    )
    flat_indices = np.flatnonzero(counts)
    yield pa.record_batch(
        {"cell": flat_indices.astype(np.int32), "count": counts.ravel()[flat_indices]}
    )


def _score_words(words: pa.Array, model: LanguageModel) -> np.ndarray:
    scores = np.zeros((len(words), len(model.languages)), np.float32)
    for features, n_per_word in _extract_features(words):
        starts = arrays.lengths_to_offsets(n_per_word)[:-1][n_per_word > 0]
        scores[n_per_word > 0] += np.add.reduceat(
            model.weights.take(features, axis=0), starts
        )
    scores[~model.candidates[_detect_scripts(words)]] = -np.inf
    return np.maximum(scores - scores.max(axis=1, keepdims=True), _MIN_LOG_SCORE)


def _identify_batch(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> Fields:
    n_texts = len(texts)
    n_languages = len(model.languages)
    if not n_languages:
        return [[UNDETERMINED] * n_texts, np.zeros(n_texts), [[]] * n_texts]
    data, offsets, words = _words(texts)
    scores = _score_words(words.distinct, model).take(words.code, axis=0)
    labels = best_paths(
        scores, np.bincount(words.row, minlength=n_texts), -switch_penalty
    )

    flat_indices = words.row * n_languages + labels
    byte_counts = np.bincount(
        flat_indices, words.stop - words.start, n_texts * n_languages
    ).reshape(n_texts, n_languages)
    first_word = np.flatnonzero(np.diff(flat_indices, prepend=-1))
    last_word = np.flatnonzero(np.diff(flat_indices, append=-1))
    start, stop = arrays.code_points(
        data,
        offsets[words.row[first_word]],
        words.start[first_word],
        words.stop[last_word],
    )
    dominant_labels = byte_counts.argmax(axis=1)
    is_dominant = labels == dominant_labels[words.row]
    log_scores = np.column_stack(
        [np.bincount(words.row, column * is_dominant, n_texts) for column in scores.T]
    )
    odds = np.exp(
        (log_scores - log_scores.max(axis=1, keepdims=True)) / _FEATURES_PER_BYTE
    )
    probability = odds[np.arange(n_texts), dominant_labels] / odds.sum(axis=1)
    languages = pa.array([*model.languages, UNDETERMINED])
    return [
        languages.take(np.where(byte_counts.any(axis=1), dominant_labels, n_languages)),
        probability * byte_counts.max(axis=1) / np.maximum(byte_counts.sum(axis=1), 1),
        arrays.to_struct_lists(
            words.row[first_word],
            n_texts,
            start=start,
            stop=stop,
            lang=languages.take(labels[first_word]),
        ),
    ]
