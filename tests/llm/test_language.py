"""Tests for language identification by script and spelling, including mixed-language texts."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from skirmish.llm.language import fit_language_model, identify_languages
from skirmish.llm.viterbi import best_paths
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    prose,
    with_conflicting_columns,
)

# Syllables for four synthetic languages.
LANGUAGE_SYLLABLES = {
    "aa": "ka lo mi ter sun",
    "bb": "schü ung ein ßt ach",
    "cc": "по ст ра ни ко",
    "dd": "щъ бъл гар ят ще",
}
TRAINING_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (lang, prose(rng, 200, syllables=syllables))
        for lang, syllables in LANGUAGE_SYLLABLES.items()
        for _ in range(10)
    ]
    return fit_language_model(
        spark.createDataFrame(
            [*rows, (None, "ka lo"), ("aa", None), ("zz", "123")], TRAINING_SCHEMA
        )
    )


def test_identifies_language_of_unseen_texts(spark, model):
    rng = random.Random(1)
    expected = [*LANGUAGE_SYLLABLES] * 10
    texts = [
        prose(rng, rng.randint(3, 40), syllables=LANGUAGE_SYLLABLES[lang])
        for lang in expected
    ]
    rows = collect_by_id(
        identify_languages(
            corpus(spark, texts + [text.upper() for text in texts]), model
        )
    )
    assert model.languages == list(LANGUAGE_SYLLABLES)
    assert [rows[doc_id].lang_pred for doc_id in range(80)] == expected * 2


def test_spans_split_on_language_changes_but_not_on_single_same_script_words(
    spark, model
):
    rng = random.Random(2)
    segments = [
        prose(rng, count, syllables=LANGUAGE_SYLLABLES[lang])
        for lang, count in (("bb", 20), ("cc", 1), ("aa", 30_000))
    ]
    segments[2] += " Ung. Kalo miter sunka."
    row = identify_languages(corpus(spark, [" 😀 ".join(segments)]), model).first()
    assert [
        (span.lang, row.text[span.start : span.stop + 1]) for span in row.lang_spans
    ] == [*zip(("bb", "cc", "aa"), segments)]
    assert row.lang_pred == "aa" and 0.99 < row.lang_score < 1


def test_texts_without_letters_are_undetermined(spark, model):
    rows = collect_by_id(
        identify_languages(
            with_conflicting_columns(
                corpus(spark, [*EDGE_CASE_TEXTS, "ελα"]), "lang_pred"
            ),
            model,
        )
    )
    for row in rows.values():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in (LANGUAGE_SYLLABLES if has_letter else ["und"])
            and (0 < row.lang_score <= 1) == has_letter
        )


def test_handles_empty_training_data_and_corpus(spark):
    untrained = fit_language_model(spark.createDataFrame([], TRAINING_SCHEMA))
    assert (
        identify_languages(corpus(spark, ["text"]), untrained).first().lang_pred
        == "und"
    )
    assert identify_languages(corpus(spark, []), untrained).collect() == []


@pytest.mark.parametrize(
    "transitions", [-0.7, np.random.default_rng(1).normal(size=(3, 3))]
)
def test_viterbi_matches_brute_force(transitions):
    lengths = np.array([3, 0, 6, 1, 6, 2])
    scores = np.random.default_rng(0).normal(size=(lengths.sum(), 3))
    transition_matrix = (
        transitions * (1 - np.eye(3)) if np.isscalar(transitions) else transitions
    )
    expected = []
    for emissions in np.split(scores, np.cumsum(lengths)[:-1]):
        path_scores = {
            path: sum(row[state] for row, state in zip(emissions, path))
            + sum(transition_matrix[pair] for pair in pairwise(path))
            for path in product(range(3), repeat=len(emissions))
        }
        expected += max(path_scores, key=path_scores.get)
    assert best_paths(scores, lengths, transitions).tolist() == expected
