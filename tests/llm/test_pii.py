"""Tests that PII patterns match their reference rules and that the CRF tagger detects the remaining PII.

All names, numbers and secrets here are synthetic test data.
"""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from skirmish.llm import crf, pii, pii_examples
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    prose,
    with_conflicting_columns,
)


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(number: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(number))
        )
        % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 16 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def tagger(spark) -> crf.Tagger:
    return pii.fit_tagger(pii_examples.generate_labelled_examples(spark))


@pytest.fixture(scope="module")
def unseen() -> list[dict]:
    rng = random.Random(99)
    return [pii_examples._generate_example(rng) for _ in range(1000)]


def test_pattern_spans_match_reference_rules(spark, tagger):
    rng = random.Random(0)
    fragments = [
        *"ab.@+- (é😀",
        "1",
        "25",
        "0256",
        ".7",
        ".1.2",
        "x@y.z",
        "+44 20",
        "4111 1111 1111 1111",
        "1111",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=60)) for _ in range(500)
    ]
    for row in pii.find_pii(
        with_conflicting_columns(corpus(spark, texts), "pii"), tagger
    ).collect():
        assert [span[:3] for span in row.pii if span.by_pattern] == [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
            for match in re.finditer(pattern, row.text or "")
            if is_valid(match[0])
        ]


def test_tagger_has_high_precision_and_recall_on_unseen_examples(tagger, unseen):
    predicted = set(crf.tag(pa.array([example["text"] for example in unseen]), tagger))
    expected = {
        (i, tuple(span.values()))
        for i, example in enumerate(unseen)
        for span in example["spans"]
    }
    assert len(predicted & expected) > 0.93 * max(len(predicted), len(expected))


def test_pruned_decoding_matches_full_decoding(tagger, unseen, monkeypatch):
    texts = pa.array([example["text"] for example in unseen])
    pruned = crf.tag(texts, tagger)
    monkeypatch.setattr(
        crf, "_contested", lambda chain, *_: np.arange(len(chain.place))
    )
    assert crf.tag(texts, tagger) == pruned


def test_redacts_pii_and_preserves_other_text(spark, tagger):
    clean_text = prose(random.Random(1), 200_000)
    cases = {
        "héllo 😀 write to jo.e@mail.example.com, or call (555) 010-4477 today": (
            "héllo 😀 write to [EMAIL], or call [PHONE] today"
        ),
        'set token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b" on 10.0.0.12': 'set token = "[SECRET]" on [IP]',
        "hello, my name is Élodie Marchand and my SSN 078-05-1120 is lost": (
            "hello, my name is [NAME] and my SSN [NATIONAL_ID] is lost"
        ),
        f"{clean_text} 4111111111111111": f"{clean_text} [CARD]",
    }
    cases |= {
        text: text
        for text in (
            None,
            "",
            "Version 2.0 came out on 2021-03-04 at 10:30.",
            "a" * 300_000 + "@",
        )
    }
    rows = collect_by_id(pii.redact_pii(corpus(spark, list(cases)), tagger))
    assert [rows[doc_id].text for doc_id in range(len(cases))] == list(cases.values())


def test_long_runs_of_digits_take_linear_time(tagger):
    spans_per_text = pii._detect_spans(
        pa.array(["7" * 500_000 + ".1.2.3", "1 " * 5000]), tagger
    )
    assert not any(span[3] for spans in spans_per_text for span in spans)


@pytest.mark.parametrize("rows", [[], [(None, None), ("plain", [None, (None, 0, 1)])]])
def test_pattern_detection_works_without_labelled_spans(spark, rows):
    untrained = pii.fit_tagger(
        spark.createDataFrame(
            rows, pii_examples.generate_labelled_examples(spark, 5).schema
        )
    )
    assert [
        span.kind
        for span in pii.find_pii(corpus(spark, ["a@b.c"]), untrained).first().pii
    ] == ["email"]
    assert pii.find_pii(corpus(spark, []), untrained).collect() == []
