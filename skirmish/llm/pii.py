"""Detection and redaction of personally identifiable information (PII).

Four strictly formatted kinds of PII are detected with regexes and validation checks. A conditional random
field (CRF), trained on a small labelled dataset, covers the rest: secrets, names, addresses, account numbers,
and loosely formatted card or phone numbers. Spark applies both to each full text without a shuffle.
"""

import re
import string
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length, xxhash64

from skirmish.llm import crf
from skirmish.llm.frames import Fields, map_texts, sanitize_text, with_struct_fields

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPANS_SCHEMA = (
    "pii array<struct<kind: string, start: long, stop: long, by_pattern: boolean>>"
)


def fit_tagger(
    examples: DataFrame, max_examples: int = 5000, max_chars: int = 500
) -> crf.Tagger:
    """Train a CRF tagger on rows of `text` and `spans`, each with a `kind` and code point `start` and `stop`.

    To bound the data collected to the driver, at most `max_examples` texts of up to `max_chars` characters
    are sampled by hash. Null or incomplete spans are ignored. A tagger trained without spans predicts none.
    """
    short_examples_df = examples.select(sanitize_text().alias("text"), "spans").filter(
        length("text") <= max_chars
    )
    sample = (
        short_examples_df.orderBy(xxhash64("text", "spans"))
        .limit(max_examples)
        .toArrow()
    )
    get_fields = itemgetter("kind", "start", "stop")
    spans_by_row = [
        [get_fields(span) for span in spans or [] if span]
        for spans in sample["spans"].to_pylist()
    ]
    return crf.train(
        sample["text"].combine_chunks(),
        [[span for span in spans if None not in span] for spans in spans_by_row],
    )


def find_pii(docs: DataFrame, tagger: crf.Tagger) -> DataFrame:
    """Add a `pii` column with the PII spans in each full text, as code point offsets with an exclusive stop.

    `by_pattern` marks regex matches: email addresses, IPv4 addresses, Luhn-valid card numbers of 16 to 19
    digits, and international phone numbers of 8 to 15 digits. A tagger span is dropped if a regex match
    contains it, or overlaps it and has the same kind. Spans are sorted by kind (email, ip, card, phone, then
    the rest by name), then by start. Null or empty text has no spans. Each row is scanned independently.
    """

    def detect_batches(batches: Iterator[pa.Array]) -> Iterator[Fields]:
        return ([_detect_spans(texts, tagger)] for texts in batches)

    return with_struct_fields(docs, map_texts(detect_batches, _SPANS_SCHEMA))


def redact_pii(docs: DataFrame, tagger: crf.Tagger) -> DataFrame:
    """Replace each span that `find_pii` detects in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged into one placeholder with the first span's kind. Null text stays null.
    """

    def redact_batches(batches: Iterator[pa.Array]) -> Iterator[Fields]:
        for texts in batches:
            indexed_spans = enumerate(_detect_spans(texts, tagger))
            yield [
                [
                    _mask_spans(texts[row].as_py(), spans) if spans else None
                    for row, spans in indexed_spans
                ]
            ]

    return docs.withColumn(
        "text", coalesce(map_texts(redact_batches, "masked string")["masked"], "text")
    )


def _detect_spans(
    texts: pa.Array, tagger: crf.Tagger
) -> list[list[tuple[str, int, int, bool]]]:
    detectors = {
        "email": _find_emails,
        "ip": _find_ip_addresses,
        "card": _find_card_numbers,
        "phone": _find_phone_numbers,
    }
    spans_by_row = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(pc.match_substring_regex(texts, "[0-9@]")):
        text = texts[row].as_py()
        spans_by_row[row] = [
            (kind, *span, True)
            for kind, detect in detectors.items()
            for span in detect(text)
        ]

    crf_spans_by_row: dict[int, list[crf.Span]] = {}
    for row, span in crf.tag(texts, tagger):
        crf_spans_by_row.setdefault(row, []).append(span)
    kind_order = {
        kind: rank
        for rank, kind in enumerate(dict.fromkeys([*detectors, *tagger.kinds]))
    }
    for row, spans in crf_spans_by_row.items():
        spans_by_row[row] = sorted(
            spans_by_row[row] + _filter_redundant_spans(spans, spans_by_row[row]),
            key=lambda span: (kind_order[span[0]], span[1]),
        )
    return spans_by_row


def _filter_redundant_spans(
    crf_spans: list[crf.Span], regex_spans: list[tuple]
) -> list[tuple]:
    """Drop CRF spans that are contained in a regex span or overlap one of the same kind."""
    kinds, starts, stops = (np.array(column) for column in zip(*crf_spans))
    is_new = np.ones(len(crf_spans), bool)
    for kind in {span[0] for span in regex_spans}:
        regex_starts, regex_stops = np.array(
            [(-1, -1), *(span[1:3] for span in regex_spans if span[0] == kind)]
        ).T
        is_new &= (
            regex_stops[np.searchsorted(regex_starts, starts, "right") - 1] < stops
        )
        is_new &= (kinds != kind) | (
            regex_stops[np.searchsorted(regex_starts, stops) - 1] <= starts
        )
    return [(*span, False) for span, keep in zip(crf_spans, is_new) if keep]


def _mask_spans(text: str, spans: list[tuple]) -> str:
    text_parts, cursor = [], 0
    for kind, start, stop, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            text_parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, stop)
    return "".join(text_parts) + text[cursor:]


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans. Anchoring on `@` keeps the search linear; starting at the local part would be quadratic."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART)
        )
        if start < domain.start():
            yield start, domain.end()
        search_start = domain.end() if start < domain.start() else domain.start()


def _find_ip_addresses(text: str) -> Iterator[tuple[int, int]]:
    return (
        match.span()
        for match in _IP.finditer(text)
        if all(float(octet) <= 255 for octet in match[0].split("."))
    )


def _find_card_numbers(text: str) -> Iterator[tuple[int, int]]:
    for match in _CARD.finditer(text):
        digits = [int(digit) for digit in reversed(match[0]) if digit.isdigit()]
        if (
            16 <= len(digits) <= 19
            and (sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])) % 10
            == 0
        ):
            yield match.span()


def _find_phone_numbers(text: str) -> Iterator[tuple[int, int]]:
    return (
        match.span()
        for match in _PHONE.finditer(text)
        if 8 <= sum(map(str.isdigit, match[0])) <= 15
    )
