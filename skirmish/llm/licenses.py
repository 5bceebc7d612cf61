"""Rule-based licence detection using sentence matching.

Implements the method of German, Manabe and Inoue, "A sentence-matching method for automatic license
identification of source code files" (2010). Text is split into sentences, and those with legal keywords
are normalised and mapped to the identifiers of known licence sentences. Ordered rules then consume
identifier sequences, so a longer licence takes precedence over one it contains. Every step is a
row-level column expression, so no shuffle is needed.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from skirmish.llm.frames import sanitize_text, with_struct_fields
from skirmish.llm.license_terms import (
    CATEGORIES,
    LEGAL_KEYWORDS,
    NON_GRANT_PATTERNS,
    RULES,
    SENTENCE_PATTERNS,
    SPELLING_REPLACEMENTS,
)

UNKNOWN = "Unknown"

_COMMENT_MARKS = r"(?m)^[ \t]*+(?:[/*#;%>]++|--|<!--)|\*/|-->"
_SENTENCE_END = r"(?<=[.:])(?<!\b[vV]\.)[^\s\p{L}\p{N}]{0,8}+\s|\n[ \t\r]*+\n"
_TAG_LINE = r'(?im)(?:spdx-license-identifier:|@licen[cs]e\b|^[ \t]*+"?licen[cs]e"?[ \t]*+[:=])([^\n]*+)'
_NON_GRANT_CLAUSE = (
    rf"\b(?:{'|'.join(NON_GRANT_PATTERNS)})\b.*?(?=\b(?:but|now|instead)\b|$)"
)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Add the `licenses` granted by each full text, with their category and supporting sentence identifiers.

    `licenses` holds sorted SPDX-style names. `license_category` is their most restrictive category
    (`permissive`, `copyleft`, `restricted` or `proprietary`), `unknown` if no rule matches the legal text,
    or `none`. `license_sentences` lists the identifiers of the legal sentences in order. "All rights
    reserved" yields `Proprietary` only without a grant; otherwise it is treated as part of a copyright line.
    Licences that are negated, or only mentioned in the full text of another licence, are excluded.

    Null or empty text has no licences. Each row is scanned independently.
    """
    sentences_df = with_struct_fields(
        docs, struct(_sentence_identifiers(sanitize_text()).alias("license_sentences"))
    )
    licenses_df = sentences_df.withColumn(
        "licenses", _apply_rules(col("license_sentences"))
    )
    return licenses_df.withColumn(
        "license_category",
        _categorise_licenses(col("licenses"), col("license_sentences")),
    )


def _sentence_identifiers(text: Column) -> Column:
    keyword_pattern = f"(?i){'|'.join(LEGAL_KEYWORDS)}"
    cleaned_text = regexp_replace(
        regexp_replace(text, _COMMENT_MARKS, " "),
        _TAG_LINE,
        "\n\nLicensed under $1\n\n",
    )
    sentences = F.filter(
        split(cleaned_text, _SENTENCE_END),
        lambda sentence: sentence.rlike(keyword_pattern),
    )
    identifiers = flatten(
        transform(transform(sentences, _normalise), _identify_sentence)
    )
    return when(text.rlike(keyword_pattern), identifiers).otherwise(
        array().cast("array<string>")
    )


def _normalise(sentence: Column) -> Column:
    """Reduce to single-spaced lowercase words and versions, standardise spellings and drop non-grant clauses."""
    cleaned = trim(
        regexp_replace(
            lower(sentence), r"(?:[^a-z0-9.]|(?<![0-9])\.|\.(?![0-9]))++", " "
        )
    )
    canonical = reduce(
        lambda text, rule: regexp_replace(text, rf"\b(?:{rule[0]})\b", rule[1]),
        SPELLING_REPLACEMENTS,
        cleaned,
    )
    return regexp_replace(canonical, _NON_GRANT_CLAUSE, "")


def _identify_sentence(sentence: Column) -> Column:
    """Return the identifiers of the patterns that match `sentence`, ordered by position, or `Unknown` if none do."""
    matches = [
        when(
            sentence.rlike(pattern),
            struct(
                regexp_instr(sentence, lit(pattern)).alias("at"),
                transform(
                    regexp_extract_all(sentence, lit(pattern), 0),
                    _make_rewriter(pattern, identifier),
                ).alias("names"),
            ),
        )
        for identifier, pattern in SENTENCE_PATTERNS.items()
    ]
    identifiers = flatten(sort_array(array_compact(array(*matches)))["names"])
    return transform(
        array(identifiers),
        lambda ids: when(size(ids) > 0, ids).otherwise(lit([UNKNOWN])),
    )[0]


def _make_rewriter(pattern: str, replacement: str):
    return lambda match: regexp_replace(match, f"^(?:{pattern})$", replacement)


def _apply_rules(identifiers: Column) -> Column:
    """Apply the rules in order, replacing each match with `<licence>`, and return the sorted distinct licences."""
    sequence = concat(lit(" "), array_join(identifiers, " "), lit(" "))
    for pattern, license_name in RULES:
        sequence = regexp_replace(
            sequence, f"(?<= )(?:{pattern})(?= )", f"<{license_name}>"
        )
    licenses = sort_array(
        array_distinct(regexp_extract_all(sequence, lit("<([^>]+)>")))
    )
    return when(size(identifiers) > 0, licenses).otherwise(identifiers)


def _categorise_licenses(licenses: Column, identifiers: Column) -> Column:
    def has_matching_license(pattern: str) -> Column:
        return exists(licenses, lambda name: name.rlike(pattern))

    category_exprs = [
        when(has_matching_license(pattern), category)
        for category, pattern in CATEGORIES.items()
    ]
    return coalesce(
        *category_exprs, when(size(identifiers) > 0, "unknown"), lit("none")
    )
