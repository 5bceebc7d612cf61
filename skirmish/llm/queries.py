"""Queries that run each corpus operator with its production settings on the full tables of a data directory.

The directory contains `<table>.parquet` for `documents` (doc_id, text, lang, source, n_chars), `labels`
(doc_id, quality), `benchmark` (item_id, text) and `pages` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    sha2,
    size,
    transform,
)

from skirmish.llm import (
    bpe,
    decontamination,
    extraction,
    jaccard,
    language,
    licenses,
    pii,
    quality,
    rules,
    suffixes,
)
from skirmish.llm.pii_examples import generate_labelled_examples
from skirmish.llm.tables import in_fold, load
from skirmish.scratch import materialize


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, at a Jaccard threshold of 0.9 on three-word shingles."""
    return jaccard.cluster_near_duplicates(
        load(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each document with the benchmark items it contains, verbatim or with different values."""
    return decontamination.find_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label. A fifth of the labels is held out of training."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = in_fold(0, of=5)
    network = quality.fit_quality(
        docs, load(spark, data_dir, "labels").filter(~is_held_out)
    )
    return quality.score_quality(docs, network).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("quality_score").alias("score"),
        (col("quality_score") >= quality.MIN_QUALITY_SCORE)
        .cast("int")
        .alias("predicted"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main language and language spans. A quarter is held out of training."""
    docs = load(spark, data_dir, "documents")
    is_held_out = in_fold(2, of=4)
    return language.identify_languages(
        docs, language.fit_language_model(docs.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
        _listed(col("lang_spans"), "lang").alias("spans"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicate 200-byte substrings; return per-document counts and a digest of the remaining bytes."""
    deduplicated = suffixes.remove_duplicate_substrings(
        load(spark, data_dir, "documents"), min_bytes=200
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and their decoded bytes."""
    encoded = bpe.encode(
        load(spark, data_dir, "documents"),
        bpe.read_vocabulary(),
        packed=True,
        round_trip=True,
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article as plain text."""
    articles = extraction.extract_main_text(load(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and rule results, with cutoffs calibrated on the labels per language."""
    metrics = materialize(
        rules.compute_text_metrics(load(spark, data_dir, "documents"), stratum="lang")
    )
    results = rules.apply_rules(
        metrics, rules.calibrate_rules(metrics, load(spark, data_dir, "labels"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return results.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-matched spans."""
    tagged = pii.find_pii(
        load(spark, data_dir, "documents"),
        pii.fit_tagger(generate_labelled_examples(spark)),
    )
    pattern_spans = F.filter("pii", lambda span: span.by_pattern)

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return tagged.select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(_listed(pattern_spans, "kind"), 256).alias("base_sha256"),
        _listed(col("pii"), "kind").alias("spans"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, their category, and the legal sentences that identify them."""
    return licenses.scan_licenses(load(spark, data_dir, "documents")).select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        col("license_category").alias("category"),
        array_join("license_sentences", ",").alias("sentences"),
    )


def _listed(spans: Column, label_field: str) -> Column:
    """Format spans as a comma-separated string of `label:start:stop`."""
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span[label_field], span.start, span.stop)
        ),
        ",",
    )
