"""Tests for the corpus queries and pipeline, using the sample corpus and small synthetic corpora."""

import hashlib
import html
import random
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

import corpus_pipeline
from skirmish.catalog import get_reference_sql, get_module_queries
from skirmish.llm import bpe, queries
from skirmish.llm.__main__ import main
from skirmish.llm.tables import load
from tests.llm.made_up import EDGE_CASE_TEXTS, collect_by_id, apply_random_edits, prose
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    get_physical_plan,
    sample_dir,
)

QUERIES = get_module_queries(queries)
TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, score string, block string",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def write_corpus(folder: Path, **tables: list[dict]) -> str:
    for table, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(StructType.fromDDL(schema), tables.get(table, [])),
            folder / f"{table}.parquet",
        )
    return str(folder)


@pytest.fixture(scope="module")
def sample() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def documents(spark, sample) -> dict:
    return collect_by_id(load(spark, sample, "documents"))


def test_jaccard_join_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE TABLE documents AS FROM '{sample}/documents.parquet'"
        )
        expected = connection.sql(
            get_reference_sql(queries.ngram_jaccard_join, shared_terms=False)
        ).fetchall()
    assert_same_rows(queries.ngram_jaccard_join(spark, sample), expected)


def test_decontamination_flags_only_documents_containing_benchmark_items(
    spark, sample, documents
):
    items = load(spark, sample, "benchmark").collect()
    expected = [
        (n, item.item_id)
        for n, doc in documents.items()
        for item in items
        if item.text.upper() in doc.text.upper()
    ]
    assert_same_rows(
        queries.benchmark_decontamination(spark, sample).select("doc_id", "item_id"),
        expected,
    )


def test_quality_and_language_accuracy_on_held_out_data(spark, sample):
    quality_df = queries.quality_classifier(spark, sample).join(
        load(spark, sample, "labels"), "doc_id"
    )
    language_df = queries.language_id(spark, sample).join(
        load(spark, sample, "documents"), "doc_id"
    )
    assert (
        quality_df.where("held_out")
        .agg(expr("avg(int(predicted = quality))"))
        .first()[0]
        > 0.97
    )
    assert (
        language_df.where("held_out").agg(expr("avg(int(lang_pred = lang))")).first()[0]
        > 0.99
    )


def test_html_extraction_returns_full_article_text(spark, sample):
    extracted = collect_by_id(queries.html_extraction(spark, sample), "page_id")
    for page in load(spark, sample, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        assert extracted[page.page_id].text == "\n".join(filter(None, blocks))


def test_quality_rules_reject_low_quality_documents_without_python_udfs(spark, sample):
    result_df = queries.quality_rules(spark, sample)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    base_passed_df = result_df.where(~col("base_failed")).join(
        load(spark, sample, "labels"), "doc_id"
    )
    counts = Counter((row.quality, row.kept) for row in base_passed_df.collect())
    assert (
        counts[1, False] <= 0.01 * counts[1, True]
        and counts[0, False] > counts[0, True]
    )


def test_personal_data_digest_hashes_pattern_spans(spark, tmp_path):
    # The email address, IP address and SSN are synthetic.
    folder = write_corpus(
        tmp_path,
        documents=[{"doc_id": 1, "text": "é 10.0.0.1 or a@b.cd and SSN 078-05-1120"}],
    )
    base_spans = "email:14:20,ip:2:10"
    expected = (
        1,
        1,
        1,
        0,
        0,
        hashlib.sha256(base_spans.encode()).hexdigest(),
        f"{base_spans},national_id:29:40",
    )
    assert_same_rows(queries.personal_data(spark, folder), [expected])


@pytest.mark.parametrize(
    "texts", [[], EDGE_CASE_TEXTS], ids=["empty tables", "nulls, repeats and odd texts"]
)
def test_queries_return_expected_row_counts(spark, tmp_path, texts):
    id_columns = ("doc_id", "item_id", "page_id")
    rows = [
        dict.fromkeys(id_columns, row_id) | {"text": text, "html": text}
        for row_id, text in enumerate(texts)
    ] * 2
    folder = write_corpus(tmp_path, **dict.fromkeys(TABLE_SCHEMAS, rows))
    jobs = QUERIES | {"pipeline": corpus_pipeline.run}
    with ThreadPoolExecutor(4) as pool:
        counts = dict(
            zip(
                jobs,
                pool.map(
                    lambda job: len(job(spark.newSession(), folder).collect()),
                    jobs.values(),
                ),
            )
        )
    blank_count = sum(not (text or "").encode().split() for text in texts)
    expected_overrides = {
        "benchmark_decontamination": 0,
        "pipeline": len(texts) + blank_count,
    }
    assert counts == dict.fromkeys(QUERIES, len(rows)) | expected_overrides


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(0)
    clean = [prose(rng, 150) for _ in range(60)]
    item = prose(rng, 30)
    # The low-quality texts and the email address are synthetic.
    low_quality = [prose(rng, 100).replace(" ", "$$$ ") for _ in range(40)]
    pii_template = f"{prose(rng, 50)} write to {{}} soon"
    injected = [
        pii_template.format("jo@example.com"),
        clean[0],
        apply_random_edits(rng, clean[1], 1),
        f"{prose(rng, 99)} {item}",
    ]
    folder = write_corpus(
        tmp_path,
        documents=[
            {"doc_id": doc_id, "text": text}
            for doc_id, text in enumerate(clean + low_quality + injected)
        ],
        labels=[
            {"doc_id": doc_id, "quality": int(doc_id < 60)} for doc_id in range(20, 90)
        ],
        benchmark=[{"item_id": 0, "text": item}],
    )
    decoded_df = bpe.decode(corpus_pipeline.run(spark, folder), bpe.read_vocabulary())
    expected = [
        (doc_id, text, True)
        for doc_id, text in [*enumerate(clean), (100, pii_template.format("[EMAIL]"))]
    ]
    assert_same_rows(
        decoded_df.select("doc_id", col("decoded").cast("string"), "round_trips"),
        expected,
    )


def test_cli_writes_query_result(spark, tmp_path):
    folder = write_corpus(
        tmp_path, documents=[{"doc_id": 7, "text": "Released under the MIT License."}]
    )
    main(["license_scan", "--corpus", folder, "--output", f"{folder}/found"])
    assert_same_rows(
        spark.read.parquet(f"{folder}/found"), [(7, "MIT", "permissive", "MitName")]
    )
