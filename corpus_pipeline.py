"""Five-stage pipeline that converts raw documents to token IDs.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. Its result is
written as Parquet to the cluster's shared storage and read back, so no stage is recomputed.
All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from skirmish.llm import bpe, decontamination, jaccard, pii, quality
from skirmish.llm.frames import settle, use_small_batches
from skirmish.llm.pii_examples import generate_labelled_examples
from skirmish.llm.tables import in_fold, load


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus labels. Keep all if there are no labels."""
    use_small_batches(spark)
    train_labels = load(spark, sf_dir, "labels").filter(~in_fold(0, of=5))
    return quality.drop_low_quality(docs, quality.fit_quality(docs, train_labels))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ID per group. Documents with no words are kept."""
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the corpus benchmark. Null and empty texts are kept."""
    return decontamination.drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute `n_chars` if present. No documents are dropped."""
    redacted = pii.redact_pii(docs, pii.fit_tagger(generate_labelled_examples(spark)))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as `token_ids` and flag whether they decode to the original. Null text has no tokens."""
    use_small_batches(spark)
    encoded = bpe.encode(
        docs.select("doc_id", "text"), bpe.read_vocabulary(), round_trip=True
    )
    round_trips = col("decoded") == coalesce("text", lit("")).cast("binary")
    return encoded.select(
        "doc_id", "n_tokens", "token_ids", round_trips.alias("round_trips")
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_each),
    ("benchmark_decontamination", keep_uncontaminated),
    ("personal_data", mask_personal_data),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus `documents` table and return the token IDs of the retained documents."""
    docs = load(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        stage_output = settle(stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.release()
        docs = stage_output.rows
        previous_output = stage_output
    return docs
