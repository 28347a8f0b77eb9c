"""Named queries over the corpus operators. Each takes a session and a directory of `<table>.parquet` files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
)

from riskline.llm import (
    backoff,
    decontamination,
    jaccard,
    language,
    licenses,
    pieces,
    pii,
    quality,
)
from riskline.sizes import repartition_across_cores

# Spark redacts settings with "secret" in their name. The default key is public, so use it only for demos.
PSEUDONYM_KEY_SETTING = "spark.riskline.pseudonym.secret"
DEMO_PSEUDONYM_KEY = "riskline trial key"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from `data_dir`, repartitioning it across cores if it is too small for Spark to split."""
    return repartition_across_cores(
        spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key, falling back to the demo key."""
    return spark.conf.get(PSEUDONYM_KEY_SETTING, DEMO_PSEUDONYM_KEY)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms and report which PII types were replaced."""
    return pii.pseudonymize_and_report(
        read_corpus_table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and perplexity under a leave-one-out trigram model."""
    return backoff.score_leave_one_out(read_corpus_table(spark, data_dir, "documents"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and score, with the count and positions of license family mentions."""
    scanned_df = licenses.scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned_df.withColumn(
        "names", F.filter("matches", lambda match: match["is_name"])
    ).select(
        "doc_id",
        "n_words",
        size("names").cast("long").alias("n_base"),
        array_min("names.start").alias("first_word"),
        array_max("names.start").alias("last_word"),
        array_join(sort_array(array_distinct("names.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's benchmark overlap: matched words, matched items and longest verbatim match."""
    docs_df, benchmark_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs_df, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        coalesce(array_max("matches.n_words"), lit(0)).alias("longest_match"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with profiles fitted on a 75% split. The rest are flagged `held_out`."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    predictions_df = language.identify_languages(
        docs_df, language.fit_language_profiles(docs_df.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and its results from the fixed-rule and peer-relative quality filters."""
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    quality_df = quality.assess_quality(read_corpus_table(spark, data_dir, "documents"))
    return quality_df.select("doc_id", *stat_columns, "base_failed", "kept", "distance")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece IDs and report whether they round-trip to the original text."""
    return pieces.encode(
        read_corpus_table(spark, data_dir, "documents"), pieces.load_model()
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.85 on four-word shingles."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return jaccard.near_duplicate_groups(docs_df, shingle_words=4, threshold=0.85)
