"""From raw documents to token ids: filter by language, deduplicate, decontaminate, pseudonymize and encode.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` contains `documents.parquet` and
`benchmark.parquet`. Every stage except the last preserves its input columns.

The stages share executors, and the near-duplicate join fills their heaps. Stages whose Python code runs lazily, at
write time, therefore leave the session configured for small Arrow batches, unless a batch size is already set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from riskline.llm import decontamination, jaccard, language, pieces, pii
from riskline.llm.batches import use_small_batches
from riskline.llm.queries import get_pseudonym_key, read_corpus_table
from riskline.sources.scratch import Scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language profiles from the `lang` labels and drop texts that match none, are null or have no letters.

    If no labelled document contains a letter, no profiles can be fitted, and only documents without letters
    are dropped.
    """
    use_small_batches(spark)
    profiles = language.fit_language_profiles(docs)
    return (
        language.filter_identified_documents(docs, profiles)
        if profiles.languages
        else docs.filter(docs["text"].rlike(r"\p{L}"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per cluster of documents linked by 80% Jaccard similarity of 5-word shingles."""
    return jaccard.remove_near_duplicates(docs)


def remove_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    use_small_batches(spark)
    return decontamination.remove_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms and recompute `n_chars` if present. All rows are kept, and null text stays null."""
    pseudonymized = pii.pseudonymize(docs, get_pseudonym_key(spark))
    return (
        pseudonymized.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else pseudonymized
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id` and SentencePiece `token_ids`, validated by a round-trip decode."""
    use_small_batches(spark)
    return pieces.encode(docs, pieces.load_model())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_quotes),
    ("pii", pseudonymize),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's documents. Each result is stored below `spark.checkpoint.dir` for the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_scratch = None
    for _, stage in STAGES:
        scratch = Scratch(spark)
        docs = scratch.store(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.remove()
        previous_scratch = scratch
    return docs
