"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All
stages except the last return the columns of the documents table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tierfolio.llm.batches import limit_arrow_batches
from tierfolio.llm.language_id import LanguageIdentifier
from tierfolio.llm.line_dedup import dedupe_lines
from tierfolio.llm.mixing import cycling_weights, mix_documents
from tierfolio.llm.near_dedup import drop_near_duplicates, near_duplicates
from tierfolio.llm.packing import pack_documents
from tierfolio.llm.words import WORD_PATTERN
from tierfolio.runtime import new_scratch_path
from tierfolio.sources.tables import read_with_inferred_schema

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Minimum fraction of a document that must be in a single language.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on labelled documents and drop texts with no dominant language.

    Null texts and texts without letters are dropped. Returns no rows if no document is labelled.
    """
    limit_arrow_batches(spark)
    identified_df = LanguageIdentifier.fit(docs).identify(docs)
    return identified_df.filter(col("score") >= MIN_LANGUAGE_SCORE).select(
        DOCUMENT_COLUMNS
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and drop documents left blank.

    Documents that were already null or blank are kept. `n_chars` is recomputed for modified texts.
    """
    is_modified = col("lines_removed") > 0
    return (
        dedupe_lines(docs)
        .filter(~is_modified | col("text").rlike(WORD_PATTERN))
        .withColumn(
            "n_chars", when(is_modified, length("text")).otherwise(col("n_chars"))
        )
        .select(DOCUMENT_COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id in each near-duplicate group (5-word shingles, similarity 0.8).

    Rows with no words or a null doc_id are not grouped and are always kept.
    """
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs, near_duplicates(docs)).select(DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to 150% of the input word count, with source weights cycling 3, 1, 2.

    Each document appears at most twice and keeps its original doc_id.
    """
    mixed_df = mix_documents(docs, cycling_weights([3, 1, 2]), volume=1.5, max_epochs=2)
    return mixed_df.select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, and pack the chunks into 1024-token sequences."""
    limit_arrow_batches(spark)
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output to shared scratch space."""
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
