"""Corpus operators run with production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, struct, xxhash64

from tierfolio.llm.batches import limit_arrow_batches
from tierfolio.llm.language_id import LanguageIdentifier
from tierfolio.llm.language_model import score_with_attention
from tierfolio.llm.licenses import scan_licenses
from tierfolio.llm.line_dedup import dedupe_lines
from tierfolio.llm.mixing import cycling_weights, plan_mix
from tierfolio.llm.near_dedup import near_duplicates
from tierfolio.llm.packing import pack_documents
from tierfolio.llm.permutation_index import PermutationIndex
from tierfolio.llm.threshold_search import exact_top_k
from tierfolio.llm.toxicity import ToxicityModel, calibrate_thresholds, flag_toxic
from tierfolio.llm.unigram import score_with_unigrams
from tierfolio.runtime import materialize
from tierfolio.sources.tables import read_with_inferred_schema


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 3-word shingles and a Jaccard threshold of 0.85."""
    return near_duplicates(
        _read_documents(spark, data_dir), shingle_words=3, threshold=0.85
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th embedding."""
    vectors = read_with_inferred_schema(spark, data_dir, "embeddings")
    return PermutationIndex.build(vectors).search(
        vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line in the corpus."""
    return dedupe_lines(_read_documents(spark, data_dir).select("doc_id", "text"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", _in_fold(2, of=4))
    predictions = LanguageIdentifier.fit(docs.filter(~col("held_out"))).identify(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "entropy")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each chunk's position and checksum."""
    chunks = pack_documents(_read_documents(spark, data_dir), capacity=1024, end_id=0)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "padding",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, using labels from an 80% training split.

    `predicted` uses a fixed threshold of 0.5, while `flagged` uses the per-language threshold.
    """
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    labels = read_with_inferred_schema(spark, data_dir, "labels").filter(~held_out)
    scored = materialize(
        ToxicityModel.fit(docs, labels).score(docs).select("doc_id", "lang", "score")
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return flag_toxic(scored, calibrate_thresholds(scored, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "threshold", "flagged"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log10 probabilities under the unigram and attention models, with a 20% holdout."""
    docs = _read_documents(spark, data_dir).select(
        struct("doc_id", xxhash64("text").alias("text_hash")).alias("key"),
        _in_fold(1, of=5).alias("held_out"),
        "text",
    )
    unigram_scores = score_with_unigrams(docs, ~col("held_out"))
    attention_scores = score_with_attention(docs, ~col("held_out")).drop("held_out")
    return unigram_scores.join(attention_scores.dropDuplicates(["key"]), "key").select(
        "key.doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and the ids of the matching sentences."""
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        array_join("licenses", " ").alias("licenses"),
        "category",
        array_join("sentence_ids", " ").alias("sentence_ids"),
    )


def exact_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 inner-product matches for every 50th embedding, quantized to 1/256."""
    vectors = read_with_inferred_schema(spark, data_dir, "embeddings")
    return exact_top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5, scale=256)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan each document's contribution to a mix 1.5 times the corpus size, capped at 2 epochs."""
    docs = _read_documents(spark, data_dir)
    return plan_mix(docs, cycling_weights([3, 1, 2]), volume=1.5, max_epochs=2)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_arrow_batches(spark)
    return read_with_inferred_schema(spark, data_dir, "documents")


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership with a hash that any engine can reproduce. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
