"""Tests for the built-in corpus queries and the corpus pipeline on the sample tables."""

import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpus import documents, random_text, with_conflicting_columns, words_of
from tierfolio.llm import queries, queries_sql
from tierfolio.llm.subwords import DEFAULT_VOCABULARY


def sample(data_dir: str, table_name: str):
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def join_with_sample(df, data_dir: str, table_name: str):
    return df.toPandas().merge(sample(data_dir, table_name).to_pandas(), on="doc_id")


@pytest.mark.parametrize(
    ("query", "statement", "table"),
    [
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS, "documents"),
        (queries.exact_top_matches, queries_sql.EXACT_TOP_MATCHES, "embeddings"),
    ],
    ids=["near_duplicate_groups", "exact_top_matches"],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement, table):
    expected = run_sql(data_dir, statement, **{table: sample(data_dir, table)})
    assert_same_rows(query(spark, data_dir), expected)


def test_nearest_neighbours_recall(spark, data_dir):
    embeddings_pdf = (
        sample(data_dir, "embeddings").to_pandas().dropna(subset="embedding")
    )
    ids = embeddings_pdf.vec_id.to_numpy()
    matrix = np.stack(embeddings_pdf.embedding).astype(float)
    expected = {
        (query_id, neighbour_id)
        for query_id, vector in zip(ids, matrix)
        if query_id % 20 == 0
        for neighbour_id in ids[ids != query_id][
            np.argsort(-matrix[ids != query_id] @ vector)[:20]
        ]
    }
    actual = {row[::2] for row in queries.nearest_neighbours(spark, data_dir).collect()}
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )


def test_deduplicated_lines_are_unique(spark, data_dir):
    texts = queries.deduplicated_lines(spark, data_dir).toPandas().text
    assert len(texts) == len(sample(data_dir, "documents"))
    assert (
        texts.str.split("\n")
        .explode()
        .dropna()
        .loc[lambda lines: lines.str.strip() != ""]
        .is_unique
    )


def test_held_out_language_accuracy(spark, data_dir):
    result = join_with_sample(
        queries.document_languages(spark, data_dir), data_dir, "documents"
    )
    assert (
        result.held_out == [zlib.crc32(b"%d" % n) % 4 == 2 for n in result.doc_id]
    ).all()
    held_out = result[result.held_out].dropna(subset=["text", "lang"])
    assert (held_out.lang_pred == held_out.lang).mean() > 0.97


def test_held_out_toxicity_f1_score(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    result = join_with_sample(
        queries.toxicity_scores(spark, data_dir).where("held_out"), data_dir, "labels"
    )
    for y_pred in (result.predicted, result.flagged):
        assert (
            2 * (y_pred * result.toxic).sum() / (y_pred.sum() + result.toxic.sum())
            > 0.85
        )


def test_held_out_attention_score_is_comparable_to_unigram_baseline(spark, data_dir):
    result = join_with_sample(
        queries.language_model_scores(spark, data_dir), data_dir, "documents"
    )
    assert len(result) == len(sample(data_dir, "documents"))
    assert (result.n_tokens == [len(words_of(text)) + 1 for text in result.text]).all()
    assert (result.train_tokens == result.n_tokens[~result.held_out].sum()).all()
    assert (
        result.score[result.held_out].sum()
        > 1.1 * result.base_score[result.held_out].sum()
    )


def test_detects_license_notices_without_false_positives(spark, data_dir):
    result = join_with_sample(
        queries.document_licenses(spark, data_dir), data_dir, "documents"
    )
    text = result.text.fillna("")
    assert (
        result.licenses[text.str.contains("Released under the MIT License")]
        .str.contains("MIT")
        .all()
    )
    assert (result.licenses[~text.str.contains("licen|rights", case=False)] == "").all()


def test_packed_checksums_match_tokenizer_ids(spark, small_data):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )
    result = join_with_sample(
        queries.packed_sequences(spark, small_data), small_data, "documents"
    )
    assert result.doc_id.nunique() == len(sample(small_data, "documents"))
    for (_, text), chunks in result.groupby(["doc_id", "text"]):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        assert chunks.length.sum() == len(ids)
        for chunk in chunks.itertuples():
            assert chunk.ids_crc32 == zlib.crc32(
                ids[chunk.start : chunk.start + chunk.length]
            )


def test_source_mix_upsamples_word_count_to_150_percent(spark, data_dir):
    result = queries.source_mix(spark, data_dir).toPandas()
    assert result.taken.sum() == pytest.approx(1.5 * result["size"].sum(), rel=0.01)


def test_pipeline_packs_sequences_near_capacity(spark, small_data):
    lengths = (
        corpus_pipeline.run(spark, small_data)
        .toPandas()
        .groupby("sequence_id")
        .length.sum()
    )
    assert lengths.max() == 1024 and lengths.mean() > 1000


def run_stages(spark, docs) -> list[Counter]:
    doc_counts = []
    for name, stage in corpus_pipeline.STAGES:
        result = stage(
            spark,
            with_conflicting_columns(docs, "score", "copies", "kept", "lines_removed"),
            "",
        )
        assert name == "packing" or result.dtypes == docs.dtypes
        docs = spark.createDataFrame(result.toArrow(), result.schema)
        doc_counts.append(
            Counter(
                row.doc_id for row in docs.collect() if not row.asDict().get("start")
            )
        )
    return doc_counts


def test_each_stage_outputs_expected_documents(spark):
    rng = random.Random(0)
    text, other_text, long_text = (
        random_text(rng, num_words) for num_words in (300, 300, 100_000)
    )
    texts = {
        1: None,
        2: "",
        3: "12 34",
        4: text,
        5: text,
        6: f"{text} ka lo",
        None: other_text,
        7: long_text,
    }
    rows = [
        (doc_id, text, "aa", "long" if text is long_text else None)
        for doc_id, text in texts.items()
    ]
    docs = documents(spark, rows + rows[3:4]).withColumn(
        "n_chars", lit(None).cast("long")
    )
    after_language_id, after_line_dedup, after_near_dedup, mixed, packed = run_stages(
        spark, docs
    )
    assert after_language_id == Counter([4, 4, 5, 6, 7, None])
    assert after_line_dedup == Counter([4, 4, 6, 7, None])
    assert after_near_dedup == Counter([4, 4, 7, None])
    assert mixed == packed == {4: 4, None: 2, 7: 1}


def test_all_stages_handle_empty_input(spark):
    assert not any(
        run_stages(spark, documents(spark, []).withColumn("n_chars", col("doc_id")))
    )
