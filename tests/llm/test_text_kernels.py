import os
import re
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import words_of
from tierfolio.llm.batches import iter_sorted_groups, text_blocks
from tierfolio.llm.shingles import shingle_sets
from tierfolio.llm.subwords import DEFAULT_VOCABULARY, SubwordEncoder
from tierfolio.llm.words import normalize_letters, normalize_words, split_words

FRAGMENTS = [
    *"ab Z.,'\n\t\r\v\x00\x1c09éÉ×  中😀",
    "'s",
    "'ll",
    "  ",
    "the",
    "<|endoftext|>",
]
texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
)


def make_sliced_array(values: list[str]) -> pa.Array:
    return pa.array(["before", *values, "after"])[1:-1]


@settings(deadline=None)
@given(texts)
def test_word_splitting_and_normalization_match_regex_reference(values):
    vocabulary, words = split_words(make_sliced_array(values))
    assert [vocabulary.take(row).to_pylist() for row in words.rows()] == list(
        map(words_of, values)
    )
    expected_words = ["".join(f" {word}" for word in words_of(text)) for text in values]
    assert normalize_words(make_sliced_array(values)).to_pylist() == expected_words
    expected_letters = [
        re.sub(r"[\x00-`{-\x7f]+", " ", text.lower()).rstrip(" ") for text in values
    ]
    assert normalize_letters(make_sliced_array(values)).to_pylist() == expected_letters


@settings(deadline=None)
@given(texts, st.integers(1, 5))
def test_shingle_hashing_preserves_intersection_sizes(values, width):
    raw_shingles = [
        {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(words_of, values)
    ]
    hashed_shingles = [
        set(row.tolist()) for row in shingle_sets(make_sliced_array(values), width)
    ]
    assert [len(a & b) for a in hashed_shingles for b in hashed_shingles] == [
        len(a & b) for a in raw_shingles for b in raw_shingles
    ]


@pytest.fixture(scope="module")
def encoders():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )
    tokenizer.encode_special_tokens = True
    return (
        SubwordEncoder(),
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
    )


@settings(deadline=None, max_examples=300)
@given(texts)
def test_subword_ids_match_reference_tokenizer(encoders, values):
    encoder, reference_encode = encoders
    assert [
        row.tolist() for row in encoder.encode(make_sliced_array(values)).rows()
    ] == list(map(reference_encode, values))


def test_tokenizes_long_runs_of_repeated_characters(encoders):
    encoder, reference_encode = encoders
    for text in ("a" * 300_000, "x" + " " * 300_000 + "y"):
        assert encoder.encode(pa.array([text])).values.tolist() == reference_encode(
            text
        )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        SubwordEncoder(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_blocks_preserve_whole_texts_in_order():
    blocks = list(
        text_blocks(pa.chunked_array([["a" * 500, None], [], ["b"] * 9]), 256)
    )
    assert sum((block.to_pylist() for block in blocks), []) == ["a" * 500, "", *"b" * 9]
    assert max(map(len, blocks)) <= 4


def test_groups_span_batches_up_to_max_bytes():
    batches = [
        pa.record_batch({"k": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [], [2], [2, 3])
    ]
    assert [len(group) for group in iter_sorted_groups(batches, "k")] == [1, 3, 1]
    assert [len(group) for group in iter_sorted_groups(batches, "k", max_bytes=8)] == [
        1,
        2,
        1,
        1,
    ]
