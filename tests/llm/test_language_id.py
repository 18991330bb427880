import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    SYLLABLES,
    assert_conflicting_columns_unchanged,
    documents,
    random_text,
    with_conflicting_columns,
)
from tierfolio.llm.language_id import SEGMENT_BYTES, LanguageIdentifier
from tierfolio.llm.words import utf8_bytes


def brute_force_phrase_count(text: str, sample: str) -> int:
    count = 0
    for start in range(0, len(text), SEGMENT_BYTES):
        remaining = text[start : start + SEGMENT_BYTES]
        while remaining:
            match_length = max(
                n for n in range(len(remaining) + 1) if remaining[:n] in sample
            )
            remaining, count = remaining[max(match_length, 1) :], count + 1
    return count


@settings(deadline=None)
@given(
    st.text("abc", min_size=1),
    st.lists(st.text("abcd"), min_size=1),
    st.integers(1, 60),
)
def test_automaton_finds_longest_matches(sample, texts, repeats):
    texts = [texts[0] * repeats, *texts]
    (bits,), text_indices, _ = LanguageIdentifier({"x": sample}).parse(
        utf8_bytes(pa.array(texts))
    )
    phrase_counts = np.bincount(text_indices, bits, len(texts)) / math.log2(
        len(sample) + 256
    )
    assert phrase_counts == pytest.approx(
        [brute_force_phrase_count(text, sample) for text in texts]
    )


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(0)
    languages = ["aa"] * 300 + ["bb"] * 10 + ["cc"] * 3
    rows = [
        (n, random_text(rng, 60, language), language)
        for n, language in enumerate(languages)
    ]
    edge_cases = [
        (1, None, "null"),
        (2, "123", "digits"),
        (3, "unlabelled", None),
        (4, "q", "tiny"),
    ]
    return LanguageIdentifier.fit(
        with_conflicting_columns(documents(spark, rows + edge_cases + rows[-1:] * 500))
    )


def test_identifies_unseen_texts_despite_class_imbalance(spark, identifier):
    rng = random.Random(1)
    rows = [
        (0, random_text(rng, 8, lang).upper(), lang)
        for lang in SYLLABLES
        for _ in range(50)
    ]
    result = identifier.identify(documents(spark, rows)).collect()
    assert identifier.languages == ["aa", "bb", "cc", "tiny"]
    assert all(row.lang_pred == row.lang and 0.9 < row.score <= 1 for row in result)


def test_mixed_text_score_is_dominant_language_fraction(spark, identifier):
    rng = random.Random(3)
    text = (
        f"{random_text(rng, 3000, 'aa')[:9000]} {random_text(rng, 3000, 'bb')[:3000]}"
    )
    result = identifier.identify(documents(spark, [text])).first()
    assert (result.lang_pred, result.score) == ("aa", pytest.approx(0.75, abs=0.03))


def test_handles_edge_cases(spark, identifier):
    rng = random.Random(2)
    long_text = random_text(rng, 2000, "aa") + random_text(rng, 500_000, "bb")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 €!"),
        (4, long_text),
        (None, "kalo"),
        (None, "kalo"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "score", "lang_pred")
    result = identifier.identify(docs).drop("text").collect()
    assert [row.lang_pred for row in result] == ["und"] * 3 + ["bb", "aa", "aa"]
    assert [(row.score, row.entropy) for row in result[:3]] == [(0, None)] * 3
    assert_conflicting_columns_unchanged(result)
    assert identifier.identify(docs.limit(0)).collect() == []


def test_breaks_ties_alphabetically_and_is_undetermined_without_training_data(spark):
    docs = documents(spark, ["abc"])
    tied = LanguageIdentifier({"y": "abc", "x": "abc"}).identify(docs).first()
    assert (tied.lang_pred, tied.score) == ("x", 0.5)
    assert (
        LanguageIdentifier.fit(docs.limit(0)).identify(docs).first().lang_pred == "und"
    )
