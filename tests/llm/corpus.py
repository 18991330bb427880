"""Helpers for building small test corpora. All words, texts and vectors are synthetic."""

import random
import re
import string

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ta", "ne", "su", "ri", "po"],
    "bb": ["sch", "ung", "ö", "berg", "ei", "tz", "heit", "ver"],
    "cc": ["да", "ни", "ско", "ов", "ра", "ле", "ть", "мо"],
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id row key line lines place number version node tile shard block draw found size count"


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def random_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def documents(spark, rows):
    """Create a DataFrame from texts (IDs from 0) or tuples of leading `DOCUMENT_SCHEMA` fields."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    ).coalesce(2)


def embeddings(spark, vectors):
    rows = [
        row if isinstance(row, tuple) else (vec_id, row)
        for vec_id, row in enumerate(vectors)
    ]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(
        2
    )


def with_conflicting_columns(df, *extra_cols: str):
    """Add columns that may collide with an operator's internal ones, each set to its own name."""
    return df.selectExpr(
        "*",
        *(
            f"'{name}' AS `{name}`"
            for name in (*CONFLICTING_COLUMNS.split(), *extra_cols)
        ),
    )


def assert_conflicting_columns_unchanged(rows) -> None:
    assert all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS.split()
    )
