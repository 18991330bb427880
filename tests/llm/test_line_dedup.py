import itertools
import random

import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    documents,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tierfolio.llm import joins
from tierfolio.llm.line_dedup import dedupe_lines, deletion_variants


def within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance is at most `max_edits`, using dynamic programming."""
    row = range(len(b) + 1)
    for char_a in a:
        if abs(len(a) - len(b)) > max_edits or min(row) > max_edits:
            return False
        prev_row, row = row, [row[0] + 1]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1] <= max_edits


def brute_force_dedupe_lines(texts, max_edits: int, min_chars: int) -> list[str]:
    seen_lines, deduped_texts = [], []
    for text in texts:
        output_lines = []
        for line in text.split("\n"):
            edit_limits = (
                (seen, max_edits * (min(len(seen), len(line)) >= min_chars))
                for seen in seen_lines
            )
            if not words_of(line) or not any(
                within_edit_distance(seen, line, limit) for seen, limit in edit_limits
            ):
                output_lines.append(line)
            seen_lines += [line] * bool(words_of(line))
        deduped_texts.append("\n".join(output_lines))
    return deduped_texts


def add_typos(rng: random.Random, line: str) -> str:
    for _ in range(rng.randint(0, 4)):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize(
    ("edits", "broadcast_rows"), [(0, 10**6), (1, 10**6), (1, 0), (2, 10**6)]
)
def test_random_typos_match_brute_force(spark, monkeypatch, edits, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 5)
    rng = random.Random(edits)
    base_lines = [
        "".join(rng.choices("aabé😀", k=length)) for length in [*range(24)] * 2
    ]
    texts = [
        "\n".join(add_typos(rng, line) for line in rng.choices(base_lines, k=8))
        for _ in range(70)
    ]
    result = (
        dedupe_lines(documents(spark, texts), edits, min_chars=6)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == brute_force_dedupe_lines(texts, edits, 6)


def test_emits_all_deletion_variants_with_correct_hashes():
    line = "abcadé😀"
    variants = [
        "".join(char for pos, char in enumerate(line) if pos not in deleted_positions)
        for num_deletions in range(4)
        for deleted_positions in itertools.combinations(range(len(line)), num_deletions)
    ]
    hashes, codes = (
        sum((batch.tolist() for batch in batches), [])
        for batches in zip(*deletion_variants(line, 3))
    )
    assert sorted(hashes) == sorted(
        next(deletion_variants(text, 0))[0].item() for text in variants
    )
    assert len(set(codes)) == len(variants)


def test_ignores_false_positive_candidates_and_keeps_first_line_of_hot_variant(spark):
    prefix = "the page that you are reading is "
    texts = [
        f"{prefix}ab",
        f"{prefix}ba",
        *(f"no. {chr(0x4E00 + n)} of this very long list" for n in range(2000)),
    ]
    non_empty_rows = (
        dedupe_lines(documents(spark, texts)).filter("text != ''").collect()
    )
    assert sorted(row.doc_id for row in non_empty_rows) == [0, 1, 2]


def test_supports_downstream_filter_on_document_with_many_lines(spark):
    lines = [str(i) for i in range(100_000)]
    result = dedupe_lines(documents(spark, ["\n".join([*lines, "0"])])).filter(
        "length(text) > 0"
    )
    assert result.first().text == "\n".join(lines)


def test_handles_edge_cases(spark):
    long_text = random_text(random.Random(0), 60_000)
    cases = [
        (1, None, None),
        (2, "", ""),
        (3, "a\n\n \na\n\n ", "a\n\n \n\n "),
        (4, "b\na", "b"),
        (4, "b\na", "b"),
        (None, "b\nc\n", "c\n"),
        (5, long_text, long_text),
        (6, f"{long_text[:999]}#{long_text[999:]}", ""),
    ]
    docs = with_conflicting_columns(
        documents(spark, [case[:2] for case in cases]), "lines_removed", "numbers"
    )
    result = dedupe_lines(docs).collect()
    assert sorted((row[:2] for row in result), key=str) == sorted(
        (c[::2] for c in cases), key=str
    )
    assert sum(row.lines_removed for row in result) == 5
    assert_conflicting_columns_unchanged(result)
    assert dedupe_lines(docs.limit(0)).collect() == []
