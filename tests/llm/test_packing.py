import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, random_text, with_conflicting_columns
from tierfolio.llm.packing import Piece, difference, pack_documents, plan_windows
from tierfolio.llm.subwords import SubwordEncoder


def loads(windows) -> list[int]:
    return [sum(piece.length for piece in window) for window in windows]


@given(st.lists(st.integers(1, 99), min_size=1, max_size=30), st.integers(1, 8))
def test_differencing_matches_reference_with_explicit_empty_windows(
    lengths, num_windows
):
    partitions = [
        (index, [length] + [0] * (num_windows - 1))
        for index, length in enumerate(lengths)
    ]
    while len(partitions) > 1:
        (index, a), (_, b), *rest = sorted(
            partitions, key=lambda p: (p[1][-1] - p[1][0], p[0])
        )
        partitions = [(index, sorted(map(sum, zip(a, b[::-1])), reverse=True)), *rest]
    actual = loads(
        difference(
            [Piece(length, row, 0) for row, length in enumerate(lengths)], num_windows
        )
    )
    assert actual == [load for load in partitions[0][1] if load]


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 200), max_size=60),
    st.integers(1, 64),
    st.sampled_from([0, 0.05, 9]),
)
def test_packs_each_token_once_within_capacity_and_padding_limits(
    lengths, capacity, max_padding
):
    windows = plan_windows(lengths, capacity, max_padding)
    packed_tokens = [
        (p.row, p.start + n)
        for window in windows
        for p in window
        for n in range(p.length)
    ]
    assert sorted(packed_tokens) == [
        (row, n) for row, length in enumerate(lengths) for n in range(length)
    ]
    assert all(0 < load <= capacity for load in loads(windows))
    assert len(windows) * capacity - sum(lengths) <= max(
        max_padding * sum(lengths), capacity - 1
    )


def test_adds_windows_before_splitting_documents():
    assert loads(plan_windows([6] * 5, 10, max_padding=1)) == [6] * 5
    assert loads(plan_windows([6] * 5, 10, max_padding=0)) == [10] * 3


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    edge_cases = [
        (-1, None),
        (-2, ""),
        (None, "no id"),
        (-3, random_text(rng, 100_000)),
        *[(-4, "twice")] * 2,
    ]
    return [
        *enumerate(random_text(rng, rng.randint(1, 600), "bb") for _ in range(400)),
        *edge_cases,
    ]


def test_edge_case_rows_round_trip_through_dense_contiguous_sequences(spark, rows):
    docs = with_conflicting_columns(documents(spark, rows), "offset", "ids")
    pieces = pack_documents(docs, shard_bytes=2**19).collect()
    sequence_lengths = defaultdict(int)
    tokens = defaultdict(list)
    for piece in pieces:
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(tokens[piece.doc_id, piece.copy])
        tokens[piece.doc_id, piece.copy] += np.frombuffer(piece.ids, "<u4").tolist()

    encoded = SubwordEncoder().encode(pa.array([text for _, text in rows])).rows()
    expected = {
        (doc_id, 0): [*ids.tolist(), 0] for (doc_id, _), ids in zip(rows, encoded)
    }
    assert tokens == expected | {(-4, 1): expected[-4, 0]}
    assert all(
        piece.doc_tokens == len(tokens[piece.doc_id, piece.copy]) for piece in pieces
    )
    assert (
        max(sequence_lengths.values()) == 1024
        and np.mean(list(sequence_lengths.values())) > 0.985 * 1024
    )


def test_result_does_not_depend_on_partitioning(spark, rows):
    docs = documents(spark, rows[:200])
    original, repartitioned = (
        set(pack_documents(df, shard_bytes=2**16).collect())
        for df in (docs, docs.repartition(5))
    )
    assert original == repartitioned
    assert pack_documents(docs.limit(0)).collect() == []
