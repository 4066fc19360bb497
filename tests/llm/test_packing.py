from collections import defaultdict
from itertools import accumulate
from math import ceil
from random import Random

import numpy as np
import pytest

from bassin.llm.packing import (
    DOT_PRODUCT,
    RESIDUAL_NORM,
    SequenceCapacity,
    assemble_sequences,
    best_fit,
    split_into_pieces,
    pack,
)
from bassin.operators.frames import create_small_dataframe
from tests.llm.corpus import packed, unpacked, with_placeholder_columns
from tests.support import rows


@pytest.mark.parametrize("rule", [RESIDUAL_NORM, DOT_PRODUCT])
def test_best_fit_selects_best_sequence_within_all_capacity_limits(rule):
    capacity = SequenceCapacity(64, 4, 1024, (1, 0.5, 0.25), rule)
    rng = Random(0)
    lengths = [rng.randint(1, 32) for _ in range(300)]
    loads = {}
    expected = []
    for piece_idx, length in enumerate(lengths):
        demand = np.array([length, 1, length**2]) / capacity.limits
        costs = {
            sequence_id: np.dot(
                capacity.weights,
                (1 - load - demand) ** 2 if rule == RESIDUAL_NORM else -load * demand,
            )
            for sequence_id, load in loads.items()
            if (load + demand <= 1).all()
        }
        expected.append(min(costs, key=costs.get, default=piece_idx))
        loads[expected[-1]] = loads.get(expected[-1], 0) + demand
    assert best_fit(np.array(lengths), capacity)[0].tolist() == expected


def test_splits_only_long_documents_with_remainder_in_first_piece(spark):
    encoded = [(size, packed(range(size))) for size in (0, 1, 4, 5, 8)] + [(None, None)]
    docs = with_placeholder_columns(
        create_small_dataframe(spark, encoded, "doc_id bigint, ids binary"),
        "piece length cut",
    )
    pieces = rows(
        split_into_pieces(docs, SequenceCapacity(4)),
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
    )
    assert [piece[:4] for piece in pieces] == [
        (1, 0, 0, 1),
        (4, 0, 0, 4),
        (5, 0, 0, 1),
        (5, 1, 1, 4),
        (8, 0, 0, 4),
        (8, 1, 4, 4),
    ]
    assert all(
        unpacked(ids) == list(range(start, start + length))
        for _, _, start, length, ids in pieces
    )


@pytest.mark.parametrize(
    "capacity",
    [SequenceCapacity(128), SequenceCapacity(128, documents=3, attention=5000)],
)
def test_pools_pack_each_token_once_within_capacity_limits(spark, capacity):
    rng = Random(0)
    encoded = [
        (rng.choice([None, 7]), packed([size] * size))
        for size in rng.choices(range(1, 200), k=600)
    ]
    docs = with_placeholder_columns(
        create_small_dataframe(spark, encoded, "doc_id bigint, ids binary"),
        "row pool offset",
    )
    packed_df = pack(split_into_pieces(docs, capacity), capacity, pool_size=300)
    sequences = defaultdict(list)
    for sequence_id, *piece in rows(
        packed_df, "sequence_id", "offset", "length", "ids"
    ):
        sequences[sequence_id].append(piece)
    assembled = {
        sequence_id: rest for sequence_id, *rest in rows(assemble_sequences(packed_df))
    }
    for sequence_id, pieces in sequences.items():
        offsets, lengths, ids = zip(*pieces)
        assert offsets == (0, *accumulate(lengths[:-1]))
        assert np.less_equal(
            (sum(lengths), len(lengths), sum(size**2 for size in lengths)),
            capacity.limits,
        ).all()
        assert assembled[sequence_id] == [b"".join(ids), list(offsets)]
    tokens = sorted(token for ids, _ in assembled.values() for token in unpacked(ids))
    assert tokens == sorted(token for _, ids in encoded for token in unpacked(ids))
    assert capacity.attention or len(sequences) <= 1.02 * ceil(len(tokens) / 128)


def test_pieces_with_invalid_length_get_separate_sequences(spark):
    pieces_df = create_small_dataframe(
        spark, [[None], [-1], [9], [0], [2], [2]], "length int"
    )
    assert rows(
        pack(pieces_df, SequenceCapacity(4)).groupBy("sequence_id").count(), "count"
    ) == [(1,), (1,), (1,), (3,)]
    assert pack(pieces_df.limit(0)).isEmpty()
