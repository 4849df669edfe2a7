from collections import defaultdict
from itertools import accumulate
from math import ceil
from random import Random
from zlib import crc32

import numpy as np
import pytest

from starmart.llm.encoders import TokenizerFile
from starmart.llm.packing import (
    DOT,
    NORM,
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
    pack_pieces,
)
from starmart.llm.queries import PACKING_TOKENIZER, packed_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    generate_text,
    read_table_records,
)
from tests.llm.test_tokens import encode_with_library
from tests.support import to_records


def get_validated_sequences(pieces, capacity):
    """Group pieces by sequence in offset order, asserting that each sequence is contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        sequences[piece["sequence_id"]].append(piece)
    for sequence in sequences.values():
        lengths = [piece["length"] for piece in sequence]
        assert [piece["offset"] for piece in sequence] == [0, *accumulate(lengths[:-1])]
        usage = (sum(lengths), len(lengths), sum(length**2 for length in lengths))
        assert all(amount <= limit for amount, limit in zip(usage, capacity.limits))
    return sequences


@pytest.mark.parametrize("rule", [NORM, DOT])
@pytest.mark.parametrize("limits", [{}, {"documents": 3}, {"attention": 3600}])
def test_best_fit_respects_limits_and_is_near_optimal(rule, limits):
    capacity = SequenceCapacity(tokens=100, rule=rule, **limits)
    lengths = -np.sort(-np.random.default_rng(1).integers(1, 61, 1000))
    pieces = [
        dict(zip(("length", "sequence_id", "offset"), x))
        for x in zip(lengths, *pack_best_fit(lengths, capacity))
    ]
    lower_bound = max(
        np.divide([lengths.sum(), len(lengths), (lengths**2).sum()], capacity.limits)
    )
    assert len(get_validated_sequences(pieces, capacity)) <= lower_bound * (
        1.25 if limits else 1.01
    )


def test_residual_weights_determine_sequence_assignment():
    lengths = np.array([80, 30, 30, 10])
    assert pack_best_fit(lengths, SequenceCapacity(100, 4, weights=(1, 0, 0)))[
        0
    ].tolist() == [0, 1, 1, 0]
    assert pack_best_fit(lengths, SequenceCapacity(100, 4, weights=(0, 1, 0)))[
        0
    ].tolist() == [0, 1, 1, 1]


def test_documents_round_trip_through_packed_sequences(spark):
    tokenizer_file = TokenizerFile.read(PACKING_TOKENIZER)
    capacity = SequenceCapacity(tokens=16)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 15,
        "a " * 16,
        "a " * 31,
        generate_text(Random(1), 3000),
    ]
    packed_df = pack_documents(documents(spark, texts), tokenizer_file, 7, capacity)
    pieces = to_records(packed_df)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    assert sequences.keys() == get_validated_sequences(pieces, capacity).keys()
    restored = [[] for _ in texts]
    for piece in sorted(pieces, key=lambda piece: piece["piece"]):
        assert piece["start"] == 16 * piece["piece"] == len(restored[piece["doc_id"]])
        restored[piece["doc_id"]] += sequences[piece["sequence_id"]][piece["offset"] :][
            : piece["length"]
        ].tolist()
    assert restored == [[*ids, 7] for ids in encode_with_library(tokenizer_file, texts)]


def test_duplicate_rows_are_distributed_across_pools_with_columns_preserved(spark):
    schema = "doc_id long, piece int, length long, pool string, offset string"
    duplicates_df = make_df(spark, [(None, 0, 5, "mine", "replaced")] * 300, schema)
    packed_df = pack_pieces(duplicates_df, SequenceCapacity(tokens=20), pool_size=50)
    pieces = to_records(packed_df)
    assert [piece["pool"] for piece in pieces] == ["mine"] * 300
    assert (
        75
        <= len(get_validated_sequences(pieces, SequenceCapacity(tokens=20)))
        <= 75 + 6
    )
    with pytest.raises(ValueError, match="length"):
        pack_pieces(
            make_df(spark, [(1, 0, 21, "", "")], schema), SequenceCapacity(tokens=20)
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            documents(spark, []), TokenizerFile.read(PACKING_TOKENIZER), 0
        ).count()
        == 0
    )


def test_packed_pieces_query_matches_reference(spark, small_data):
    docs = read_table_records(small_data, "documents")
    expected = set()
    for row, ids in zip(
        docs,
        encode_with_library(
            TokenizerFile.read(PACKING_TOKENIZER), [row["text"] for row in docs]
        ),
    ):
        chunks = np.split(np.array([*ids, 0], "<u4"), range(2048, len(ids) + 1, 2048))
        expected |= {
            (row["doc_id"], n, 2048 * n, len(chunk), crc32(chunk))
            for n, chunk in enumerate(chunks)
        }
    pieces = to_records(packed_pieces(spark, small_data))
    assert sorted(tuple(piece.values())[:5] for piece in pieces) == sorted(expected)
    assert (
        len(get_validated_sequences(pieces, SequenceCapacity()))
        <= ceil(sum(piece["length"] for piece in pieces) / 2048) + 1
    )
