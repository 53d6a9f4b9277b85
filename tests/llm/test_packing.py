"""Test that sequence packing preserves every token, needs little padding and balances cost."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    reference_token_ids,
    with_clashing_columns,
)
from wardbook.llm.packing import (
    Piece,
    pack_documents,
    build_padded_sequences,
    piece_cost,
    place_pieces,
)
from wardbook.llm.queries import PACKING_VOCABULARY, cost_balanced_packing
from wardbook.llm.tokenizing import get_vocabulary_path
from wardbook.session import setting


def pack(docs, **options):
    return pack_documents(
        docs, get_vocabulary_path(PACKING_VOCABULARY), end_id=1, **options
    )


def brute_force_packing(sizes: list[int], capacity: int, weight: float) -> list[Piece]:
    sequence_ids = range(-(-sum(sizes) // capacity))
    used_tokens = [0] * len(sequence_ids)
    costs = [0.0] * len(sequence_ids)
    pieces = []
    pending = [(-size, doc_index, 0) for doc_index, size in enumerate(sizes)]
    while pending:
        pending.remove(longest := min(pending))
        size, doc_index, start = -longest[0], *longest[1:]
        target = min(
            sequence_ids,
            key=lambda seq_id: (
                max(used_tokens[seq_id] + size - capacity, 0),
                costs[seq_id],
            ),
        )
        length = min(size, capacity - used_tokens[target])
        pieces.append(Piece(target, used_tokens[target], doc_index, start, length))
        used_tokens[target] += length
        costs[target] += piece_cost(length, weight)
        pending += [(length - size, doc_index, start + length)] * (size > length)
    return pieces


def sequence_lengths(pieces: list) -> list[int]:
    """Return each sequence's token count, asserting that its pieces are contiguous."""
    used_tokens = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == used_tokens[piece.sequence_id] and piece.length > 0
        used_tokens[piece.sequence_id] += piece.length
    assert list(used_tokens) == list(range(len(used_tokens)))
    return list(used_tokens.values())


@pytest.mark.parametrize("seed", range(20))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(seed):
    sizes = random.Random(seed).choices(
        [1, 2, 3, 7, 7, 20, 31, 32, 33, 64, 100], k=4 * seed
    )
    assert list(place_pieces(sizes, 32, 0.25)) == brute_force_packing(sizes, 32, 0.25)


def test_balances_sequence_costs_better_than_naive_concatenation():
    # Cap document length so that no single document makes its sequence a cost outlier.
    sizes = np.minimum(
        np.random.default_rng(0).lognormal(5, 0.8, 3000).astype(int) + 1, 512
    )
    sequence_ids, _, _, _, lengths = np.array(
        list(place_pieces(sizes.tolist(), 2048, 1e-3))
    ).T
    balanced_costs = np.bincount(sequence_ids, piece_cost(lengths, 1e-3))
    boundaries = np.union1d(np.cumsum(sizes), np.arange(0, sizes.sum(), 2048))
    naive_costs = np.bincount(
        boundaries[:-1] // 2048, piece_cost(np.diff(boundaries), 1e-3)
    )
    assert (
        balanced_costs.max() < 1.01 * balanced_costs.mean()
        and naive_costs.max() > 1.1 * naive_costs.mean()
    )


def test_packs_every_token_of_edge_case_rows_exactly_once(spark):
    rows = make_edge_case_rows()
    options = {"capacity": 256, "pool_bytes": 20_000}
    packed_df = pack(with_clashing_columns(documents(spark, rows)), **options)
    pieces = packed_df.collect()
    assert max(sequence_lengths(pieces)) == 256

    tokenized_rows = zip(
        rows,
        reference_token_ids(PACKING_VOCABULARY, [text for _, text in rows]),
        strict=True,
    )
    expected = Counter(
        (doc_id, len(ids), *token)
        for (doc_id, _), ids in tokenized_rows
        for token in enumerate(ids)
    )
    assert expected == Counter(
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in pieces
        for token in enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
    )
    with setting(spark, "spark.sql.shuffle.partitions", "3"):
        assert collect_sorted_rows(
            pack(documents(spark, rows[::-1], partitions=5), **options)
        ) == collect_sorted_rows(packed_df)


def test_heavily_duplicated_row_is_packed_in_chunks(spark):
    pieces = pack(
        documents(spark, [(1, "one two three")] * 3000), capacity=50, pool_bytes=505
    ).collect()
    lengths = sequence_lengths(pieces)
    assert sum(lengths) == 4 * 3000 and 240 < len(lengths) <= 252


@pytest.mark.parametrize("repeated", [(1, "one two three"), (None, None)])
def test_heavily_duplicated_row_is_distributed_evenly_across_tasks(spark, repeated):
    rows = [(n, "x") for n in range(2, 1002)] + [repeated] * 2001
    packed_df = pack(documents(spark, rows, partitions=1), capacity=50, pool_bytes=400)
    assert Counter(
        piece.doc_id for piece in packed_df.where("start = 0").collect()
    ) == Counter(row[0] for row in rows)
    assert max(sequence_lengths(packed_df.collect())) == 50

    first_pieces = (
        spark.read.parquet(*packed_df.inputFiles()).where("start = 0").collect()
    )
    assert sorted(
        Counter(
            piece.task for piece in first_pieces if piece.doc_id == repeated[0]
        ).values()
    ) == [250] * 7 + [251]
    assert collect_sorted_rows(
        pack(documents(spark, rows[::-1], partitions=5), capacity=50, pool_bytes=400)
    ) == collect_sorted_rows(packed_df)


def test_sequences_are_padded_to_capacity(spark):
    [sequence] = build_padded_sequences(
        pack(documents(spark, [(1, "one two"), (2, None)]), capacity=8), 9, 8
    ).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        *reference_token_ids(PACKING_VOCABULARY, ["one two"])[0],
        1,
        9,
        9,
        9,
        9,
    ]
    assert sequence.lengths == [3, 1]


def test_empty_input_returns_no_pieces(spark):
    assert pack(documents(spark, [])).collect() == []


def test_packs_sample_corpus_with_low_padding_overhead(spark, data_dir):
    doc_ids, texts = zip(
        *collect_sorted_rows(
            spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
        ),
        strict=True,
    )
    tokens_by_doc = dict(
        zip(doc_ids, reference_token_ids(PACKING_VOCABULARY, texts), strict=True)
    )
    pieces = cost_balanced_packing(spark, data_dir).collect()
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 2048 and sum(lengths) == sum(
        map(len, tokens_by_doc.values())
    ) > 0.995 * 2048 * len(lengths)
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(tokens_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
