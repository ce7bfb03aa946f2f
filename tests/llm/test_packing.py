import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    packed,
    read_texts,
)
from tests.support import sort_rows, collect_sorted_rows
from tillmart.llm.packing import assemble_sequences, best_two_fit, pack_documents
from tillmart.llm.queries import packed_pieces


def pack_bins(lengths: list[int], capacity: int) -> list[list[int]]:
    patterns = best_two_fit(np.bincount(lengths, minlength=capacity + 1))
    return [pattern.lengths for pattern in patterns for _ in range(pattern.repeats)]


def reference_pack_bins(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= capacity - sum(current_bin[:-1])
        ]
        if len(current_bin) > 1 and pairs:
            remaining = sorted([*remaining, current_bin.pop()], reverse=True)
            for length in max(pairs, key=lambda pair: (sum(pair), pair[1])):
                current_bin.append(length)
                remaining.remove(length)
        bins.append(current_bin)
    return bins


def expected_pieces(doc_id: int | None, ids: list[int], capacity: int) -> list[tuple]:
    ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
    spans = enumerate((max(end - capacity, 0), end) for end in ends)
    return [
        (doc_id, piece, start, end - start, zlib.crc32(packed(ids[start:end])))
        for piece, (start, end) in spans
    ]


def sequence_sizes(pieces) -> list[int]:
    """Return each sequence's token count, asserting that sequence IDs and offsets are contiguous from 0."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_rows(
        pieces, "sequence_id", "offset", "length"
    ):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    assert list(sequences) == list(range(len(sequences)))
    return [sum(lengths) for lengths in sequences.values()]


def test_swapping_one_piece_for_two_saves_a_sequence():
    # Greedy packing alone produces [5, 4], [4, 3, 2] and [2].
    assert pack_bins([5, 4, 4, 3, 2, 2], 10) == [[5, 3, 2], [4, 4, 2]]


@pytest.mark.parametrize("seed", range(5))
def test_histogram_packing_matches_per_piece_reference(seed):
    rng = random.Random(seed)
    for _ in range(40):
        lengths = rng.choices(rng.sample(range(1, 41), rng.randint(1, 12)), k=60)
        assert pack_bins(lengths, 40) == reference_pack_bins(lengths, 40)


def test_packing_plan_does_not_grow_with_corpus_size():
    counts = np.random.default_rng(0).integers(0, 10**10, 1025)
    patterns = list(best_two_fit(counts))
    assert len(patterns) < 3000
    assert (
        sum(len(pattern.lengths) * pattern.repeats for pattern in patterns)
        == counts[1:].sum()
    )


def test_packs_and_assembles_all_edge_case_rows(odd_docs, vocabulary, tokenizer):
    pieces = pack_documents(odd_docs, vocabulary, capacity=128)
    expected = (
        piece
        for row in EDGE_CASE_ROWS
        for piece in expected_pieces(
            row[0], [*reference_token_ids(tokenizer, row[1]), 2], 128
        )
    )
    assert collect_sorted_rows(
        pieces, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sort_rows(expected)
    assert max(sequence_sizes(pieces)) == 128

    pieces_by_sequence = defaultdict(list)
    for sequence_id, _, doc_id, ids in collect_sorted_rows(
        pieces, "sequence_id", "offset", "doc_id", "ids"
    ):
        pieces_by_sequence[sequence_id].append((doc_id, ids))
    for sequence_id, ids, doc_ids, offsets in assemble_sequences(pieces).collect():
        expected_doc_ids, chunks = zip(*pieces_by_sequence.pop(sequence_id))
        assert (ids, doc_ids) == (b"".join(chunks), list(expected_doc_ids))
        assert offsets == list(
            accumulate((len(chunk) // 4 for chunk in chunks[:-1]), initial=0)
        )
    assert not pieces_by_sequence


@pytest.mark.parametrize("limit", [0, 100], ids=["joined", "broadcast"])
def test_packs_equal_length_pieces_across_partitions(
    spark, vocabulary, many_tasks, monkeypatch, limit
):
    monkeypatch.setattr("tillmart.llm.packing._BROADCAST_RANKS", limit)
    docs = documents(spark, [(i, "a b") for i in range(100)]).repartition(7)
    assert sequence_sizes(pack_documents(docs, vocabulary, capacity=31)) == [30] * 10


def test_packs_entire_sample_with_near_optimal_utilization(
    spark, sample_dir, tokenizer
):
    pieces = packed_pieces(spark, sample_dir)
    encoded = {
        doc_id: [*reference_token_ids(tokenizer, text), 2]
        for doc_id, text in read_texts(sample_dir).items()
    }
    expected = sorted(
        piece
        for doc_id, ids in encoded.items()
        for piece in expected_pieces(doc_id, ids, 1024)
    )
    assert (
        collect_sorted_rows(pieces, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    sizes = sequence_sizes(pieces)
    assert max(sizes) == 1024 and len(sizes) <= math.ceil(1.02 * sum(sizes) / 1024)


def test_empty_input(no_docs, vocabulary):
    assert assemble_sequences(pack_documents(no_docs, vocabulary)).collect() == []
