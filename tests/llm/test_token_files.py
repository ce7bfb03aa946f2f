import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PythonException

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    packed,
    generate_text,
    read_texts,
)
from tests.support import sort_rows, collect_sorted_rows
from tillmart.llm.huffman import HuffmanCode, code_lengths
from tillmart.llm.queries import huffman_token_files
from tillmart.llm.token_files import read_token_files, write_token_files


@pytest.mark.parametrize("max_bits", [3, 4, 5])
@pytest.mark.parametrize(
    "counts", [[1, 1, 2, 4, 8, 16], [5, 5, 5, 5, 5], [1, 100, 3, 3, 9, 40], [2, 1]]
)
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    candidates = product(range(1, max_bits + 1), repeat=len(counts))
    min_total_bits = min(
        np.dot(counts, lengths)
        for lengths in candidates
        if sum(0.5**bits for bits in lengths) <= 1
    )
    lengths = code_lengths(np.array(counts), max_bits).astype(int)
    assert (np.dot(counts, lengths), (0.5**lengths).sum()) == (
        min_total_bits,
        1,
    ) and lengths.max() <= max_bits


def test_rejects_too_many_symbols_for_max_bits():
    with pytest.raises(ValueError, match="5 symbols"):
        code_lengths(np.ones(5, int), 2)


def test_codes_are_canonical():
    bits, checkpoints = HuffmanCode([3, 1, 0, 3, 2], block_size=3).encode(
        np.array([1, 4, 0, 3])
    )
    assert (bits, checkpoints.tolist()) == (bytes([0b0_10_110_11, 0b1_0000000]), [0, 6])


@pytest.mark.parametrize(
    ("kinds", "count", "max_bits"),
    [(1, 1, 18), (1, 70, 1), (40, 64, 6), (3000, 100_001, 25)],
)
def test_decodes_full_stream_and_single_block(kinds, count, max_bits):
    symbols = np.random.default_rng(0).zipf(1.3, count) % kinds
    code = HuffmanCode(code_lengths(np.bincount(symbols), max_bits), block_size=32)
    bits, checkpoints = code.encode(symbols)
    assert code.decode(bits, checkpoints, count).tolist() == symbols.tolist()
    middle = len(checkpoints) // 2
    block = symbols[32 * middle : 32 * (middle + 1)]
    assert (
        code.decode(bits, checkpoints[middle : middle + 1], len(block)).tolist()
        == block.tolist()
    )


def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, odd_docs, vocabulary, tokenizer, tmp_path
):
    write_token_files(
        odd_docs,
        str(tmp_path),
        vocabulary,
        block_size=16,
        segment_size=100,
        shard_size=30_000,
    )
    actual = collect_sorted_rows(
        read_token_files(spark, str(tmp_path)), "start", "doc_id", "ids"
    )
    expected = [
        (row[0], packed([*reference_token_ids(tokenizer, row[1]), 2]))
        for row in EDGE_CASE_ROWS
    ]
    assert sort_rows(row[1:] for row in actual) == sort_rows(expected)
    assert [doc_id for _, doc_id, _ in actual] == [
        None,
        None,
        -9,
        1,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        8,
    ]
    *start_offsets, total_tokens = accumulate(
        (len(ids) // 4 for _, _, ids in actual), initial=0
    )
    assert [start for start, _, _ in actual] == start_offsets

    segments = pq.read_table(tmp_path / "segments")
    assert len(segments["shard"].unique()) > 2
    assert sum(map(len, segments["bits"].to_pylist())) < total_tokens


def test_detects_corruption_and_rejects_overwrite(spark, vocabulary, tmp_path):
    docs_df = documents(spark, [(1, generate_text(1))])
    write_token_files(docs_df, str(tmp_path / "whole"), vocabulary)
    with pytest.raises(AnalysisException, match="exists"):
        write_token_files(docs_df, str(tmp_path / "whole"), vocabulary)

    # Write a corrupted copy by reversing the encoded bytes of each segment.
    segments = pq.read_table(tmp_path / "whole" / "segments")
    corrupted = [
        {**segment, "bits": segment["bits"][::-1]} for segment in segments.to_pylist()
    ]
    pq.write_to_dataset(
        pa.Table.from_pylist(corrupted, segments.schema),
        tmp_path / "damaged" / "segments",
    )
    (tmp_path / "damaged" / "manifest.json").write_text(
        (tmp_path / "whole" / "manifest.json").read_text()
    )
    with pytest.raises(PythonException, match="is damaged"):
        read_token_files(spark, str(tmp_path / "damaged")).collect()


def test_supports_end_id_wider_than_16_bits(spark, vocabulary, tmp_path):
    write_token_files(
        documents(spark, [(1, "a")]), str(tmp_path), vocabulary, end_id=70_000
    )
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == [
        (1, 0, packed([64, 70_000]))
    ]


def test_sample_round_trip_matches_reference_tokenizer(spark, sample_dir, tokenizer):
    expected, offset = [], 0
    for doc_id, text in sorted(read_texts(sample_dir).items()):
        ids = [*reference_token_ids(tokenizer, text), 2]
        expected.append((doc_id, offset, len(ids), zlib.crc32(packed(ids))))
        offset += len(ids)
    assert collect_sorted_rows(huffman_token_files(spark, sample_dir)) == expected


def test_handles_empty_input(spark, no_docs, vocabulary, tmp_path):
    write_token_files(no_docs, str(tmp_path), vocabulary)
    assert read_token_files(spark, str(tmp_path)).collect() == []
