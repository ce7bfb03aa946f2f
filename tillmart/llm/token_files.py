"""On-disk storage for token ids, sorted by ascending ``doc_id`` and Huffman-coded by corpus-wide frequency.

A token folder contains:

``segments/``
    Parquet files, one per shard. Each row is a segment of whole documents: its ``shard``, its ``start`` offset in the
    shard, the ``doc_ids`` and their ``lengths``, the encoded ``bits``, the ``checkpoints`` where blocks begin, and a
    ``checksum`` of the ids. Parquet is only a container, used for splittable reads, retries and file system support.
``manifest.json``
    The ``code_lengths`` by token id, which fully define the canonical code, plus the ``block_size`` and
    ``shard_sizes`` in tokens. It is written last, so its presence marks the folder as complete.
"""

from __future__ import annotations

import json
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from tillmart.llm.huffman import HuffmanCode, code_lengths
from tillmart.llm.tokens import END_ID, ID_TYPE, make_document_encoder
from tillmart.llm.vocabulary import Vocabulary
from tillmart.llm.workers import (
    make_arrow_udf,
    build_binary_array,
    flatten_binary_array,
    map_batches,
    iter_slices,
    sanitize_text,
)
from tillmart.session import get_shuffle_partitions
from tillmart.sources.files import Location
from tillmart.sources.scratch import materialize, scratch_scope

_SEGMENT_SCHEMA = (
    "shard int, start bigint, doc_ids array<bigint>, lengths array<bigint>, bits binary, "
    "checkpoints array<bigint>, checksum bigint"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int = END_ID,
    max_bits: int = 18,
    block_size: int = 256,
    segment_size: int = 1 << 18,
    shard_size: int = 1 << 26,
) -> None:
    """Write the token ids of each ``text``, followed by ``end_id``, to a new folder. Sizes are measured in tokens.

    Null or empty text yields only ``end_id``. Rows with a null ``doc_id`` come first. Rows with a duplicate ``doc_id``
    are all written, ordered by a hash of their token ids. Empty input produces files with no documents.
    """
    spark = docs.sparkSession
    id_limit = max(vocabulary.size, end_id + 1)
    id_type = np.dtype("<u2") if id_limit <= 1 << 16 else ID_TYPE
    encode_udf = make_arrow_udf(
        spark, make_document_encoder(spark, vocabulary, end_id, id_type), "binary"
    )
    ids = encode_udf(sanitize_text("text")).alias("ids")
    with scratch_scope(spark):
        # A unique row id avoids skew by letting heavily duplicated rows spread across shards.
        row_id = monotonically_increasing_id().alias("serial")
        encoded = materialize(
            docs.select(col("doc_id").cast("bigint"), ids, row_id), compression="zstd"
        )
        counts = _count_ids(encoded, id_type, id_limit)
        code = HuffmanCode(code_lengths(counts, max_bits), block_size)

        shard_count = max(
            get_shuffle_partitions(spark), math.ceil(counts.sum() / shard_size)
        )
        sort_keys = ("doc_id", "content", "serial")
        sorted_df = encoded.withColumn("content", xxhash64("ids")).repartitionByRange(
            shard_count, *sort_keys
        )
        sorted_df = sorted_df.sortWithinPartitions(*sort_keys).select(
            spark_partition_id().alias("shard"), "doc_id", "ids"
        )
        writer = _encode_segments(sorted_df, code, id_type, segment_size).write.option(
            "parquet.enable.dictionary", "false"
        )
        writer.parquet(f"{folder}/segments", compression="none")

    token_count = aggregate(
        "lengths", lit(0).cast("bigint"), lambda total, length: total + length
    )
    shard_sizes = dict(
        _read_segments(spark, folder).groupBy("shard").agg(F.sum(token_count)).collect()
    )
    manifest = {
        "code_lengths": code.lengths.tolist(),
        "block_size": block_size,
        "shard_sizes": [
            shard_sizes.get(shard, 0)
            for shard in range(max(shard_sizes, default=-1) + 1)
        ],
    }
    Location(spark, f"{folder}/manifest.json").create_whole(json.dumps(manifest))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (its global token offset) and its packed ``ids``.

    A checksum mismatch in any segment fails the job.
    """
    manifest = json.loads(Location(spark, f"{folder}/manifest.json").read_text())
    shard_starts = np.cumsum([0, *manifest["shard_sizes"]])
    broadcast = spark.sparkContext.broadcast(
        (HuffmanCode(manifest["code_lengths"], manifest["block_size"]), shard_starts)
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in batch.to_struct_array():
                yield _decode_segment(segment, *broadcast.value)

    return map_batches(
        _read_segments(spark, folder), decode, "doc_id bigint, start bigint, ids binary"
    )


def _read_segments(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{folder}/segments")


def _count_ids(encoded: DataFrame, id_type: np.dtype, id_limit: int) -> np.ndarray:
    """Count token ids, pre-aggregating so that each task emits, and the driver collects, at most one row per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(id_limit, np.int64)
        for batch in batches:
            for rows in iter_slices(batch["ids"]):
                counts += np.bincount(
                    flatten_binary_array(batch["ids"][rows])[0].view(id_type),
                    minlength=id_limit,
                )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        map_batches(encoded.select("ids"), count_partition, "id bigint, count bigint")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(id_limit, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _encode_segments(
    sorted_df: DataFrame, code: HuffmanCode, id_type: np.dtype, segment_size: int
) -> DataFrame:
    broadcast = sorted_df.sparkSession.sparkContext.broadcast(code)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in batches:
            for rows in iter_slices(batch["ids"], segment_size * id_type.itemsize):
                data, offsets = flatten_binary_array(batch["ids"][rows])
                ids = data.view(id_type).astype(ID_TYPE)
                bits, checkpoints = broadcast.value.encode(ids)
                yield pa.record_batch(
                    {
                        "shard": batch["shard"][:1],
                        "start": [start],
                        "doc_ids": pa.ListArray.from_arrays(
                            [0, len(offsets) - 1], batch["doc_id"][rows]
                        ),
                        "lengths": [np.diff(offsets) // id_type.itemsize],
                        "bits": [bits],
                        "checkpoints": [checkpoints],
                        "checksum": [zlib.crc32(ids)],
                    }
                )
                start += len(ids)

    return map_batches(sorted_df, encode, _SEGMENT_SCHEMA)


def _decode_segment(
    segment: pa.StructScalar, code: HuffmanCode, shard_starts: np.ndarray
) -> pa.RecordBatch:
    shard = segment["shard"].as_py()
    start = segment["start"].as_py()
    offsets = np.concatenate([[0], np.cumsum(segment["lengths"].values.to_numpy())])
    ids = code.decode(
        segment["bits"].as_py(), segment["checkpoints"].values.to_numpy(), offsets[-1]
    ).astype(ID_TYPE)
    if zlib.crc32(ids) != segment["checksum"].as_py():
        raise ValueError(f"the segment at id {start} of shard {shard} is damaged")
    return pa.record_batch(
        {
            "doc_id": segment["doc_ids"].values,
            "start": shard_starts[shard] + start + offsets[:-1],
            "ids": build_binary_array(ids, offsets * ID_TYPE.itemsize),
        }
    )
