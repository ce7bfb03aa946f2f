"""Pack documents into training sequences with best-two-fit, splitting only those longer than a sequence.

Best-two-fit (Friesen and Langston, "Analysis of a compound bin packing algorithm", 1991) fills a sequence greedily
with the longest pieces that fit, then swaps its shortest piece for two that fill the gap more tightly. It only needs
piece lengths, so it runs on a length histogram whose size depends on the sequence capacity, not the corpus size.
Pieces are then assigned to slots by their rank among pieces of the same length. The result is as tight as
single-machine packing, regardless of partitioning.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    map_from_entries,
    sort_array,
    struct,
)

from tillmart.llm.tokens import END_ID, ID_TYPE, make_document_encoder
from tillmart.llm.vocabulary import Vocabulary
from tillmart.llm.workers import (
    build_binary_array,
    flatten_binary_array,
    map_batches,
    iter_slices,
    sanitize_text,
)
from tillmart.sources.scratch import materialize

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary, task int, nth bigint"

# Maximum (task, length) rank offsets to broadcast: 64 MB, or about 4,000 tasks. Above this, a regular join is used.
_BROADCAST_RANKS = 1 << 22


class PackingPattern(NamedTuple):
    """The piece lengths in a sequence, and the number of sequences that use this pattern."""

    lengths: list[int]
    repeats: int


def best_two_fit(counts: np.ndarray) -> Iterator[PackingPattern]:
    """Pack ``counts[length]`` pieces of each positive length into sequences of capacity ``len(counts) - 1``.

    A pattern repeats until one of its lengths runs out, so the number of patterns doesn't grow with the counts.
    """
    remaining = np.array(counts, np.int64)
    capacity = len(counts) - 1
    while remaining[1:].any():
        lengths, free_space = [], capacity
        while len(candidates := np.flatnonzero(remaining[1 : free_space + 1])):
            longest = int(candidates[-1]) + 1
            copies = min(int(remaining[longest]), free_space // longest)
            lengths += [longest] * copies
            remaining[longest] -= copies
            free_space -= copies * longest
        swapped_out = []
        if len(lengths) > 1 and (
            pair := _find_best_fit_pair(
                remaining, lengths[-1], lengths[-1] + free_space
            )
        ):
            swapped_out, lengths = lengths[-1:], lengths[:-1] + pair
            np.subtract.at(remaining, pair, 1)
        extra_repeats = min(
            int(remaining[length]) // needed
            for length, needed in Counter(lengths).items()
        )
        np.subtract.at(remaining, lengths, extra_repeats)
        remaining[swapped_out] += 1
        yield PackingPattern(lengths, 1 + extra_repeats)


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 1024, end_id: int = END_ID
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    Output columns: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``, ``ids_crc32``, ``sequence_id``, ``offset``.

    Each ``text`` is encoded as token ids followed by ``end_id``; null or empty text yields only ``end_id``. Documents
    longer than ``capacity`` are split into full-size pieces, except that the first may be shorter. ``start`` is the
    piece's token offset in its document, and ``offset`` its token offset in its sequence. Sequence ids are contiguous
    from 0. Rows with a null or duplicate ``doc_id`` are packed too. Equal-length pieces are assigned in read order.
    """
    spark = docs.sparkSession
    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        sanitize_text("text").alias("text"),
    )
    chunk = partial(
        _chunk_documents,
        encode=make_document_encoder(spark, vocabulary, end_id),
        capacity=capacity,
    )
    pieces = map_batches(texts, chunk, _PIECE_SCHEMA)
    pieces = materialize(
        pieces.withColumn("ids_crc32", crc32("ids")), compression="zstd"
    )
    task_counts = materialize(pieces.groupBy("task", "length").count())
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in task_counts.groupBy("length").sum("count").collect():
        counts[length] = count

    # Each window partition has at most one row per task, no matter how many pieces share a length.
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("task")
    ) - col("count")
    rank_offsets = task_counts.select(
        "task", struct("length", rank_offset).alias("entry")
    ).groupBy("task")
    rank_offsets = rank_offsets.agg(
        map_from_entries(collect_list("entry")).alias("before")
    )
    ranked = pieces.join(
        (
            broadcast(rank_offsets)
            if task_counts.count() <= _BROADCAST_RANKS
            else rank_offsets
        ),
        "task",
    )
    # The slot table's size depends only on the capacity: a few thousand rows for 1024.
    slots = broadcast(spark.createDataFrame(_build_slot_table(best_two_fit(counts))))
    slot_index = col("before")[col("length")] + col("nth") - col("first_rank")
    assigned = ranked.join(slots, "length").filter(
        (slot_index >= 0) & (slot_index < col("copies") * col("repeats"))
    )
    return assigned.select(
        *("doc_id", "piece", "start", "length", "ids", "ids_crc32"),
        (col("first_sequence") + call_function("div", slot_index, col("copies"))).alias(
            "sequence_id"
        ),
        (col("first_offset") + slot_index % col("copies") * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its unpadded ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _find_best_fit_pair(
    remaining: np.ndarray, current_length: int, gap: int
) -> list[int]:
    """Return the lengths of the two remaining pieces that best fill ``gap``, if their sum exceeds ``current_length``.

    Ties go to the most balanced pair, which saves short pieces for gaps that nothing else fits.
    """
    for total in range(gap, current_length, -1):
        shorter = np.arange(total // 2, 0, -1)
        candidates = shorter[
            (remaining[total - shorter] > 0)
            & (remaining[shorter] > (2 * shorter == total))
        ]
        if len(candidates):
            return [total - int(candidates[0]), int(candidates[0])]
    return []


def _build_slot_table(patterns: Iterator[PackingPattern]) -> pa.Table:
    """Build one row per pattern and length, with its range of piece ranks and its first sequence id and offset."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for lengths, repeats in patterns:
        copies = Counter(lengths)
        offsets = accumulate(
            (length * count for length, count in copies.items()), initial=0
        )
        for (length, count), offset in zip(copies.items(), offsets):
            rows.append(
                (length, next_rank[length], count, repeats, sequence_id, offset)
            )
            next_rank[length] += count * repeats
        sequence_id += repeats
    names = [
        "length",
        "first_rank",
        "copies",
        "repeats",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(list(np.array(rows, np.int64).reshape(-1, len(names)).T), names)


def _chunk_documents(
    batches: Iterator[pa.RecordBatch], encode: Callable, capacity: int
) -> Iterator[pa.RecordBatch]:
    """Encode documents, split them into pieces, and rank the pieces of each length within the task."""
    length_counts = np.zeros(capacity + 1, np.int64)
    for docs in (
        batch[rows] for batch in batches for rows in iter_slices(batch["text"])
    ):
        data, offsets = flatten_binary_array(encode(docs["text"]))
        token_counts = np.diff(offsets) // ID_TYPE.itemsize
        piece_counts = -(-token_counts // capacity)
        doc_index = np.repeat(np.arange(len(docs)), piece_counts)
        piece_index = (
            np.arange(len(doc_index))
            - (np.cumsum(piece_counts) - piece_counts)[doc_index]
        )
        end = (
            token_counts[doc_index]
            - (piece_counts[doc_index] - 1 - piece_index) * capacity
        )
        length = np.minimum(end, capacity)

        sort_order = np.argsort(length, kind="stable")
        local_rank = length_counts[length]
        local_rank[sort_order] += np.arange(len(length)) - np.searchsorted(
            length[sort_order], length[sort_order]
        )
        length_counts += np.bincount(length, minlength=len(length_counts))
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": end - length,
                "length": length,
                "ids": build_binary_array(
                    data, np.concatenate([[0], np.cumsum(length)]) * ID_TYPE.itemsize
                ),
                "task": np.full(len(length), TaskContext.get().partitionId(), np.int32),
                "nth": local_rank,
            }
        )
