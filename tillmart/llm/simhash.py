"""Near-duplicate removal with SimHash, using a neighbour search with no false negatives.

The search is covering locality-sensitive hashing (Pagh, "Locality-sensitive Hashing without False Negatives", 2016):
among ``2 ** (radius + 1) - 1`` structured bit masks, one excludes every bit in which two nearby fingerprints differ,
so they share a bucket under that mask. Fingerprints are deduplicated first. Oversized buckets are split recursively
on the bits their mask excluded until all fit a size limit. Tasks emit an edge per fingerprint, not candidate pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import cycle, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    map_from_arrays,
    row_number,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillmart.functions.names import named, unique_column_name
from tillmart.llm.words import iter_word_chunks
from tillmart.llm.workers import make_arrow_udf, map_batches, sanitize_text
from tillmart.operators.components import connected_components
from tillmart.operators.lookup import lookup
from tillmart.sources.scratch import materialize

_FINGERPRINT_BITS = 64
_SEED = 42
_BUCKET_KEYS = ("mask", "shown")


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash: the bits set in more than half of the XXH64 shingle hashes, including duplicates.

    Text with fewer than ``shingle_words`` words is a single shingle. Text with no words has fingerprint zero.
    """
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    shingle_count = 0
    for words in iter_word_chunks(text, shingle_words):
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
        shingle_count += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), "little"
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (64 bits as a bigint) and ``component_id`` for every row.

    Fingerprints within Hamming distance ``radius`` are connected, and each connected component is identified by its
    minimum ``doc_id``. Null, empty and blank texts all have fingerprint zero. Rows with a null id are matched like any
    other; a component containing only such rows has a null id.
    """
    return _with_components(
        docs.select("doc_id", _fingerprint(docs, shingle_words)), radius
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one row per `near_duplicate_groups` component, with all columns unchanged.

    The row with the lowest ``doc_id`` is kept, with nulls ordered last. Ties are broken by a content hash, and only
    one copy of an exact duplicate is kept.
    """
    key = unique_column_name(docs, "_key")
    rank_col = unique_column_name(docs, "_place")
    keyed = docs.withColumn(
        key,
        struct(
            isnull("doc_id").alias("last"), "doc_id", xxhash64("text").alias("text")
        ),
    )
    grouped = _with_components(
        keyed.select(col(key).alias("doc_id"), _fingerprint(docs, shingle_words)),
        radius,
    )
    duplicate_keys = materialize(
        grouped.filter("doc_id != component_id")
        .select(col("doc_id").alias(key))
        .distinct()
    )

    non_text_cols = [
        named(column) for column in docs.columns if column.lower() != "text"
    ]
    dedup_window = Window.partitionBy(key).orderBy(
        xxhash64(to_json(struct(*non_text_cols)))
    )
    # Spark prunes duplicates before this shuffle, and the join reuses its partitioning.
    deduplicated = keyed.withColumn(rank_col, row_number().over(dedup_window)).filter(
        col(rank_col) == 1
    )
    return deduplicated.join(duplicate_keys, key, "left_anti").drop(key, rank_col)


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return masks that extend ``base_mask`` such that any ``radius`` other bits are all excluded by at least one.

    Each bit outside ``base_mask`` is labelled with a non-zero vector of ``radius + 1`` bits, and mask ``v`` includes
    the bits whose label has an odd dot product with ``v``. No ``radius`` labels span the space, so some ``v`` is
    orthogonal to all of them.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    bit_labels = list(
        zip(
            (bit for bit in range(_FINGERPRINT_BITS) if not base_mask >> bit & 1),
            cycle(vectors),
        )
    )
    return [
        base_mask
        | sum(1 << bit for bit, label in bit_labels if (label & v).bit_count() % 2)
        for v in vectors
    ]


def covering_buckets(
    fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Assign fingerprints to buckets of at most ``bucket_size`` so that every pair within ``radius`` shares a bucket.

    Output columns: ``mask``, ``shown`` (the masked fingerprint) and ``fingerprint``.
    """
    if radius < 0 or bucket_size < 2**radius:
        raise ValueError(
            "the radius must not be negative, and a bucket must hold 2 ** radius fingerprints"
        )
    masks, final_buckets = {0}, []
    entries = fingerprints.select("fingerprint", lit(0).cast("bigint").alias("mask"))
    while True:
        children = {mask: covering_masks(radius, mask) for mask in masks}
        masks = set().union(*children.values())
        mask_map = map_from_arrays(
            _to_bigint_array(list(children)),
            array(*map(_to_bigint_array, children.values())),
        )
        entries = entries.select(
            "fingerprint", explode(mask_map[col("mask")]).alias("mask")
        )
        entries = entries.withColumn("shown", expr("fingerprint & mask"))
        if 2 ** (_FINGERPRINT_BITS - min(map(int.bit_count, masks))) <= bucket_size:
            break
        oversized = materialize(
            entries.groupBy(*_BUCKET_KEYS)
            .count()
            .filter(col("count") > bucket_size)
            .drop("count")
        )
        if oversized.isEmpty():
            break
        final_buckets.append(lookup(entries, oversized, _BUCKET_KEYS, "left_anti"))
        entries = materialize(lookup(entries, oversized, _BUCKET_KEYS, "left_semi"))
    return reduce(DataFrame.unionByName, final_buckets, entries)


def fingerprint_groups(
    fingerprints: DataFrame, radius: int, bucket_size: int = 1024
) -> DataFrame:
    """Return ``fingerprint`` and ``group`` for each fingerprint with a neighbour. The input must be distinct."""
    buckets = covering_buckets(fingerprints, radius, bucket_size).select(
        *_BUCKET_KEYS, "fingerprint"
    )
    sorted_buckets = buckets.repartition(*_BUCKET_KEYS).sortWithinPartitions(
        *_BUCKET_KEYS
    )
    edges = map_batches(
        sorted_buckets, partial(_link_buckets, radius=radius), "high bigint, low bigint"
    )
    return connected_components(edges, "fingerprint")


def _fingerprint(docs: DataFrame, shingle_words: int) -> Column:
    def hash_texts(texts: pa.Array) -> pa.Array:
        values = [
            simhash(text, shingle_words) for text in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(values, pa.uint64()).view(pa.int64())

    return make_arrow_udf(docs.sparkSession, hash_texts, "bigint")(
        sanitize_text("text")
    ).alias("fingerprint")


def _with_components(df: DataFrame, radius: int) -> DataFrame:
    df = materialize(df)
    fingerprints = materialize(
        df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), count("*").alias("rows")
        )
    )
    groups = fingerprint_groups(fingerprints, radius)
    matched = fingerprints.join(groups, "fingerprint", "left").filter(
        "rows > 1 OR group IS NOT NULL"
    )
    matched = materialize(
        matched.select(
            "fingerprint", "first", coalesce("group", "fingerprint").alias("group")
        )
    )
    component_ids = materialize(
        matched.groupBy("group").agg(F.min("first").alias("component_id"))
    )
    components = materialize(
        lookup(matched, component_ids, "group").select("fingerprint", "component_id")
    )
    return lookup(df, components, "fingerprint", "left").select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def _to_bigint_array(masks: list[int]) -> Column:
    return lit(np.array(masks, np.uint64).view(np.int64))


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges for sorted buckets, buffering each batch's last bucket because it may continue in the next batch."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        entries = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        in_last_bucket = (entries[:2] == entries[:2, -1:]).all(axis=0)
        pending = entries[:, in_last_bucket]
        yield _spanning_links(*entries[:, ~in_last_bucket], radius)
    yield _spanning_links(*pending, radius)


def _spanning_links(
    masks: np.ndarray, masked: np.ndarray, fingerprints: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Link each fingerprint to the minimum fingerprint of its connected component within these buckets."""
    values, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(values))
    bits = fingerprints.view(np.uint64)
    rows, offset = np.arange(len(fingerprints)), 0
    while len(rows):
        offset += 1
        rows = rows[rows + offset < len(fingerprints)]
        rows = rows[
            (masked[rows] == masked[rows + offset])
            & (masks[rows] == masks[rows + offset])
        ]
        matches = rows[np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= radius]
        roots = _union_components(roots, nodes[matches], nodes[matches + offset])
    non_roots = np.flatnonzero(roots != np.arange(len(values)))
    return pa.record_batch({"high": values[non_roots], "low": values[roots[non_roots]]})


def _union_components(
    parents: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (parents[left] != parents[right]).any():
        roots = parents[left], parents[right]
        np.minimum.at(parents, np.maximum(*roots), np.minimum(*roots))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
    return parents
