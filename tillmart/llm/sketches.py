"""FracMinHash document sketches, which keep every shingle hash below a fixed fraction of the hash range.

Unlike a fixed-size sketch, these grow with the text (Irber et al., "Lightweight compositional analysis of
metagenomes with FracMinHash and minimum metagenome covers", 2022). Sampling is consistent across texts, so a
paragraph's sketch is a subset of the sketch of any document that contains it, and a collection's sketch is the union
of its documents' sketches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    get,
    lit,
    lower,
    lpad,
    transform,
    try_divide,
    when,
)
from xxhash import xxh3_64_intdigest

from tillmart.llm.words import iter_word_chunks
from tillmart.llm.workers import make_arrow_udf, sanitize_text
from tillmart.operators.lookup import lookup
from tillmart.sources.scratch import materialize

DEFAULT_SAMPLE_FRACTION = 1 / 8

# Hashes use 63 bits so that they fit in a non-negative bigint.
_HASH_RANGE = 1 << 63

# 2 ** 64 divided by the golden ratio: an odd multiplier that mixes low bits into the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# This byte never occurs in UTF-8, so it can delimit two texts in one value.
_SEPARATOR = b"\xff"


def sketch(
    text: bytes, fraction: float = DEFAULT_SAMPLE_FRACTION, shingle_words: int = 5
) -> np.ndarray:
    """Return the distinct shingle hashes below ``fraction`` of the hash range, in ascending order.

    If no hash is below the threshold, the minimum hash is kept so that short texts stay distinguishable. Text with
    fewer than ``shingle_words`` words is a single shingle. The sketch is empty only if the text has no words.
    """
    threshold = _hash_threshold(fraction)
    sampled = [np.empty(0, np.int64)]
    for words in iter_word_chunks(text, shingle_words):
        hashes = _shingle_hashes(words, min(shingle_words, len(words)))
        sampled.append(hashes[hashes <= max(threshold, hashes.min())])
    hashes = np.unique(np.concatenate(sampled))
    return hashes[: max(1, np.searchsorted(hashes, threshold, "right"))]


def with_sketch(
    docs: DataFrame,
    text_col: str = "text",
    into: str = "sketch",
    fraction: float = DEFAULT_SAMPLE_FRACTION,
    shingle_words: int = 5,
) -> DataFrame:
    """Add the `sketch` of each text as an array of bigints. Null, empty and blank texts get an empty array."""
    _hash_threshold(fraction)

    def sketch_texts(texts: pa.Array) -> pa.Array:
        sketches = [
            sketch(text, fraction, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(sketches, pa.list_(pa.int64()))

    return docs.withColumn(
        into,
        make_arrow_udf(docs.sparkSession, sketch_texts, "array<bigint>")(
            sanitize_text(text_col)
        ),
    )


def containment(
    query: str | Column, target: str | Column, fraction: float = DEFAULT_SAMPLE_FRACTION
) -> Column:
    """Estimate from two sketches the fraction of the ``query`` text's shingles that occur in the ``target`` text.

    Returns null if the only hash in ``query`` is above the threshold, since ``target`` may omit that hash even if its
    text has the shingle; `with_containment` computes those cases exactly. Text with no words is contained only in
    other text with no words.
    """
    ratio = try_divide(F.size(array_intersect(query, target)), F.size(query))
    return when(
        ~_is_unsampled(query, fraction),
        coalesce(ratio, (F.size(target) == 0).cast("double")),
    )


def with_containment(
    pairs: DataFrame,
    text_cols: tuple[str, str],
    sketch_cols: tuple[str, str],
    into: str = "containment",
    fraction: float = DEFAULT_SAMPLE_FRACTION,
    shingle_words: int = 5,
) -> DataFrame:
    """Add the `containment` of the first text in the second, estimated from their sketches. The result is never null.

    Falls back to an exact comparison of all shingles if the first text has no hash below the threshold. Text shorter
    than a shingle is contained in any text in which its words appear consecutively.
    """

    def compute_containment(packed_pairs: pa.Array) -> pa.Array:
        splits = (value.partition(_SEPARATOR) for value in packed_pairs.to_pylist())
        return pa.array(
            [
                _exact_containment(query, target, shingle_words) if query else None
                for query, _, target in splits
            ],
            "f8",
        )

    query, target = (sanitize_text(text_col).cast("binary") for text_col in text_cols)
    fallback_input = when(
        _is_unsampled(sketch_cols[0], fraction), concat(query, lit(_SEPARATOR), target)
    )
    exact = make_arrow_udf(pairs.sparkSession, compute_containment, "double")(
        fallback_input.otherwise(lit(b""))
    )
    return pairs.withColumn(into, coalesce(containment(*sketch_cols, fraction), exact))


def sketch_hex(hashes: str | Column) -> Column:
    """Format a sketch as a string with 16 hexadecimal digits per hash."""
    return lower(
        array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def merge_sketches(
    docs: DataFrame, fraction: float = DEFAULT_SAMPLE_FRACTION
) -> DataFrame:
    """Return the union of the ``sketch`` column with one ``hash`` per row, since it can be arbitrarily large.

    A ``fraction`` lower than the original downsamples the sketches, as if they had been built with that fraction.
    """
    return (
        docs.select(explode("sketch").alias("hash"))
        .filter(col("hash") <= _hash_threshold(fraction))
        .distinct()
    )


def estimate_containment(
    docs: DataFrame, merged: DataFrame, fraction: float = DEFAULT_SAMPLE_FRACTION
) -> DataFrame:
    """Count the sampled ``hashes`` per ``doc_id`` and estimate their ``containment`` in a merged sketch.

    The merged sketch must use the same ``fraction``. ``containment`` is null if there are no sampled hashes. Rows with
    the same id, including null, are aggregated together.
    """
    sampled = F.filter("sketch", lambda value: value <= _hash_threshold(fraction))
    hashes = materialize(docs.select("doc_id", explode_outer(sampled).alias("hash")))
    joined = lookup(
        hashes,
        materialize(merged.select("hash", lit(True).alias("found"))),
        "hash",
        "left",
    )
    return joined.groupBy("doc_id").agg(
        count("hash").alias("hashes"),
        try_divide(count("found"), count("hash")).alias("containment"),
    )


def _hash_threshold(fraction: float) -> int:
    if not 0 < fraction <= 1:
        raise ValueError("the fraction must be above 0 and at most 1")
    return int(fraction * _HASH_RANGE) - 1


def _is_unsampled(hashes: str | Column, fraction: float) -> Column:
    """Return whether a sketch is non-empty but has no hash below the sampling threshold."""
    return coalesce(get(hashes, 0) > _hash_threshold(fraction), lit(False))


def _exact_containment(query: bytes, target: bytes, shingle_words: int) -> float:
    size = min(shingle_words, len(next(iter_word_chunks(query, shingle_words))))
    missing = query_hashes = sketch(query, 1, size)
    for words in iter_word_chunks(target, size):
        if len(words) >= size:
            missing = missing[~np.isin(missing, _shingle_hashes(words, size))]
    return (len(query_hashes) - len(missing)) / len(query_hashes)


def _shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    hashes = np.zeros(len(words) - size + 1, np.uint64)
    for offset in range(size):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return (hashes >> np.uint64(1)).view(np.int64)
