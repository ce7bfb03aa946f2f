"""Numeric text features, scaled to roughly [0, 1], that need no language-specific word lists."""

from __future__ import annotations

import math
import string

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest
from zstandard import ZstdCompressor

from tillmart.llm.words import iter_word_chunks

# Byte groups whose relative frequencies are features. Each ASCII punctuation character also has its own group.
_BYTE_GROUPS = [
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    b"\n",
    bytes([*range(0x0A), *range(0x0B, 0x20), 0x7F]),
    string.punctuation.encode().translate(None, b".,"),
    *(char.encode() for char in string.punctuation),
]
_BYTE_GROUP_MATRIX = np.array(
    [[byte in group for byte in range(0x100)] for group in _BYTE_GROUPS], np.int64
)

# Word lengths are capped at this many bytes in the length histogram.
_LONG_WORD = 16

# Each word count threshold adds a feature that increases the further a text falls below it.
_SHORT_TEXT_THRESHOLDS = (5, 20, 50)

# An odd multiplier applied to the first word's hash, which makes bigram hashes order-sensitive.
_BIGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

FEATURE_COUNT = len(_BYTE_GROUPS) + _LONG_WORD + len(_SHORT_TEXT_THRESHOLDS) + 6


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: byte group and word length frequencies, text length and repetition metrics.

    Frequencies are square-root transformed so that rare characters still contribute. Duplicate words and bigrams are
    counted over the whole text using 64-bit hashes.
    """
    compressor = ZstdCompressor(level=1)
    features = np.empty((len(texts), FEATURE_COUNT), np.float32)
    for row, text in zip(features, texts.cast(pa.binary()).to_pylist()):
        row[:] = _extract_features(text, compressor)
    return features


def _extract_features(text: bytes, compressor: ZstdCompressor) -> np.ndarray:
    length_counts = np.zeros(_LONG_WORD + 1)
    hash_chunks = [np.empty(0, np.uint64)]
    for words in iter_word_chunks(text):
        word_lengths = np.fromiter(map(len, words), np.intp, len(words))
        length_counts += np.bincount(
            np.minimum(word_lengths, _LONG_WORD), minlength=len(length_counts)
        )
        hash_chunks.append(
            np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        )
    hashes = np.concatenate(hash_chunks)
    duplicate_words = _count_duplicates(hashes)
    duplicate_bigrams = _count_duplicates(
        hashes[:-1] * _BIGRAM_HASH_MULTIPLIER + hashes[1:]
    )
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    word_count = max(length_counts.sum(), 1)
    byte_count = max(len(text), 1)
    line_count = max(len(lines), 1)
    return np.concatenate(
        [
            np.sqrt(
                _BYTE_GROUP_MATRIX
                @ np.bincount(np.frombuffer(text, np.uint8), minlength=0x100)
                / byte_count
            ),
            np.sqrt(length_counts[1:] / word_count),
            [
                max(0.0, 1 - word_count / threshold)
                for threshold in _SHORT_TEXT_THRESHOLDS
            ],
            [
                math.log(word_count) / 10,
                duplicate_words / word_count,
                duplicate_bigrams / word_count,
                (len(lines) - len(set(lines))) / line_count,
                sum(line.endswith((b".", b"?", b"!", b'"')) for line in lines)
                / line_count,
                min(1.0, len(compressor.compress(text)) / byte_count),
            ],
        ]
    )


def _count_duplicates(hashes: np.ndarray) -> int:
    """Count duplicate hashes, excluding the first occurrence of each."""
    sorted_hashes = np.sort(hashes)
    return np.count_nonzero(sorted_hashes[1:] == sorted_hashes[:-1])
