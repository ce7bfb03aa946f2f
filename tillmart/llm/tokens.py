"""Tokenization with the ``tokenizers`` library.

Throughout this package, a text's token ids are packed into one binary value of little-endian unsigned 32-bit integers,
readable with ``numpy.frombuffer(ids, ID_TYPE)``. This lets Spark transfer them as one value instead of per element.
"""

from __future__ import annotations

import struct
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import length
from tokenizers import Tokenizer
from tokenizers.models import Model

from tillmart.llm.vocabulary import Vocabulary, spelled

ID_TYPE = np.dtype("<u4")
END_ID = 2

# Limits the cache to about 130 MB per Python worker.
_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_BYTES = 64


def make_document_encoder(
    spark: SparkSession,
    vocabulary: Vocabulary,
    end_id: int,
    id_type: np.dtype = ID_TYPE,
) -> Callable[[pa.Array], pa.Array]:
    """Return an executor-side function that encodes each text as packed token ids followed by ``end_id``.

    No other special tokens are added. Special tokens that appear in the text map to their ids, as in ``tokenizers``.
    """
    broadcast_encoder = spark.sparkContext.broadcast(
        _LibraryEncoder(vocabulary, id_type)
    )
    packed_end_id = np.array(end_id, id_type).tobytes()

    def encode(texts: pa.Array) -> pa.Array:
        ids = broadcast_encoder.value.vocabulary.encode(
            texts, broadcast_encoder.value.encode_words
        )
        return pc.binary_join_element_wise(ids, packed_end_id, b"")

    return encode


def id_count(ids: str | Column) -> Column:
    """Return the number of token ids in a packed binary value."""
    return (length(ids) / ID_TYPE.itemsize).cast("bigint")


class WordEncoder(ABC):
    """Base class for encoding words as packed token ids, with a bounded per-worker cache."""

    def __init__(self, vocabulary: Vocabulary, id_type: np.dtype = ID_TYPE):
        self.vocabulary = vocabulary
        self._id_format = id_type.char
        self._known: dict[bytes, bytes] = {}

    @abstractmethod
    def ids_of(self, word: bytes) -> list[int]:
        """Return the token ids of a word that is not a special token."""

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word."""
        if len(self._known) > _MAX_CACHED_WORDS:
            self._known.clear()
        get_cached = self._known.get
        word_values = words.to_numpy(zero_copy_only=False)
        return pa.array(
            [get_cached(word) or self._learn(word) for word in word_values], pa.binary()
        )

    def _learn(self, word: bytes) -> bytes:
        special_id = self.vocabulary.specials.get(word)
        ids = self.ids_of(word) if special_id is None else [special_id]
        packed = struct.pack(f"<{len(ids)}{self._id_format}", *ids)
        if len(word) <= _MAX_CACHED_WORD_BYTES:
            self._known[word] = packed
        return packed


class _LibraryEncoder(WordEncoder):
    @cached_property
    def _model(self) -> Model:
        return Tokenizer.from_str(self.vocabulary.definition).model

    def ids_of(self, word: bytes) -> list[int]:
        return [token.id for token in self._model.tokenize(spelled(word))]
