"""Byte-pair encoding (BPE) and decoding, with the corpus's frequent words compiled into a lexicon.

Spark counts all words, and the most frequent are encoded once and compiled into a transducer that every executor
memory-maps. Other words fall back to pairwise merging on demand. Both paths produce the same token IDs as the
``tokenizers`` library, so the size of the lexicon only affects speed.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, length, lit

from tillmart.llm.tokens import ID_TYPE, WordEncoder
from tillmart.llm.transducer import Transducer, compile_transducer
from tillmart.llm.vocabulary import Vocabulary
from tillmart.llm.workers import (
    make_arrow_udf,
    build_binary_array,
    flatten_binary_array,
    map_batches,
    write_shared_file,
    iter_slices,
    sanitize_text,
)

# Longer words fall back to pairwise merging. Together with the word limit, this bounds the lexicon size.
_MAX_ENTRY_BYTES = 64


class Lexicon(NamedTuple):
    """A vocabulary and the name of its transducer file, which is distributed to the application's executors."""

    vocabulary: Vocabulary
    file_name: str


class BpeEncoder(WordEncoder):
    """Encodes a word by repeatedly merging the adjacent pair with the lowest merge rank, leftmost first."""

    @cached_property
    def _merges(self) -> dict[tuple[int, int], tuple[int, int]]:
        """Mapping from each mergeable pair of token IDs to its rank and merged token ID."""
        model = json.loads(self.vocabulary.definition)["model"]
        vocab = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return {
            (vocab[left], vocab[right]): (rank, vocab[left + right])
            for rank, (left, right) in enumerate(pairs)
        }

    @cached_property
    def _byte_ids(self) -> dict[int, int]:
        return {
            token[0]: token_id
            for token_id, token in enumerate(self.vocabulary.tokens)
            if len(token) == 1
        }

    def ids_of(self, word: bytes) -> list[int]:
        """Encode a word as token IDs. A heap of candidate merges keeps the runtime nearly linear in its length."""
        get_merge = self._merges.get
        # Tokens consumed by a merge become None. The trailing None is a sentinel for both ends of the linked list.
        ids = [*map(self._byte_ids.__getitem__, word), None]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))
        heap = [
            (merge, pos)
            for pos, merge in enumerate(map(get_merge, pairwise(ids)))
            if merge
        ]
        heapify(heap)
        while heap:
            merge, pos = heappop(heap)
            pair_end = next_pos[pos]
            if get_merge((ids[pos], ids[pair_end])) is not merge:
                continue
            ids[pos], ids[pair_end] = merge[1], None
            left, right = prev_pos[pos], next_pos[pair_end]
            next_pos[pos], prev_pos[right] = right, pos
            if candidate := get_merge((ids[left], merge[1])):
                heappush(heap, (candidate, left))
            if candidate := get_merge((merge[1], ids[right])):
                heappush(heap, (candidate, pos))
        return [token_id for token_id in ids if token_id is not None]


def count_words(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Pre-tokenize the texts and return each distinct ``word``, as bytes, with its ``count`` across the corpus."""
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                words, _ = vocabulary_bc.value.words(batch["text"][row_slice])
                yield pa.record_batch(words.value_counts().flatten(), ["word", "count"])

    counts_df = map_batches(
        docs.select(sanitize_text("text").alias("text")),
        count_batches,
        "word binary, count bigint",
    )
    return counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def compile_lexicon(
    docs: DataFrame, vocabulary: Vocabulary, max_words: int = 1 << 17
) -> Lexicon:
    """Compile the ``max_words`` most frequent repeated words into a lexicon, breaking ties bytewise.

    The lexicon can be reused on other corpora.
    """
    spark = docs.sparkSession
    repeated_df = count_words(docs, vocabulary).filter(
        (col("count") > 1) & (length("word") <= _MAX_ENTRY_BYTES)
    )
    top_words_df = repeated_df.orderBy(desc("count"), "word").limit(max_words)
    encoder_bc = spark.sparkContext.broadcast(BpeEncoder(vocabulary))
    bpe_udf = make_arrow_udf(
        spark, lambda words: encoder_bc.value.encode_words(words), "binary"
    )
    encoded = (
        top_words_df.repartition(spark.sparkContext.defaultParallelism)
        .select("word", bpe_udf("word"))
        .toArrow()
    )

    entries = zip(*(column.to_pylist() for column in encoded.columns))
    content = compile_transducer(
        {word: tuple(np.frombuffer(ids, ID_TYPE).tolist()) for word, ids in entries}
    )
    file_name = f"lexicon-{uuid4().hex}.bin"
    spark.sparkContext.addFile(write_shared_file(spark, file_name, content))
    return Lexicon(vocabulary, file_name)


def with_token_ids(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``ids``, the packed token IDs of the full ``text``. Null and empty texts produce no tokens.

    No special tokens are added, but any that appear literally in the text are encoded to their IDs.
    """
    spark = docs.sparkSession
    return docs.withColumn(
        "ids",
        make_arrow_udf(spark, _make_encoder(spark, lexicon), "binary")(
            sanitize_text("text")
        ),
    )


def with_decoded_text(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the text of the packed ``ids``, including special tokens. Null decodes to an empty string.

    As in the ``tokenizers`` library, unknown IDs are skipped and invalid UTF-8 is replaced with U+FFFD.
    """
    decode_udf = make_arrow_udf(
        df.sparkSession, _make_decoder(df.sparkSession, vocabulary), "string"
    )
    return df.withColumn("decoded", decode_udf(coalesce("ids", lit(b""))))


def with_round_trip(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Combine `with_token_ids` and `with_decoded_text`, using one Python worker per task instead of two."""
    spark = docs.sparkSession
    encode = _make_encoder(spark, lexicon)
    decode = _make_decoder(spark, lexicon.vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = encode(texts)
        return pa.StructArray.from_arrays([ids, decode(ids)], ["ids", "decoded"])

    round_trip = make_arrow_udf(spark, encode_and_decode, "ids binary, decoded string")(
        sanitize_text("text")
    )
    return docs.withColumns(
        {"ids": round_trip["ids"], "decoded": round_trip["decoded"]}
    )


def _make_encoder(
    spark: SparkSession, lexicon: Lexicon
) -> Callable[[pa.Array], pa.Array]:
    encoder_bc = spark.sparkContext.broadcast(BpeEncoder(lexicon.vocabulary))
    file_name = lexicon.file_name

    def encode_words(words: pa.Array) -> pa.Array:
        ids, hit_mask = Transducer(SparkFiles.get(file_name)).translate(words)
        return pc.replace_with_mask(
            ids,
            pa.array(~hit_mask),
            encoder_bc.value.encode_words(words.filter(~hit_mask)),
        )

    return lambda texts: encoder_bc.value.vocabulary.encode(texts, encode_words)


def _make_decoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[pa.Array], pa.Array]:
    tokens_bc = spark.sparkContext.broadcast(
        pa.array([*vocabulary.tokens, b""], pa.binary())
    )

    def decode(packed_ids: pa.Array) -> pa.Array:
        ids, row_offsets = flatten_binary_array(packed_ids)
        data, offsets = flatten_binary_array(
            tokens_bc.value.take(
                np.minimum(ids.view(ID_TYPE), len(tokens_bc.value) - 1)
            )
        )
        texts = build_binary_array(
            data, offsets[row_offsets // ID_TYPE.itemsize]
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    return decode
