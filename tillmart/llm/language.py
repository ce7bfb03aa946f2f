"""Language identification by multinomial naive Bayes over hashed character n-grams.

Letters are lowercased, and all other characters are treated as word separators. Training aggregates n-gram counts over
all labelled texts. The model is a matrix of languages by hash buckets, so its size doesn't depend on the corpus. It is
broadcast, and each task multiplies it by the sparse n-gram counts of a batch of texts. Texts are never shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillmart.llm.workers import make_arrow_udf, map_batches, iter_slices, sanitize_text

UNDETERMINED = "und"

# With 2 ** 17 buckets each language takes 1 MB, so this caps the model at 256 MB.
MAX_LANGUAGES = 256
_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS

# Odd multipliers for hashing character 1-, 2- and 3-grams. Separator-only n-grams always hash to bucket 0.
_HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_PADDING = " " * (len(_HASH_MULTIPLIERS) - 1)

# Number of characters hashed at a time.
_WINDOW_SIZE = 1 << 16

# Weights are quantized to this step so that their sums are exact and don't depend on how texts are batched.
_WEIGHT_STEP = 2.0**-16


class LanguageModel(NamedTuple):
    """Naive Bayes model with alphabetically sorted languages, their log priors and a log probability row for each."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language (``lang_pred``) and its posterior probability (``score``) for each text."""
        code_points, offsets = _to_code_points(texts)
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            logits = np.zeros((len(self.languages), len(texts)))
            for text_slice, row_offsets, buckets in _ngram_windows(
                code_points, offsets
            ):
                for language_logits, weights in zip(logits, self.log_probabilities):
                    language_logits[text_slice] += np.add.reduceat(
                        weights.take(buckets), row_offsets
                    )
            # Each character is counted in n-grams of every length, so scale down to avoid an overconfident posterior.
            logits = logits / len(_HASH_MULTIPLIERS) + self.log_priors[:, None]
            has_letters = np.maximum.reduceat(code_points, offsets) > 0
            predictions[has_letters] = np.array(self.languages, object)[
                logits.argmax(axis=0)[has_letters]
            ]
            scores[has_letters] = (
                1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)[has_letters]
            )
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), pa.array(scores)],
            ["lang_pred", "score"],
        )


def train_language_model(docs: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Train a model on the full ``text`` of every row with a non-null ``lang``. Rows are not deduplicated.

    Languages whose texts contain no letters are omitted. Raises ``ValueError`` if ``lang`` has more than
    `MAX_LANGUAGES` distinct values.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), sanitize_text("text")
    )
    doc_counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
    partial_counts = map_batches(
        labelled.toDF("lang", "text"),
        _count_ngrams,
        "lang string, bucket int, count bigint",
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    languages = sorted(totals["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), _BUCKETS))
    row_indices = pc.index_in(totals["lang"], pa.array(languages, totals["lang"].type))
    counts[row_indices.to_numpy(), totals["bucket"].to_numpy()] = totals[
        "count"
    ].to_numpy()
    # Skip buckets unseen in training: they carry no signal, and smoothing would bias them toward the smallest language.
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    counts[:, seen] = (
        np.round(np.log(smoothed / smoothed.sum(axis=1, keepdims=True)) / _WEIGHT_STEP)
        * _WEIGHT_STEP
    )
    return LanguageModel(
        languages,
        np.log([doc_counts[lang] / sum(doc_counts.values()) for lang in languages]),
        counts,
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of ``text``, and ``score``, its posterior probability.

    Ties are broken alphabetically. The result is `UNDETERMINED` with score 0 if the text is null or contains no
    letters, or if the model has no languages.
    """
    prediction = _predict_language(docs, model)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: list[str] | None = None,
    min_score: float = 0.65,
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language is in ``wanted`` with a score of at least ``min_score``.

    ``wanted`` defaults to all of the model's languages. Texts that are null or contain no letters are dropped. If the
    model has no languages, it can't classify the remaining texts, so they are all kept.
    """
    if not model.languages:
        return docs.filter(sanitize_text("text").rlike(r"\p{L}"))
    prediction = _predict_language(docs, model)
    is_wanted = prediction["lang_pred"].isin(
        model.languages if wanted is None else wanted
    )
    return docs.filter(is_wanted & (prediction["score"] >= min_score))


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    spark = docs.sparkSession
    model_bc = spark.sparkContext.broadcast(model)
    predict_udf = make_arrow_udf(
        spark,
        lambda texts: model_bc.value.predict(texts),
        "lang_pred string, score double",
    )
    return predict_udf(sanitize_text("text"))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            labels, texts = batch[row_slice].columns
            for language in labels.unique().to_pylist():
                if language not in counts:
                    counts[language] = np.zeros(_BUCKETS, np.int64)
                for _, _, buckets in _ngram_windows(
                    *_to_code_points(texts.filter(pc.equal(labels, language)))
                ):
                    np.add.at(counts[language], buckets, 1)
    for language, totals in counts.items():
        buckets = np.flatnonzero(totals[1:]).astype(np.int32) + 1
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(buckets)),
                "bucket": buckets,
                "count": totals[buckets],
            }
        )


@cache
def _case_folding_table() -> np.ndarray:
    """Build a lookup table that maps each code point to its lowercase letter, or to 0 for non-letters."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    folded = np.where(
        np.strings.isalpha(code_points.view("U1")), code_points, np.uint32(0)
    )
    for uppercase in np.flatnonzero(np.strings.isupper(folded.view("U1"))):
        folded[uppercase] = ord(chr(uppercase).lower()[0])
    return folded


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the case-folded code points of all texts, padded around each, and each text's leading padding offset."""
    strings = texts.to_pylist()
    code_points = np.frombuffer(
        _PADDING.join(["", *strings, ""]).encode("utf-32-le"), "<u4"
    )
    padded_lengths = np.fromiter(map(len, strings), np.int64, len(strings)) + len(
        _PADDING
    )
    return (
        _case_folding_table()[code_points],
        np.cumsum(padded_lengths) - padded_lengths,
    )


def _ngram_windows(
    code_points: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield hashed n-grams as compressed sparse row (CSR) chunks of (text slice, row offsets, bucket indices)."""
    ngram_count = len(code_points) - len(_PADDING)
    for start in range(0, ngram_count, _WINDOW_SIZE):
        end = min(start + _WINDOW_SIZE, ngram_count)
        text_slice = slice(
            np.searchsorted(offsets, start, "right") - 1, np.searchsorted(offsets, end)
        )
        row_offsets = np.maximum(offsets[text_slice] - start, 0)
        hashes = np.zeros(end - start, np.uint32)
        for shift, multiplier in enumerate(_HASH_MULTIPLIERS):
            hashes += code_points[start + shift : end + shift]
            hashes *= multiplier
            yield text_slice, row_offsets, (
                hashes >> np.uint32(32 - _BUCKET_BITS)
            ).astype(np.intp)
