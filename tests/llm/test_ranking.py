import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text
from tests.support import collect_sorted_rows
from tillmart.llm.queries import quality_scores
from tillmart.llm.ranking import (
    SCORE_THRESHOLD,
    fit_preferences,
    train_quality_model,
    score_quality,
    strength_quantile,
)
from tillmart.llm.text_features import text_features

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.mark.parametrize(
    "text", ["", "a", "a b B a a b", LONG_TEXT, f"{LONG_TEXT} " * 10], ids=range(5)
)
def test_counts_repeated_words_and_bigrams_over_full_text(text):
    words = text.lower().split()
    expected = [
        (len(ngrams) - len(set(ngrams))) / max(len(words), 1)
        for ngrams in (words, list(zip(words, words[1:])))
    ]
    assert (
        text_features(pa.array([text]))[0, -5:-3].tolist()
        == np.float32(expected).tolist()
    )


def test_weights_are_recovered_from_noisy_preferences():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    features = rng.normal(size=(500, 3))
    left, right = rng.integers(0, 500, (2, 20_000))
    left_wins = rng.random(20_000) < 1 / (
        1 + np.exp((features[right] - features[left]) @ weights)
    )
    fitted_weights = fit_preferences(
        features, np.where(left_wins, left, right), np.where(left_wins, right, left)
    )
    assert fitted_weights == pytest.approx(weights, abs=0.08)


@pytest.mark.parametrize(
    ("share", "line"), [(0, 0), (0.25, 2.5), (0.45, 2.5), (0.55, 5), (1, 10)]
)
def test_quantile_falls_between_adjacent_values_without_splitting_ties(
    spark, many_tasks, share, line
):
    strengths = spark.createDataFrame(
        pa.table({"strength": [9.0, 1.0, 3.0, 3.0, 2.0, 3.0, 3.0, 7.0]})
    )
    assert strength_quantile(strengths, share) == line


def test_model_from_capped_sample_scores_all_documents_with_configurable_reject_rate(
    spark,
):
    # Every fourth text is corrupted on purpose.
    rows = [
        (i, generate_text(i).replace(" ", " " if i % 4 else "### ")) for i in range(100)
    ]
    labels = spark.createDataFrame(
        [(i, int(i % 4 > 0)) for i in range(-500, 60)], LABELS_SCHEMA
    )
    docs = documents(spark, rows)
    model = train_quality_model(docs, labels, max_examples=30)
    expected = [(i, int(i % 4 > 0)) for i in range(100)]
    assert (
        collect_sorted_rows(score_quality(docs, model), "doc_id", "predicted")
        == expected
    )
    assert (
        score_quality(docs, model, poor_share=0.6).filter("predicted = 1").count() == 40
    )


def test_edge_case_rows_and_labels(spark, odd_docs):
    labels = spark.createDataFrame(
        [(1, 1), (1, 1), (3, 0), (3, 1), (6, 0), (7, 1), (8, None), (None, 0)],
        LABELS_SCHEMA,
    )
    actual = collect_sorted_rows(
        score_quality(odd_docs, train_quality_model(odd_docs, labels))
    )
    scores = {doc_id: score for doc_id, score, _ in actual}
    assert len(actual) == len(EDGE_CASE_ROWS)
    assert all(
        0 <= score <= 1 and predicted == (score >= SCORE_THRESHOLD)
        for _, score, predicted in actual
    )
    assert scores[1] == scores[2] > SCORE_THRESHOLD > scores[3] == scores[4]


@pytest.mark.parametrize(("labels", "predicted"), [([], 1), ([(1, 0)], 0)])
def test_scores_are_constant_with_fewer_than_two_label_classes(
    spark, labels, predicted
):
    docs = documents(spark, [(1, generate_text(1)), (2, "###")])
    scored_df = score_quality(
        docs, train_quality_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    )
    ((_, actual),) = set(collect_sorted_rows(scored_df, "score", "predicted"))
    assert actual == predicted


def test_empty_input(spark, no_docs):
    assert (
        score_quality(
            no_docs,
            train_quality_model(
                no_docs, spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
            ),
        ).collect()
        == []
    )


def test_predicts_held_out_labels_without_leakage(spark, larger_dir, tmp_path):
    labels = pq.read_table(f"{larger_dir}/labels.parquet").to_pylist()
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    }
    flipped_labels = [
        {**row, "quality": 1 - row["quality"]} if row["doc_id"] in true_labels else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{larger_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    predictions = dict(
        collect_sorted_rows(
            quality_scores(spark, str(tmp_path)).filter("held_out"),
            "doc_id",
            "predicted",
        )
    )
    assert sum(
        predictions[doc_id] == quality for doc_id, quality in true_labels.items()
    ) >= 0.97 * len(true_labels)
