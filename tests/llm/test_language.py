import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import LONG_TEXT, document_table, documents, generate_text
from tests.support import collect_sorted_rows
from tillmart.llm.language import (
    MAX_LANGUAGES,
    filter_by_language,
    train_language_model,
    with_language,
)
from tillmart.llm.queries import language_predictions

TRAINING_ROWS = [
    (i, generate_text(i, 12, lang), lang)
    for i, lang in enumerate(["en", "en", "de", "el"])
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, TRAINING_ROWS))


def ngrams(text: str) -> list[str]:
    letters = "  " + re.sub(r"[\W\d_]", " ", text.lower()) + "  "
    grams = (
        letters[start : start + size]
        for start in range(len(letters) - 2)
        for size in (1, 2, 3)
    )
    return [gram for gram in grams if gram.strip()]


@pytest.mark.parametrize("text", ["er", "In 1 ein", "E, ΚΑ!", "中文"])
def test_scores_match_naive_bayes_without_hashing(model, text):
    texts = {
        lang: [row[1] for row in TRAINING_ROWS if row[2] == lang]
        for lang in model.languages
    }
    counts = {
        lang: Counter(
            gram for training_text in texts[lang] for gram in ngrams(training_text)
        )
        for lang in texts
    }
    vocab = set().union(*counts.values())
    scores = {
        lang: len(texts[lang])
        * math.prod(
            (lang_counts[gram] + 0.1) / (lang_counts.total() + 0.1 * len(vocab))
            for gram in ngrams(text)
            if gram in vocab
        )
        ** (1 / 3)
        for lang, lang_counts in counts.items()
    }
    (prediction,) = model.predict(pa.array([text])).to_pylist()
    assert prediction["lang_pred"] == max(scores, key=scores.get)
    assert prediction["score"] == pytest.approx(
        max(scores.values()) / sum(scores.values()), abs=1e-3
    )


def test_prediction_uses_full_text_and_is_independent_of_batch(model):
    mixed_text = generate_text(1, 300, "de") + LONG_TEXT
    predictions = model.predict(pa.array([mixed_text, "er", "", "er"])).to_pylist()
    assert predictions[0]["lang_pred"] == "en"
    assert (
        predictions[1] == predictions[3] == model.predict(pa.array(["er"]))[0].as_py()
    )


def test_ties_are_broken_alphabetically(spark):
    docs = documents(spark, [(1, "same", "zz"), (2, "same", "aa"), (3, "123", "mm")])
    prediction = train_language_model(docs).predict(pa.array(["same"]))[0].as_py()
    assert prediction == {"lang_pred": "aa", "score": 0.5}


def test_classifies_edge_case_rows(odd_docs):
    actual = collect_sorted_rows(
        with_language(odd_docs, train_language_model(odd_docs)),
        "doc_id",
        "lang_pred",
        "score",
    )[1:]
    assert [
        lang for _, lang, _ in actual
    ] == "en en en und und und und en de de en und".split()
    assert all(
        score == (0 if lang == "und" else pytest.approx(1)) for _, lang, score in actual
    )


def test_filter_keeps_confident_predictions_in_target_languages(spark, model):
    docs = documents(
        spark,
        [
            (1, generate_text(9)),
            (2, generate_text(9, lang="el"), None),
            (3, "中文"),
            (4, "?"),
            (5, None),
        ],
    )
    assert collect_sorted_rows(filter_by_language(docs, model), "doc_id") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(
        filter_by_language(docs, model, wanted=["el"]), "doc_id"
    ) == [(2,)]


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark, no_docs):
    docs = documents(spark, [(1, "text", None), (2, "1", None)])
    empty_model = train_language_model(no_docs)
    assert (
        collect_sorted_rows(with_language(docs, empty_model), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert collect_sorted_rows(filter_by_language(docs, empty_model), "doc_id") == [
        (1,)
    ]
    assert with_language(no_docs, empty_model).collect() == []


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="more than"):
        train_language_model(
            documents(spark, [(i, "a", str(i)) for i in range(MAX_LANGUAGES + 1)])
        )


def test_classifies_held_out_documents_without_label_leakage(
    spark, larger_dir, tmp_path
):
    rows = [
        tuple(row.values())[:3]
        for row in pq.read_table(f"{larger_dir}/documents.parquet").to_pylist()
    ]
    true_labels = {
        doc_id: lang
        for doc_id, _, lang in rows
        if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    masked_rows = [
        (doc_id, text, "leak" if doc_id in true_labels else lang)
        for doc_id, text, lang in rows
    ]
    pq.write_table(document_table(masked_rows), tmp_path / "documents.parquet")
    predictions = dict(
        collect_sorted_rows(
            language_predictions(spark, str(tmp_path)).filter("held_out"),
            "doc_id",
            "lang_pred",
        )
    )
    assert (
        predictions.keys() == true_labels.keys() and "leak" not in predictions.values()
    )
    assert sum(
        predictions[doc_id] == lang for doc_id, lang in true_labels.items()
    ) >= 0.98 * len(true_labels)
