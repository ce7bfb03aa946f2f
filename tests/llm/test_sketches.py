import numpy as np
import pytest

from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text
from tests.support import sort_rows, collect_sorted_rows
from tillmart.llm.sketches import (
    containment,
    estimate_containment,
    merge_sketches,
    sketch,
    sketch_hex,
    with_containment,
    with_sketch,
)


def test_sketch_contains_all_distinct_shingle_hashes_below_threshold():
    words = LONG_TEXT.split()
    all_hashes = sketch(LONG_TEXT.encode(), fraction=1)
    assert len(all_hashes) == len(
        {tuple(words[start : start + 5]) for start in range(len(words) - 4)}
    )
    sampled_hashes = sketch(LONG_TEXT.upper().encode())
    assert sampled_hashes.tolist() == all_hashes[all_hashes < 2**60].tolist()
    assert len(sampled_hashes) == pytest.approx(len(all_hashes) / 8, rel=0.05)


def test_short_texts_keep_one_order_sensitive_hash():
    sketches = [
        tuple(sketch(text, fraction=1e-9))
        for text in (b"a", b"b", b"a b", b"b a", b"a b c d e f")
    ]
    assert {len(hashes) for hashes in sketches} == {1} and len(set(sketches)) == 5


def test_containment_between_texts_of_very_different_lengths(spark):
    quote = " ".join(LONG_TEXT.split()[40_000:41_000])
    cases = [
        (quote, LONG_TEXT, 1),
        (f"{quote} {generate_text(1, 1000)}", LONG_TEXT, pytest.approx(0.5, abs=0.1)),
        (LONG_TEXT, quote, pytest.approx(1 / 55, abs=0.005)),
        (generate_text(1, 1000, "de"), LONG_TEXT, 0),
        (None, quote, 0),
        (None, " ", 1),
    ]
    pairs_df = spark.createDataFrame(
        [(i, *case[:2]) for i, case in enumerate(cases)], "n int, a string, b string"
    )
    sketched_df = with_sketch(with_sketch(pairs_df, "a", into="a"), "b", into="b")
    assert collect_sorted_rows(sketched_df.select("n", containment("a", "b"))) == list(
        enumerate(case[2] for case in cases)
    )


def test_containment_falls_back_to_exact_comparison_without_sampled_hashes(spark):
    def find_unsampled_text(word_count: int) -> str:
        return next(
            text
            for seed in range(99)
            if sketch((text := generate_text(seed, word_count)).encode())[0] >= 2**60
        )

    quote = find_unsampled_text(10)
    phrase = find_unsampled_text(3)
    cases = [
        (quote, f"{LONG_TEXT} {quote.upper()}", 1),
        (quote, f"{' '.join(quote.split()[:7])} {LONG_TEXT}", 0.5),
        (quote, LONG_TEXT, 0),
        (quote, None, 0),
        (phrase, f"{LONG_TEXT} {phrase} more", 1),
    ]
    pairs_df = spark.createDataFrame(
        [(i, *case[:2]) for i, case in enumerate(cases)], "n int, a string, b string"
    )
    sketched_df = with_sketch(with_sketch(pairs_df, "a", into="x"), "b", into="y")
    result_df = with_containment(sketched_df, ("a", "b"), ("x", "y")).select(
        "n", containment("x", "y"), "containment"
    )
    assert collect_sorted_rows(result_df) == [
        (i, None, case[2]) for i, case in enumerate(cases)
    ]


def test_merged_sketches_estimate_containment_in_corpus(spark, many_tasks):
    texts = [generate_text(seed, 400) for seed in range(4)]
    corpus_df = with_sketch(documents(spark, list(enumerate(texts[:3] * 2))))
    downsampled_hashes = np.unique(
        np.concatenate([sketch(text.encode(), 1 / 16) for text in texts[:3]])
    )
    assert collect_sorted_rows(merge_sketches(corpus_df, 1 / 16)) == [
        (value,) for value in downsampled_hashes
    ]

    query_df = with_sketch(
        documents(
            spark,
            [(1, texts[0]), (2, f"{texts[1]} {texts[3]}"), (3, texts[3]), (4, None)],
        )
    )
    actual = collect_sorted_rows(
        estimate_containment(query_df, merge_sketches(corpus_df)),
        "doc_id",
        "containment",
    )
    assert actual == [(1, 1), (2, pytest.approx(0.5, abs=0.15)), (3, 0), (4, None)]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    result_df = with_sketch(odd_docs, into="hash").select(
        "doc_id", sketch_hex("hash"), "group"
    )
    expected = (
        (row[0], sketch((row[1] or "").encode()).astype(">u8").tobytes().hex(), "mine")
        for row in EDGE_CASE_ROWS
    )
    assert collect_sorted_rows(result_df) == sort_rows(expected)
    assert (
        estimate_containment(
            with_sketch(no_docs), merge_sketches(with_sketch(no_docs))
        ).collect()
        == []
    )
