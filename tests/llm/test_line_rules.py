import random

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    document_table,
    documents,
    generate_text,
    run_reference_sql,
    read_texts,
)
from tests.support import sort_rows, collect_sorted_rows
from tillmart.llm.line_rules import (
    QualityThresholds,
    apply_quality_rules,
    with_quality_rules,
)
from tillmart.llm.queries import quality_rule_verdicts

FOOTER = generate_text(99, 40)


def test_metrics_match_reference_sql(spark, sample_dir, tmp_path):
    rng = random.Random(0)
    # A two-word vocabulary exercises every kind of repetition.
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n"], k=size)) for size in range(60)
    ]
    edge_cases = [
        "x\n \nx\n \nx \nX",
        "#*$%&|<> é😀\u00a0\u2028 !",
        "a " * 8,
        "a " * 9,
        f"{LONG_TEXT}\n{LONG_TEXT[:9000]}",
    ]
    texts = [
        *read_texts(sample_dir).values(),
        *(row[1] for row in EDGE_CASE_ROWS),
        *repetitive_texts,
        *edge_cases,
    ]
    table = document_table(list(enumerate(texts)))
    pq.write_table(table, tmp_path / "documents.parquet")
    columns, expected = run_reference_sql("text_measures", documents=table)
    actual = collect_sorted_rows(
        quality_rule_verdicts(spark, str(tmp_path)), *columns, "depleted", "kept"
    )
    assert [row[:-2] for row in actual] == expected
    assert all(
        kept == (not failed and not depleted) for *_, failed, depleted, kept in actual
    )


def test_removes_per_host_boilerplate_and_drops_boilerplate_heavy_documents(
    spark, many_tasks
):
    rows = [
        (1, f"Page 1\n{generate_text(1)}\n\n{FOOTER}", "en", "a"),
        (2, f" PAGE\t 22 \r\n{generate_text(2)}\n\n{FOOTER}\nPage 3", "en", "a"),
        (3, f"page 3\n\nOwn words.\n{FOOTER}", "en", "a"),
        (4, f"{generate_text(4, 400)}\n{FOOTER}\n{FOOTER}\n{FOOTER}", "en", "b"),
        *((i, f"{generate_text(5)}\n{FOOTER}", "en", "b") for i in range(5, 15)),
        *((i, f"{FOOTER}\n{generate_text(i)}", "en", None) for i in range(15, 18)),
    ]
    result_df = with_quality_rules(
        documents(spark, rows), limits=QualityThresholds(line_documents=2)
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "clean_text", "n_removed_lines", "depleted", "kept"
    ) == [
        (1, f"{generate_text(1)}\n", 2, False, True),
        (2, f"{generate_text(2)}\n", 3, False, True),
        (3, "\nOwn words.", 2, True, False),
        *(
            (doc_id, text, 0, False, True)
            for doc_id, text, _, source in rows
            if source == "b"
        ),
        *((i, generate_text(i), 1, False, True) for i in range(15, 18)),
    ]


def test_line_removal_also_requires_min_fraction_of_host_documents(spark):
    rows = [
        (i, f"{generate_text(i)}\n{'Rare' if i < 3 else 'Common'}") for i in range(10)
    ]
    filtered_df = apply_quality_rules(
        documents(spark, rows),
        limits=QualityThresholds(line_documents=2, line_share=0.3),
    )
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == [
        (doc_id, text.removesuffix("\nCommon")) for doc_id, text in rows
    ]


@pytest.mark.parametrize("size", [100, 100_000])
def test_removes_repeated_passage_and_keeps_one_near_duplicate_for_any_host_size(
    spark, size
):
    article = "\n".join(generate_text(seed) for seed in range(200, 204))
    unspaced_text = "版权所有" * 10
    texts = [
        *(f"{generate_text(i)}\n{FOOTER}\n{unspaced_text}" for i in range(10)),
        *(f"{generate_text(i, 5)}\n{FOOTER}" for i in range(10, 20)),
        *(f"{article}\n{generate_text(i, 5)}\n{FOOTER}" for i in range(20, 40)),
        *(generate_text(i, 6) for i in range(40, size)),
    ]
    result_df = with_quality_rules(documents(spark, list(enumerate(texts)))).filter(
        "doc_id < 40 AND kept"
    )
    *cleaned_rows, (retained_id, text) = collect_sorted_rows(
        result_df, "doc_id", "clean_text"
    )
    assert cleaned_rows == [(i, generate_text(i)) for i in range(10)]
    assert text == f"{article}\n{generate_text(retained_id, 5)}"


def test_keeps_one_near_duplicate_intact_when_edits_are_in_long_lines(
    spark, many_tasks
):
    def make_edited_text(variant: int) -> str:
        lines = [generate_text(seed).split() for seed in range(3)]
        lines[variant % 3][variant] = "edited"
        return "\n".join(map(" ".join, lines))

    rows = [
        *((i, make_edited_text(i)) for i in range(30)),
        (30, f"{make_edited_text(30)}\n{make_edited_text(30)}"),
    ]
    actual = collect_sorted_rows(
        apply_quality_rules(documents(spark, rows)), "doc_id", "text"
    )
    assert len(set(actual) & set(rows)) == 1


def test_preserves_extra_columns_on_edge_case_rows(odd_docs, many_tasks):
    filtered_df = apply_quality_rules(odd_docs)
    assert filtered_df.dtypes == odd_docs.dtypes
    expected = [(*EDGE_CASE_ROWS[i], "mine", "mine") for i in (0, 1, 2, 7, 8, 9, 11)]
    assert collect_sorted_rows(
        filtered_df, "doc_id", "text", "lang", "source", "_salt", "host"
    ) == sort_rows(expected)


def test_empty_input(no_docs):
    assert with_quality_rules(no_docs).collect() == []
