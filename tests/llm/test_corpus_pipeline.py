from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from corpus_pipeline import STAGES, main, run, run_and_publish
from tests.llm.corpus import document_table, reference_token_ids, packed, generate_text
from tests.support import Crash, crash, collect_sorted_rows


def test_pipeline_applies_every_stage(spark, tmp_path, tokenizer):
    clean_texts = {i: generate_text(i, 900, "de" if i % 2 else "en") for i in range(10)}
    rows = [
        *(
            (i, f"{text}\nAll rights reserved.", "de" if i % 2 else "en")
            for i, text in clean_texts.items()
        ),
        (10, " ".join(map(str, range(50)))),
        (11, "Too short."),
        (12, "the same again " * 30),
        (13, clean_texts[0], None, "b"),
        (14, clean_texts[2].upper().replace(" ", "  "), "en", "b"),
    ]
    pq.write_table(document_table(rows), tmp_path / "documents.parquet")
    actual = defaultdict(bytes)
    for doc_id, _, ids in collect_sorted_rows(
        run(spark, str(tmp_path)), "doc_id", "piece", "ids"
    ):
        actual[doc_id] += ids
    assert actual == {
        doc_id: packed([*reference_token_ids(tokenizer, text), 2])
        for doc_id, text in clean_texts.items()
    }


def test_resumes_after_last_completed_stage_unless_input_changed(
    store, tmp_path, monkeypatch, capsys
):
    def make_drop_stage(doc_id: int):
        return lambda spark, docs, sf_dir: docs.filter(docs.doc_id != doc_id)

    pq.write_table(
        document_table([(1, "a"), (2, "b"), (3, "c")]), tmp_path / "documents.parquet"
    )
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", make_drop_stage(1)), ("second", crash)]
    )
    with pytest.raises(Crash):
        run_and_publish(store, str(tmp_path))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", crash), ("second", make_drop_stage(2))]
    )
    main([str(tmp_path), store.root])
    assert [line.split("\t")[:2] for line in capsys.readouterr().out.splitlines()] == [
        ["first", "2"],
        ["second", "1"],
    ]
    assert collect_sorted_rows(store.current().read("second"), "doc_id", "text") == [
        (3, "c")
    ]

    pq.write_table(document_table([(4, "d")]), tmp_path / "documents.parquet")
    with pytest.raises(ValueError, match="other files"):
        run_and_publish(store, str(tmp_path))


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", [1, 1, 2, 7, 8, 8, None]),
        ("quality_rules", [1, 1, 2, 7, 8, 8, None]),
        ("simhash_near_dedup", [1, 3, 6, 7, 8, 8, None]),
    ],
)
def test_filtering_stages_handle_edge_cases(spark, odd_docs, name, expected):
    filtered_df = dict(STAGES)[name](
        spark, odd_docs.filter("doc_id IS DISTINCT FROM -9"), ""
    )
    assert filtered_df.dtypes == odd_docs.dtypes
    actual = collect_sorted_rows(filtered_df, "doc_id", "text", "n_chars")
    assert [doc_id for doc_id, _, _ in actual] == expected
    assert all(len(text) == n_chars for _, text, n_chars in actual if text)


def test_packing_stage_handles_edge_cases(spark, odd_docs):
    pieces = dict(STAGES)["best_fit_packing"](spark, odd_docs, "")
    assert collect_sorted_rows(
        pieces.filter("piece = 0"), "doc_id"
    ) == collect_sorted_rows(odd_docs, "doc_id")


def test_empty_input(spark, tmp_path):
    pq.write_table(document_table([]), tmp_path / "documents.parquet")
    assert run(spark, str(tmp_path)).collect() == []
