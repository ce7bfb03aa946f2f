import random
import re
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    document_table,
    documents,
    generate_text,
    read_texts,
)
from tests.support import sort_rows, collect_sorted_rows
from tillmart.llm.queries import simhash_components
from tillmart.llm.simhash import (
    covering_buckets,
    covering_masks,
    drop_near_duplicates,
    fingerprint_groups,
    near_duplicate_groups,
    simhash,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(
    fingerprints: dict[int, int], radius: int = 2
) -> dict[int, int]:
    component_ids = {}
    for start in sorted(fingerprints):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node], node_bits = start, fingerprints[node]
                stack += [
                    key
                    for key, bits in fingerprints.items()
                    if (bits ^ node_bits).bit_count() <= radius
                ]
    return component_ids


@pytest.mark.parametrize(
    "text",
    ["", " \n", "One", "a b", "A b\tC", "Ä b\xa0c d e", "x x x x y", LONG_TEXT],
    ids=len,
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash(text.encode()) == reference_simhash(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    masks = covering_masks(radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    for bits in combinations(range(64), radius):
        assert not all(mask & sum(1 << bit for bit in bits) for mask in masks)


def test_splitting_oversized_buckets_preserves_components(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "700"})
    rng = random.Random(0)
    varying_bits = rng.sample(range(63), 24)
    values = {
        sum(1 << bit for bit in rng.sample(varying_bits, rng.randint(2, 6)))
        for _ in range(500)
    }
    fingerprints = spark.createDataFrame(
        [(value,) for value in values], "fingerprint bigint"
    )

    sizes = collect_sorted_rows(
        covering_buckets(fingerprints, 2, bucket_size=8)
        .groupBy("mask", "shown")
        .count()
    )
    assert (
        max(size for _, _, size in sizes) <= 8
        and len({mask for mask, _, _ in sizes}) > 7
    )
    actual = {value: value for value in values} | dict(
        collect_sorted_rows(fingerprint_groups(fingerprints, 2, bucket_size=8))
    )
    assert actual == reference_components({value: value for value in values})
    assert 1 < len(set(actual.values())) < len(values)


def test_components_match_brute_force_on_sample_and_near_duplicates(
    spark, larger_dir, tmp_path
):
    near_duplicates = {-i: generate_text(1, 2000 + 2 * i) for i in range(1, 60)}
    texts = read_texts(larger_dir) | near_duplicates
    pq.write_table(document_table(list(texts.items())), tmp_path / "documents.parquet")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    component_ids = reference_components(fingerprints)
    assert any(
        fingerprints[doc_id] != fingerprints[component_id]
        for doc_id, component_id in component_ids.items()
    )
    expected = [
        (doc_id, f"{bits:016x}", component_ids[doc_id])
        for doc_id, bits in sorted(fingerprints.items())
    ]
    assert collect_sorted_rows(simhash_components(spark, str(tmp_path))) == expected


def test_assigns_component_to_every_edge_case_row(odd_docs):
    actual = collect_sorted_rows(
        near_duplicate_groups(odd_docs), "doc_id", "component_id"
    )
    component_ids = [1, 1, 1, 3, 3, 3, 6, 7, 8, 8, -9, None, 3]
    assert actual == sort_rows(
        (row[0], component_id)
        for row, component_id in zip(EDGE_CASE_ROWS, component_ids)
    )


def test_keeps_one_unchanged_edge_case_row_per_component(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.schema == odd_docs.schema
    expected = [(*EDGE_CASE_ROWS[i], "mine") for i in (0, 3, 6, 7, 8, 9, 10, 11)]
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text", "lang", "source", "_key"
    ) == sort_rows(expected)


def test_keeps_lowest_id_in_skewed_duplicate_group(spark, many_tasks):
    rows = [
        (i, generate_text(i) if i % 3 else generate_text(0).upper())
        for i in range(60, 0, -1)
    ]
    expected = [(i,) for i in range(1, 61) if i % 3 or i == 3]
    assert (
        collect_sorted_rows(drop_near_duplicates(documents(spark, rows)), "doc_id")
        == expected
    )


def test_empty_input(no_docs):
    assert (
        near_duplicate_groups(no_docs).count()
        == drop_near_duplicates(no_docs).count()
        == 0
    )
