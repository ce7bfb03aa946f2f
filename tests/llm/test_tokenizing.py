import hashlib
import json
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    packed,
    read_texts,
)
from tests.support import sort_rows, collect_sorted_rows
from tillmart.llm.bpe import (
    BpeEncoder,
    compile_lexicon,
    count_words,
    with_decoded_text,
    with_token_ids,
)
from tillmart.llm.queries import bpe_round_trip
from tillmart.llm.transducer import Transducer, compile_transducer
from tillmart.llm.vocabulary import Vocabulary, spelled

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000'''stmdS1²!é中😀\u0301\ua7ce\x00",
    "  ",
    "re",
    "ve",
    "ll",
]
property_test_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def texts_strategy(*extra_fragments: str):
    fragments = st.sampled_from(
        [*EDGE_CASE_FRAGMENTS, *extra_fragments]
    ) | st.characters(codec="utf-8")
    return st.lists(
        st.lists(fragments, max_size=25).map("".join), min_size=1, max_size=5
    )


@property_test_settings
@given(texts=texts_strategy())
def test_pre_tokenization_matches_reference_tokenizer(vocabulary, tokenizer, texts):
    words, offsets = vocabulary.words(pa.array(["skipped", *texts])[1:])
    actual = [
        list(map(spelled, words[start:end].to_pylist()))
        for start, end in pairwise(offsets)
    ]
    assert actual == [
        [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        for text in texts
    ]


@pytest.fixture(scope="module")
def merger(vocabulary):
    return BpeEncoder(vocabulary)


@property_test_settings
@given(texts=texts_strategy("<|endoftext|>", "<|endof", "text|>", "aaa", "ing", "...."))
def test_bpe_token_ids_match_reference_tokenizer(vocabulary, tokenizer, merger, texts):
    actual = vocabulary.encode(pa.array(texts), merger.encode_words).to_pylist()
    assert actual == [packed(reference_token_ids(tokenizer, text)) for text in texts]


def test_very_long_word_is_encoded_without_chunking(tokenizer, merger):
    word = "abracadabra" * 10_000 + "a" * 50_001
    assert merger.ids_of(word.encode()) == reference_token_ids(tokenizer, word)


def test_rejects_unsupported_tokenizer(vocabulary):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(
            json.dumps(
                {
                    **json.loads(vocabulary.definition),
                    "normalizer": {"type": "Lowercase"},
                }
            )
        )


def build_transducer(tmp_path, entries: dict) -> Transducer:
    (tmp_path / "lexicon").write_bytes(compile_transducer(entries))
    return Transducer(str(tmp_path / "lexicon"))


@pytest.mark.parametrize(
    "entries",
    [{}, {b"a": (7,)}, {b"a": (1, 2), b"ab": (1,), b"abc": (1, 2, 3), b"\xff": (9,)}],
)
def test_transducer_accepts_only_lexicon_words(tmp_path, entries):
    words = [b"", b"a", b"ab", b"abc", b"abcd", b"b", b"\xff"]
    ids, in_lexicon = build_transducer(tmp_path, entries).translate(pa.array(words))
    assert in_lexicon.tolist() == [word in entries for word in words]
    assert ids.to_pylist() == [packed(entries.get(word, ())) for word in words]


def test_transducer_deduplicates_shared_suffixes(tmp_path):
    suffixes = {b"ing": 100, b"ed": 101}
    entries = {
        bytes([stem]) + suffix: (stem, token_id)
        for stem in b"bcd"
        for suffix, token_id in suffixes.items()
    }
    # Three stem arcs, five suffix character arcs and one end-of-word arc.
    assert build_transducer(tmp_path, entries).arc_count == 3 + 5 + 1


def test_counts_words_across_documents(spark, vocabulary):
    docs_df = documents(spark, [(1, "a b b"), (2, None), (3, "a b!")])
    assert collect_sorted_rows(count_words(docs_df, vocabulary)) == [
        (b" b", 3),
        (b"!", 1),
        (b"a", 2),
    ]


@pytest.mark.parametrize("max_words", [0, 50])
def test_edge_case_rows_round_trip_regardless_of_lexicon_size(
    odd_docs, vocabulary, tokenizer, max_words
):
    decoded_df = with_decoded_text(
        with_token_ids(odd_docs, compile_lexicon(odd_docs, vocabulary, max_words)),
        vocabulary,
    )
    expected = (
        (row[0], packed(reference_token_ids(tokenizer, row[1])), row[1] or "", "mine")
        for row in EDGE_CASE_ROWS
    )
    assert collect_sorted_rows(
        decoded_df, "doc_id", "ids", "decoded", "count"
    ) == sort_rows(expected)


def test_decoding_arbitrary_ids_matches_reference_tokenizer(
    spark, vocabulary, tokenizer
):
    multibyte_ids = reference_token_ids(tokenizer, "a😀中")
    cases = [[], multibyte_ids[:-1], multibyte_ids[2:], [50256, 10**6, 64]]
    ids_df = spark.createDataFrame(
        [*enumerate(map(packed, cases)), (9, None)], "case int, ids binary"
    )
    expected = [
        *enumerate(tokenizer.decode(ids, skip_special_tokens=False) for ids in cases),
        (9, ""),
    ]
    assert (
        collect_sorted_rows(with_decoded_text(ids_df, vocabulary), "case", "decoded")
        == expected
    )


def test_replaces_invalid_utf8_bytes(spark, vocabulary, tokenizer):
    # The 0xFF byte deliberately makes this synthetic text invalid UTF-8.
    docs_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    ids = with_token_ids(docs_df, compile_lexicon(docs_df, vocabulary)).first().ids
    assert ids == packed(reference_token_ids(tokenizer, "a\ufffdb"))


def test_sample_digests_match_reference_tokenizer(spark, sample_dir, tokenizer):
    def compute_digests(text: str) -> tuple:
        ids = reference_token_ids(tokenizer, text)
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        return (
            len(ids),
            hashlib.sha256(packed(ids)).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest(),
        )

    expected = [
        (doc_id, *compute_digests(text))
        for doc_id, text in sorted(read_texts(sample_dir).items())
    ]
    assert collect_sorted_rows(bpe_round_trip(spark, sample_dir)) == expected


def test_handles_empty_input(no_docs, vocabulary):
    assert (
        with_decoded_text(
            with_token_ids(no_docs, compile_lexicon(no_docs, vocabulary)), vocabulary
        ).collect()
        == []
    )
