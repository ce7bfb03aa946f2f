from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tillmart.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_file()


@pytest.fixture(scope="session")
def tokenizer(vocabulary) -> Tokenizer:
    return Tokenizer.from_str(vocabulary.definition)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return edge-case documents with nulls, empty and long texts, ties and duplicate rows.

    Includes extra columns whose names collide with the operators' internal columns.
    """
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
