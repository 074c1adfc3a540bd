"""Sample data and tokenizer fixtures shared by the corpus tests."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from spanloom.llm.bpe.vocabulary import read_tokenizer
from tests.llm.corpora import read_rows


@pytest.fixture(scope="session")
def data_dir(sample_dir) -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def sample_texts(data_dir) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())
