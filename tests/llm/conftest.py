"""Fixtures for the sample corpus and tokenizers."""

import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from chalkline.llm.queries import TOKENIZER
from chalkline.llm.tokens import JsonTokenizer, resolve_vocabulary_path
from tests.llm.corpus import Document


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def sample(sample_dir) -> list[Document]:
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]


@pytest.fixture
def encoder() -> JsonTokenizer:
    return JsonTokenizer(resolve_vocabulary_path(TOKENIZER))


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder that tokenizes the full text in one call to the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(TOKENIZER))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
