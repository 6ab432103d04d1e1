"""Shared tokenizer and corpus fixtures for the corpus operator tests."""

import pytest
from tokenizers import Tokenizer

from lendlake.llm.jobs import TOKENIZER_FILENAME
from lendlake.llm.vocabulary import resolve_tokenizer_path
from tests.llm.texts import EDGE_CASE_DOCUMENTS, write_corpus


@pytest.fixture(scope="session")
def tokenizer_path():
    return resolve_tokenizer_path(TOKENIZER_FILENAME)


@pytest.fixture(scope="session")
def library_ids(tokenizer_path):
    """Reference encoder that returns the token ids of a full text using the tokenizers library."""
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("odd"), documents=EDGE_CASE_DOCUMENTS)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("nothing"))


@pytest.fixture(params=["sample", "odd_corpus", "empty_corpus"])
def corpus(request) -> str:
    return str(request.getfixturevalue(request.param))
