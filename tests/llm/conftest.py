"""Shared fixtures for the corpus tests."""

import os

import pytest
from tokenizers import Tokenizer

from gradewood.llm.queries import BYTE_TOKENIZER
from gradewood.llm.tokenizing import DocumentEncoder, resolve_tokenizer_path


@pytest.fixture(scope="session")
def larger_data():
    """Return a data directory with enough documents to cover rare cases."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def encoder():
    return DocumentEncoder.from_file(resolve_tokenizer_path(BYTE_TOKENIZER), end_id=2)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a function that gets token IDs directly from `tokenizers`, without the EOS token."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("as_if_huge")
