"""Fixtures for the corpus operators. Tokenizer files are read from ``TOKENIZER_DIR``."""

import pytest

from tripyard.llm.queries import MULTILINGUAL_RANKS
from tripyard.llm.vocabulary import read_ranks, get_tokenizer_path


@pytest.fixture(scope="session")
def ranks() -> dict[bytes, int]:
    return read_ranks(get_tokenizer_path(MULTILINGUAL_RANKS))
