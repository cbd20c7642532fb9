"""Shared tokenizer fixtures for the text operator tests."""

import pytest
import tiktoken

from skyhail.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.read()


@pytest.fixture(scope="session")
def library_tokenizer(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
