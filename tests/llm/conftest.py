"""Shared corpus fixtures for the text operator tests."""

import pytest
from tests.llm.support import write_corpus


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))
