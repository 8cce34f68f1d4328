"""Fixtures for the public tokenizer used by the corpus tests."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from feederlake.llm.tokenization import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@pytest.fixture(scope="session")
def library(tokenizer_file):
    return Tokenizer.from_file(str(tokenizer_file))
