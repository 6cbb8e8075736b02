"""A small table builder for the text and vector tests."""

from __future__ import annotations

import os

import pytest

from costsieve.llm.frames import open_session


@pytest.fixture
def docs(spark):
    """Builds documents from texts, with columns whose names the operations use themselves."""
    open_session(spark)

    def build(texts, start=0):
        rows = [(start + k, text, "x", 1, "y") for k, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id bigint, text string, id string, size int, digest string")

    return build


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def byte_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="session")
def byte_json() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
