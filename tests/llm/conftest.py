"""Fixtures for the corpus operators."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tallycast.llm.vocabulary import DEFAULT_VOCABULARY_FILE, Vocabulary


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def table_of(corpus_dir):
    return lambda name: pq.read_table(f"{corpus_dir}/{name}.parquet").to_pylist()


@pytest.fixture(scope="session")
def empty_corpus_dir(corpus_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "embeddings", "labels", "pages"):
        schema = pq.read_schema(f"{corpus_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY_FILE)
    )


@pytest.fixture(scope="session")
def ids_of(tokenizer):
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
