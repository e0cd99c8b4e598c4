"""Fixtures for the corpus tables, the default vocabulary and its `tokenizers` reference."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from martwright.llm.tokens.vocabulary import Vocabulary, default_path


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    return Tokenizer.from_file(default_path())


@pytest.fixture(scope="session")
def data_dirs(given: Path, tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    sample_dir = given / "sf0.01"
    empty_dir = tmp_path_factory.mktemp("empty corpus")
    for filename in ("documents.parquet", "labels.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_schema(sample_dir / filename).empty_table(), empty_dir / filename
        )
    return {"sample": str(sample_dir), "empty": str(empty_dir)}
