import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer


@pytest.fixture(scope="session")
def corpus(request) -> str:
    """Return the folder containing the sample corpus tables."""
    return request.config.getoption("--tables", None) or str(
        request.getfixturevalue("samples")
    )


@pytest.fixture(scope="session")
def documents(corpus) -> list[dict]:
    return pq.read_table(f"{corpus}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    """Load the default vocabulary into a Hugging Face tokenizer, for use as a reference implementation."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.fixture
def small_bundles(monkeypatch):
    """Lower the size limits so that even a tiny corpus spans many bundles and count-table rows."""
    monkeypatch.setattr("fitwright.llm.tallies.BUNDLE_BYTES", 3000)
    monkeypatch.setattr("fitwright.llm.tallies.KEYS_PER_ROW", 50)
    monkeypatch.setattr("fitwright.llm.tallies._MERGE_AT_BYTES", 0)
