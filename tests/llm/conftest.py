import os
from pathlib import Path

import duckdb
import pytest


@pytest.fixture(scope="session")
def corpus_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """A DuckDB connection with a view for each generated corpus table."""
    connection = duckdb.connect()
    for name in ("documents", "pages", "labels", "embeddings"):
        connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
    return connection


@pytest.fixture(scope="session")
def corpus_texts(corpus):
    return dict(
        corpus.sql("SELECT doc_id, text FROM documents ORDER BY doc_id").fetchall()
    )


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])
