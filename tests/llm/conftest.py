import os
import random

import pyarrow.parquet as pq
import pytest

from quoteloom.llm.queries import TOKENIZER_FILE
from quoteloom.sources.tables import table_path


@pytest.fixture
def chance():
    return random.Random(11)


@pytest.fixture(scope="session")
def given_docs(small_data):
    """Return the rows of the smallest provided corpus, keyed by ``doc_id``."""
    return {
        row["doc_id"]: row
        for row in pq.read_table(table_path(small_data, "documents")).to_pylist()
    }


@pytest.fixture(scope="session")
def given_texts(given_docs):
    return {doc_id: row["text"] for doc_id, row in given_docs.items()}


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
