import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallymart.llm.queries import TOKENIZER_FILE


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    """Return the text of each sample document, keyed by doc_id."""
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}",
            pytrace=False,
        )
    return str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
