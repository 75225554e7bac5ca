from pathlib import Path

import pytest

from tests.llm.support import Texts, table_rows


@pytest.fixture(scope="session")
def sample_texts(sample_dataset: Path) -> Texts:
    return dict(table_rows(sample_dataset, "documents", "doc_id", "text"))
