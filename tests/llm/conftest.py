import pytest

from crossfoot.session import default_settings
from tests.llm.corpus import make_edge_case_documents, write_documents
from tests.support import stored_rows


@pytest.fixture(scope="session")
def documents(small_dir) -> list[dict]:
    """Return the smallest sample corpus with its IDs offset by 1,000, plus all edge-case documents."""
    return [
        row | {"doc_id": row["doc_id"] + 1_000}
        for row in stored_rows(small_dir, "documents")
    ] + make_edge_case_documents()


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory, documents) -> str:
    return write_documents(tmp_path_factory.mktemp("corpus"), documents)


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to simulate a corpus whose intermediate results are too large to broadcast."""
    monkeypatch.setattr("crossfoot.llm.frames.BROADCAST_BYTES", -1)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
