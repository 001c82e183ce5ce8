import pyarrow.parquet as pq
import pytest

from tests.llm.samples import EDGE_CASE_ROWS, EDGE_CASE_SCHEMA
from tests.support import table


@pytest.fixture(scope="session")
def sample_documents(medium_dir):
    """Return the sample corpus as a list of dicts sorted by ``doc_id``."""
    return (
        pq.read_table(f"{medium_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )


@pytest.fixture(scope="session")
def odd_documents(spark):
    return table(spark, EDGE_CASE_SCHEMA, EDGE_CASE_ROWS)
