from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    create_dataframe,
    make_edge_case_documents,
)


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    return make_edge_case_documents()


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return create_dataframe(spark, odd_rows, DOCUMENTS_SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_dataframe(spark, [], DOCUMENTS_SCHEMA)


@pytest.fixture(scope="session")
def sample_table(medium_folder):
    """Return a function that reads a sample table with PyArrow, bypassing Spark."""
    return lambda name: pq.read_table(f"{medium_folder}/{name}.parquet")
