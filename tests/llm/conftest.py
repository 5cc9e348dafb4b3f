"""Fixtures for the corpus operators."""

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def odd_path(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).write.parquet(path)
    return path


@pytest.fixture
def odd_docs(spark, odd_path):
    """Return edge-case documents.

    These cover nulls in every document column, empty and very large texts, duplicate rows and
    IDs, and conflicting column names.
    """
    return spark.read.parquet(odd_path)


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])
