import pytest

from orthoweave.runtime.workspace import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge cases: nulls in every column, empty and long texts, duplicates and clashing columns."""
    return materialize(
        with_clashing_columns(make_corpus(spark, EDGE_CASE_ROWS)), "odd-docs"
    )


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return materialize(odd_docs.limit(0), "no-docs")


@pytest.fixture(scope="session")
def sample_docs(spark, sample_extracts):
    """Return the rows of the sample corpus, keyed by ``doc_id``."""
    rows = spark.read.parquet(f"{sample_extracts}/documents.parquet").collect()
    return {row.doc_id: row for row in rows}
