"""Shared corpus fixtures."""

import pytest
from pyspark.sql import DataFrame

from tests.llm.support import make_df, make_edge_case_rows, read_rows, resolve_documents


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    """The 1,000 texts of the sample corpus, keyed by document ID."""
    return resolve_documents(read_rows(sample_dir, "documents", "doc_id", "text"))


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str]:
    """The expected texts for ``odd_docs``, keyed by document ID."""
    return resolve_documents(make_edge_case_rows())


@pytest.fixture(scope="session")
def odd_docs(tight_spark, tmp_path_factory) -> DataFrame:
    """A DataFrame of edge-case documents, in a session with broadcast joins disabled."""
    path = str(tmp_path_factory.mktemp("corpus") / "documents.parquet")
    make_df(tight_spark, make_edge_case_rows()).repartition(3).write.parquet(path)
    return tight_spark.read.parquet(path).coalesce(3)


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    """An empty documents DataFrame."""
    return make_df(spark, []).limit(0)
