"""Fixtures for the corpora that every operator is tested against."""

import pytest

from tests.llm.corpora import (
    EDGE_CASE_BENCHMARK,
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_LABELS,
    write_corpus,
)
from tests.support import read_table_rows


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def corpus(request, tmp_path_factory) -> str:
    """Return a corpus directory: sample, edge-case (nulls, duplicates, long texts, column collisions) or empty."""
    if request.param == "sample":
        return str(request.getfixturevalue("samples") / "sf0.001")
    tables = (
        (EDGE_CASE_DOCUMENTS, EDGE_CASE_LABELS, EDGE_CASE_BENCHMARK)
        if request.param == "odd"
        else ([],)
    )
    return write_corpus(tmp_path_factory.mktemp("corpus"), *tables)


@pytest.fixture(scope="session")
def documents(corpus) -> list[dict]:
    return read_table_rows(corpus, "documents")
