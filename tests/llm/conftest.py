"""Data directory fixtures for the corpus tests."""

import pytest

from tests.llm.corpora import CLASHING_COLUMNS, build_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def sample_corpus(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd-corpus"),
        build_edge_case_tables(),
        CLASHING_COLUMNS,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty-corpus"), {})


@pytest.fixture(params=["sample_corpus", "odd_corpus", "empty_corpus"])
def any_corpus(request) -> str:
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
