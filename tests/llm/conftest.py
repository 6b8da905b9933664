import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return corpus.write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        corpus.CONFLICTING_COLUMNS,
        **corpus.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return corpus.write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["medium_dir", "odd_corpus", "empty_corpus"])
def any_corpus(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
