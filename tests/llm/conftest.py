import os

import pytest

from cohortlens.llm import recipe
from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    return corpus.edge_case_documents()


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd-documents") / "rows")
    corpus.with_clashing_columns(corpus.frame(spark, odd_rows)).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark):
    return corpus.frame(spark, [])


@pytest.fixture(scope="session")
def shared_corpus(shared_trial) -> str:
    """Return the corpus data directory, which is shared with the trial tables."""
    return shared_trial


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], recipe.TOKENIZER_FILE)
