import os

import pytest

from clickledger.llm.queries import TOKENIZER
from clickledger.llm.tokens import get_tokenizer_path
from tests.llm.corpora import write_corpus


@pytest.fixture(scope="session")
def corpus(spark, tmp_path_factory):
    """Return a factory that writes lists of rows as corpus tables in a temporary directory."""
    return lambda **tables: write_corpus(tmp_path_factory.mktemp("corpus"), **tables)


@pytest.fixture(scope="session")
def tokenizer_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of tokenizers")
    return get_tokenizer_path(TOKENIZER)
