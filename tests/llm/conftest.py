import os

import pytest
from tokenizers import Tokenizer

from legwork.llm.tokenizer import DEFAULT_TOKENIZER_FILE
from tests.llm.support import EDGE_CASE_TEXTS, write_documents, read_document_rows


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )


@pytest.fixture(scope="session")
def corpus(small_dir) -> list[tuple]:
    """The smallest dataset's documents, followed by edge cases with extreme IDs and null source and language."""
    edge_case_rows = [
        ((-1) ** i * 10 ** (i + 12), text, None, None)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return read_document_rows(small_dir) + edge_case_rows


@pytest.fixture(scope="session")
def corpus_dir(corpus, tmp_path_factory) -> str:
    return write_documents(tmp_path_factory.mktemp("corpus"), corpus)


@pytest.fixture(scope="session")
def no_documents_dir(tmp_path_factory) -> str:
    return write_documents(tmp_path_factory.mktemp("no-documents"), [])
