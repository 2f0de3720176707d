import pytest
from tokenizers import Tokenizer

from panelmend.llm import queries


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return queries.resolve_tokenizer_file(queries.BPE_TOKENIZER_FILE)


@pytest.fixture(scope="session")
def library_ids(tokenizer_file: str):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
