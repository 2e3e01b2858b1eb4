import os
from pathlib import Path

import pytest
import tokenizers

from accrue.llm.bpe import DEFAULT_VOCABULARY, Tokenizer


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.load()


@pytest.fixture(scope="session")
def library_tokenizer() -> tokenizers.Tokenizer:
    path = Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return tokenizers.Tokenizer.from_file(str(path))


@pytest.fixture(scope="session")
def library_ids(library_tokenizer):
    return lambda text: library_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
