import os

import pytest
from tokenizers import Tokenizer


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of tokenizer files")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def word_tokenizer(tokenizer_dir):
    return os.path.join(tokenizer_dir, "word_bpe_49k.json")


@pytest.fixture(scope="session")
def encode(word_tokenizer):
    """Return a function that encodes a whole text to token IDs by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(word_tokenizer)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
