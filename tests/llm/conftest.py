"""Reference token IDs from the public tokenizers, computed with the `tokenizers` library."""

import os
from functools import cache
from pathlib import Path

import pytest
from tokenizers import Tokenizer


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes text to token IDs using the named tokenizer file."""
    load_tokenizer = cache(
        lambda name: Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))
    )
    return (
        lambda name, text: load_tokenizer(name)
        .encode(text or "", add_special_tokens=False)
        .ids
    )
