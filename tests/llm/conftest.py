import os
from collections.abc import Callable
from pathlib import Path

import pytest
import tokenizers

from rosterline.llm.tokens import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def encode() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that gets a full text's token IDs directly from ``tokenizers``."""
    path = Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    tokenizer = tokenizers.Tokenizer.from_file(str(path))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
