import os
from pathlib import Path

import pytest
import tokenizers

from txrisk.llm.queries import VOCABULARY_FILE
from txrisk.llm.tokenizer import Tokenizer


@pytest.fixture(scope="session")
def tokenizer(spark) -> Tokenizer:
    return Tokenizer.load(spark, VOCABULARY_FILE)


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes a full text with the ``tokenizers`` library to get reference token ids."""
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
