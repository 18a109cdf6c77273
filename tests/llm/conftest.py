import os

import pytest
import tokenizers

from mastmeter.llm.plans import VOCABULARY_FILE, production_tokenizer


@pytest.fixture(scope="session")
def tokenizer(spark):
    return production_tokenizer(spark)


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that computes reference token ids directly with the tokenizers library."""
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
