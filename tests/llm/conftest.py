import pytest
from tokenizers import Tokenizer

from tonewatch.llm.tokenizing import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.named()


@pytest.fixture(scope="session")
def plain_ids(vocabulary):
    """Return a reference encoder that calls the tokenizer directly and appends the EOS token id."""
    tokenizer = Tokenizer.from_file(vocabulary.path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
