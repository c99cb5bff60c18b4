from dataclasses import replace

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import generate_text
from tonewatch.llm import tokenizing
from tonewatch.llm.tokenizing import Vocabulary

EDGE_CASE_STRINGS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\u2003",
    "\x1c",
    "'s",
    "'",
    "a",
    "Word",
    "é",
    "漢",
    "😀",
]
TEXT_FRAGMENTS = st.sampled_from(
    [*EDGE_CASE_STRINGS, "12", ".", "<", "<|endoftext|>", "\0"]
) | st.text(max_size=3)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(TEXT_FRAGMENTS, max_size=20).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_token_ids_match_full_text_encoding(vocabulary, plain_ids, texts):
    encoded = vocabulary.encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in encoded] == [plain_ids(text) for text in texts]


def test_cache_eviction_does_not_change_token_ids(vocabulary, plain_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 2000)
    monkeypatch.setattr(tokenizing, "_SLICE_BYTES", 3000)
    texts = [generate_text(seed, 400) for seed in range(8)]
    encoded = vocabulary.encode(pa.array(texts))
    assert [ids.tolist() for ids in encoded] == [plain_ids(text) for text in texts]


def test_special_tokens_can_be_escaped(vocabulary):
    text = pa.array(["a <|endoftext|> b"])
    assert vocabulary.largest_id() in vocabulary.encode(text).values
    escaping_vocabulary = replace(vocabulary, escape_special=True)
    assert vocabulary.largest_id() not in escaping_vocabulary.encode(text).values


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    word_vocabulary = replace(Vocabulary.named("word_bpe_49k.json"), end_id=7)
    expected = (
        Tokenizer.from_file(word_vocabulary.path)
        .encode("Two  Words", add_special_tokens=False)
        .ids
    )
    assert word_vocabulary.encode(pa.array(["Two  Words"])).values.tolist() == [
        *expected,
        7,
    ]
