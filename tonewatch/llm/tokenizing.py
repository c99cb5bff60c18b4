"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

import json
import os
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tonewatch.llm.batches import Ragged, slice_by_size

TOKEN_ID_DTYPE = "<u4"

_EMPTY_TOKEN_IDS = np.empty(0, TOKEN_ID_DTYPE)
_SLICE_BYTES = 1 << 22
_WORDS_PER_CALL = 256
_MEMO_BYTES = 1 << 22
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_BPE_VARIANTS = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file and its end-of-document token id. The path must exist on every worker.

    With ``escape_special``, special token strings in the input are encoded as ordinary text.
    """

    path: str
    end_id: int = 0
    escape_special: bool = False

    @classmethod
    def named(
        cls, name: str = "byte_bpe_50k.json", folder: str | None = None
    ) -> "Vocabulary":
        """Return the vocabulary for a file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))

    def largest_id(self) -> int:
        return max(self.end_id, *self._encoder().tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode one or more texts in full, appending ``end_id`` to each. Nulls count as empty."""
        encode = self._encoder().encode
        ids = Ragged.stack(
            [
                encode(texts[row_slice])
                for row_slice in slice_by_size(texts, _SLICE_BYTES)
            ]
        )
        terminated_ids = np.insert(ids.values, ids.offsets[1:], self.end_id)
        return Ragged.of_lengths(terminated_ids, ids.lengths + 1)

    def _encoder(self) -> "_Encoder":
        return _load_encoder(self.path, self.escape_special)


class _Encoder:
    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> Ragged:
        strings = texts.cast(pa.string()).fill_null("").to_pylist()
        encode = partial(self.tokenizer.encode_batch_fast, add_special_tokens=False)
        id_arrays = [
            np.array(encode([text])[0].ids, TOKEN_ID_DTYPE) for text in strings
        ]
        return Ragged.of_lengths(
            np.concatenate([_EMPTY_TOKEN_IDS, *id_arrays]), list(map(len, id_arrays))
        )


class _CachedWordEncoder(_Encoder):
    """Encoder that caches token ids per distinct word, giving the same output several times faster.

    Byte-level BPE never merges a space with the preceding text if a visible character follows,
    so it is safe to split the text before such a space.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[_UNICODE_SPACE_LEAD_BYTES] = False
        self._opens_word[
            [token.content.encode()[0] for token in added_tokens.values()]
        ] = False
        self._token_bytes = np.zeros(max(tokenizer.get_vocab().values()) + 1, np.int64)
        for token, token_id in tokenizer.get_vocab().items():
            self._token_bytes[token_id] = len(
                token.encode() if token_id in added_tokens else token
            )
        self._forget()

    def encode(self, texts: pa.Array) -> Ragged:
        text_bytes = Ragged.from_arrow(texts)
        is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
        space_offsets = np.flatnonzero(text_bytes.values[:-1] == ord(" "))
        is_boundary[
            space_offsets[self._opens_word[text_bytes.values[space_offsets + 1]]]
        ] = True
        is_boundary[text_bytes.offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids = self._look_up(Ragged(text_bytes.values, word_offsets).to_arrow())
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(word_offsets, text_bytes.offsets)]
        )

    def _look_up(self, words: pa.Array) -> Ragged:
        if self._words.nbytes > _MEMO_BYTES:
            self._forget()
        num_cached = len(self._words)
        dict_array = pc.dictionary_encode(pa.concat_arrays([self._words, words]))
        self._ids = Ragged.stack(
            [self._ids, self._encode_new(dict_array.dictionary[num_cached:])]
        )
        self._words = dict_array.dictionary
        return self._ids.take(dict_array.indices[num_cached:].to_numpy())

    def _encode_new(self, words: pa.Array) -> Ragged:
        """Encode uncached words, concatenating them to amortize the tokenizer's call overhead.

        The resulting token ids are split back into words by byte length.
        """
        word_bytes = Ragged.from_arrow(words)
        padded = np.pad(word_bytes.values, (0, 1))
        starts = word_bytes.offsets[:-1]
        continues_chunk = (padded[starts] == ord(" ")) & self._opens_word[
            padded[starts + 1]
        ]
        continues_chunk &= word_bytes.lengths > 1
        continues_chunk[::_WORDS_PER_CALL] = False
        chunks = Ragged(
            word_bytes.values,
            np.append(starts[~continues_chunk], len(word_bytes.values)),
        )
        ids = super().encode(chunks.to_arrow()).values
        return Ragged(
            ids,
            np.searchsorted(
                np.cumsum(self._token_bytes[ids]), word_bytes.offsets, "right"
            ),
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = super().encode(self._words)


@lru_cache(maxsize=2)
def _load_encoder(path: str, escape_special: bool) -> _Encoder:
    # Default to single-threaded tokenization, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = escape_special
    return (
        _CachedWordEncoder(tokenizer)
        if _splits_at_spaces(tokenizer)
        else _Encoder(tokenizer)
    )


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    config = json.loads(tokenizer.to_str())
    expected_pre_tokenizer = {
        "type": "ByteLevel",
        "use_regex": True,
        "add_prefix_space": False,
    }
    return (
        config["normalizer"] is None
        and set(ByteLevel.alphabet()) <= tokenizer.get_vocab().keys()
        and config["model"]["type"] == "BPE"
        and not any(config["model"][key] for key in _BPE_VARIANTS)
        and expected_pre_tokenizer.items() <= (config["pre_tokenizer"] or {}).items()
        and not any(
            token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    )
