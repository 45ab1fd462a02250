"""Encode texts with a Hugging Face ``tokenizer.json``."""

import re
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from fleettrail.llm.arrays import lengths_to_offsets
from fleettrail.llm.tasks import BLOCK_BYTES
from fleettrail.llm.text import Texts
from fleettrail.llm.word_codes import Ids, CachedWordEncoder

# Matches the most common kind of word, which the byte-level pre-tokenizer does not split.
_ASCII_WORD_PATTERN = "^ ?[A-Za-z]+$"
# Matches most other words, with capture groups that mirror the pre-tokenizer's splits.
_PLAIN_WORD_PATTERN = re.compile(
    r"(?:(\n)(?! ))?( ?[A-Za-zÀ-ÖØ-öø-ɏΑ-Ρά-ώЀ-џ]+)([.,;:!?]*)"
)
# Byte-level vocabularies map unprintable bytes to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = [
    0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte
    for byte in range(256)
]


class LibraryEncoder:
    """Encoder matching ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Compatible byte-level BPE tokenizers encode each distinct word once and cache the result. All other
    tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = None
        if _encodes_words_independently(self._tokenizer):
            self._sizes = _token_byte_lengths(self._tokenizer)
            self._tokenize = self._tokenizer.model.tokenize
            self._memory = CachedWordEncoder(self._encode_words)

    def encode(self, texts: Texts) -> Ids:
        """Return the token ids of each text. Texts must be valid UTF-8."""
        if self._memory:
            return self._memory.encode(texts)
        strings = _to_string_list(texts.to_arrow())
        id_lists = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in strings
        ]
        return np.fromiter(chain.from_iterable(id_lists), np.int32), lengths_to_offsets(
            [len(ids) for ids in id_lists]
        )

    def _encode_words(self, words: Texts) -> Ids:
        blocks = (self._encode_block(block) for _, block in words.blocks(BLOCK_BYTES))
        ids = np.concatenate([np.empty(0, np.int32), *blocks])
        return ids, self._word_offsets(ids, words.offsets)

    def _encode_block(self, words: Texts) -> np.ndarray:
        """Return the words' concatenated token ids. ASCII words go to the model without a Python-level loop."""
        column = words.to_arrow()
        is_ascii = pc.match_substring_regex(column, _ASCII_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        mapped = _to_string_list(
            pc.replace_substring(
                column.filter(is_ascii), " ", " ".translate(_BYTE_TO_CODE_POINT)
            )
        )
        ascii_ids = map(
            attrgetter("id"), chain.from_iterable(map(self._tokenize, mapped))
        )
        other_ids = chain.from_iterable(
            map(self._encode_word, _to_string_list(column.filter(~is_ascii)))
        )
        ids = np.fromiter(chain(ascii_ids, other_ids), np.int32)
        order = np.argsort(~is_ascii, kind="stable")
        counts = np.diff(
            self._word_offsets(ids, lengths_to_offsets(words.lengths[order]))
        )
        return ids[np.argsort(np.repeat(order, counts), kind="stable")]

    def _word_offsets(self, ids: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert the words' byte offsets to offsets into their concatenated token ids."""
        return np.searchsorted(lengths_to_offsets(self._sizes[ids]), byte_offsets)

    def _encode_word(self, word: str) -> list[int]:
        """Encode one word. Plain words bypass the pre-tokenizer, which dominates encoding time."""
        if not (match := _PLAIN_WORD_PATTERN.fullmatch(word)):
            return self._tokenizer.encode(word, add_special_tokens=False).ids
        parts = [
            part.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            for part in match.groups()
            if part
        ]
        return [token.id for part in parts for token in self._tokenize(part)]


def _to_string_list(column: pa.LargeBinaryArray) -> list[str]:
    return column.cast("large_string").to_numpy(zero_copy_only=False).tolist()


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    """Return whether tokens reproduce the text byte for byte and never extend from a word into whitespace."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            model.token_to_id(char) is not None for char in pre_tokenizer.alphabet()
        )
        and not any(
            _PLAIN_WORD_PATTERN.fullmatch(f"a{token.content}") for token in added_tokens
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(
            re.search(r"\s|[A-Za-z][,.]", token.content) for token in added_tokens
        )
    )


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's length in bytes, indexed by id. Model tokens use one character per byte."""
    length_by_id = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    length_by_id |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.bincount(list(length_by_id), list(length_by_id.values())).astype(np.int64)
