"""Batch tokenization that encodes each distinct word only once.

The byte-level pre-tokenizer pattern never matches across a transition from non-whitespace to whitespace,
from a letter to punctuation, or from a newline to a letter. Texts can therefore be split at these
boundaries and the pieces encoded independently without changing the result.
"""

import os
import uuid
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from fleettrail.llm.text import NEWLINE, Texts, is_continuation, is_space
from fleettrail.runtime.library import distribute_library

# Flattened int32 token IDs and each text's offset into them.
type Ids = tuple[np.ndarray, np.ndarray]

# Larger blocks have a lower proportion of unseen words.
ENCODING_BLOCK_BYTES = 8 << 20
MAX_VOCABULARY_BYTES = 64 << 20

_MAX_MEMORY_BYTES = 80 << 20
# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]

_job_cache: dict[str, object] = {}


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class Vocabulary[T]:
    """A broadcast vocabulary file, from which each Python worker builds its encoder once per job."""

    def __init__(
        self, spark: SparkSession, path: str, build_encoder: Callable[[bytes], T]
    ):
        if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is too large for a vocabulary")
        distribute_library(spark)
        self._content = spark.sparkContext.broadcast(Path(path).read_bytes())
        self._build = build_encoder
        self._job = uuid.uuid4().hex

    def load(self) -> T:
        """Get or build this worker's encoder, evicting any encoder cached by a previous job."""
        if self._job not in _job_cache:
            _job_cache.clear()
            _job_cache[self._job] = self._build(self._content.value)
        return _job_cache[self._job]


class CachedWordEncoder:
    """A text encoder that calls ``encode_words`` only on cache misses.

    The cache is cleared when it exceeds its size limit, so it adapts to drift in the corpus.
    """

    def __init__(self, encode_words: Callable[[Texts], Ids]):
        self._encode_words = encode_words
        self._known: list[pa.RecordBatch] = []

    def encode(self, texts: Texts) -> Ids:
        """Return the token IDs of each text."""
        boundaries = _cuts(texts)
        words = Texts(texts.data, boundaries).to_arrow().dictionary_encode()
        packed_ids = Texts.of(self._codes(words.dictionary).take(words.indices))
        return (
            packed_ids.data.view(np.int32),
            packed_ids.offsets[np.searchsorted(boundaries, texts.offsets)] // 4,
        )

    def _codes(self, words: pa.Array) -> pa.Array:
        """Return each word's token IDs, packed as bytes. The words must be distinct."""
        word_indices, packed_ids = [], []
        is_new = np.ones(len(words), bool)
        if self._known:
            cache = pa.Table.from_batches(self._known)
            matches = pc.index_in(cache["word"], value_set=words)
            word_indices.append(matches.drop_null().to_numpy())
            packed_ids.extend(cache["code"].filter(matches.is_valid()).chunks)
            is_new[word_indices[0]] = False
            if cache.get_total_buffer_size() > _MAX_MEMORY_BYTES:
                self._known = []
        new_words = words.filter(is_new)
        token_ids, offsets = self._encode_words(Texts.of(new_words))
        word_indices.append(np.flatnonzero(is_new))
        packed_ids.append(Texts(token_ids.view(np.uint8), 4 * offsets).to_arrow())
        self._known.append(pa.record_batch({"word": new_words, "code": packed_ids[-1]}))
        return pa.concat_arrays(packed_ids).take(
            np.argsort(np.concatenate(word_indices))
        )


def _cuts(texts: Texts) -> np.ndarray:
    """Return split offsets: text boundaries, and ASCII whitespace that follows definite non-whitespace.

    A single newline before a word and a comma or period after it are also split off, to reduce the
    number of distinct words.
    """
    is_whitespace = is_space(texts.data)
    is_boundary = np.zeros(len(is_whitespace) + 1, bool)
    is_boundary[1:-1] = is_whitespace[1:] & ~is_whitespace[:-1]
    after_multibyte = np.flatnonzero(is_boundary[1:] & is_continuation(texts.data)) + 1
    is_boundary[after_multibyte] = ~np.isin(
        texts.data[after_multibyte - 2], _WIDE_SPACE_BYTES
    )
    is_letter = (texts.data | 0x20) - ord("a") < 26
    is_boundary[1:-1] |= is_boundary[:-2] & (texts.data[:-1] == NEWLINE) & is_letter[1:]
    is_boundary[1:-1] |= is_letter[:-1] & (
        (texts.data[1:] == ord(",")) | (texts.data[1:] == ord("."))
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
