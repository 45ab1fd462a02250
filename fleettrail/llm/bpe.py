"""Byte-level BPE: texts to token ids and back, by the ranks of a ``.tiktoken`` file.

Each task reduces its share of the corpus to the words that its worker has not met yet, replays the
merges over all of them together, and assembles the documents from the words' ids. Nothing is shuffled.
"""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from fleettrail.llm.arrays import list_array, lengths_to_offsets
from fleettrail.llm.merge_replay import Merges, replay_merges
from fleettrail.llm.tasks import Columns, with_text_columns
from fleettrail.llm.text import Texts
from fleettrail.llm.word_codes import (
    ENCODING_BLOCK_BYTES,
    Ids,
    Vocabulary,
    CachedWordEncoder,
)

# The split pattern of the GPT-2 family of vocabularies. No token reaches over two of its matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points that became letters or numbers after Unicode 16. The regex module knows them, tiktoken
# does not, and ids must not depend on which of the two splits a text.
_NEWER_CHARACTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
    16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191
    191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE
    1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479
    3D000-3FC3F
"""
_SPLIT_BLOCK_BYTES = 1 << 20


def encode_texts(
    docs: DataFrame, ranks_path: str, round_trip: bool = False
) -> DataFrame:
    """Add ``ids``, the tokens of each row's whole ``text``. The strings of special tokens are plain text.

    With ``round_trip``, the ids are decoded again in the same pass, as the bytes ``decoded``.

    A null or empty text has no ids. Every row is encoded by itself, so repeated rows get equal ids and
    other columns may be null. Input columns with the added names are replaced, and an empty table
    stays empty.
    """
    vocabulary = Vocabulary(docs.sparkSession, ranks_path, ByteBpe.parse)

    def encode(texts: Texts) -> Columns:
        codec = vocabulary.load()
        ids = codec.encode(texts)
        return {"ids": list_array(*ids)} | (
            {"decoded": codec.decode(*ids).to_arrow()} if round_trip else {}
        )

    schema = "ids array<int>, decoded binary" if round_trip else "ids array<int>"
    return with_text_columns(docs, encode, schema, ENCODING_BLOCK_BYTES)


def decode_ids(rows: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that each row's ``ids`` stand for. They need not end on a whole character.

    A null list decodes to no bytes. Null ids and ids outside the vocabulary, such as an end marker, are
    left out. An input column ``decoded`` is replaced.
    """
    vocabulary = Vocabulary(rows.sparkSession, ranks_path, ByteBpe.parse)

    @arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
        ids = lists.flatten().fill_null(-1).to_numpy()
        return vocabulary.load().decode(ids, offsets).to_arrow().cast(pa.binary())

    return rows.withColumn("decoded", decode("ids"))


class ByteBpe:
    """What a task encodes and decodes with."""

    def __init__(self, merges: Merges):
        self._merges = merges
        self._split = _compile_split_pattern().findall
        self._memory = CachedWordEncoder(self._encode_words)

    @classmethod
    def parse(cls, content: bytes) -> "ByteBpe":
        """From the content of a ``.tiktoken`` file."""
        return cls(Merges.parse(content))

    def encode(self, texts: Texts) -> Ids:
        """The ids of each text."""
        return self._memory.encode(texts)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> Texts:
        """The bytes of each list of ids."""
        unknown = (ids < 0) | (ids >= len(self._merges.tokens))
        tokens = Texts.of(self._merges.tokens.take(pa.array(ids, mask=unknown)))
        return Texts(tokens.data, tokens.offsets[offsets])

    def _encode_words(self, words: Texts) -> Ids:
        matches, counts = self._matches(words)
        matches = matches.dictionary_encode()
        # A match that is a token stands for itself, whether or not merges would arrive at it.
        whole = pc.index_in(matches.dictionary, value_set=self._merges.tokens)
        ids, offsets = replay_merges(self._merges, Texts.of(matches.dictionary))
        merged = Texts(ids.view(np.uint8), 4 * offsets).to_arrow()
        own_id = Texts(
            whole.fill_null(0).to_numpy().view(np.uint8), 4 * np.arange(len(whole) + 1)
        ).to_arrow()
        codes = Texts.of(
            pc.if_else(whole.is_valid(), own_id, merged).take(matches.indices)
        )
        return codes.data.view(np.int32), codes.offsets[lengths_to_offsets(counts)] // 4

    def _matches(self, words: Texts) -> tuple[pa.Array, list[int]]:
        """All matches of the split pattern, and how many each word has. Invalid UTF-8 keeps its bytes."""
        matches = [pa.array([], pa.large_binary())]
        counts = []
        for _, block in words.blocks(_SPLIT_BLOCK_BYTES):
            split = [
                self._split(word.decode(errors="surrogateescape"))
                for word in block.to_arrow().to_pylist()
            ]
            encoded = [
                match.encode(errors="surrogateescape")
                for match in chain.from_iterable(split)
            ]
            matches.append(pa.array(encoded, pa.large_binary()))
            counts.extend(map(len, split))
        return pa.concat_arrays(matches), counts


def _compile_split_pattern() -> regex.Pattern:
    newer = regex.sub(
        r"\s*(\w+)\s*", lambda code: chr(int(code[1], 16)), _NEWER_CHARACTERS
    )
    # The plain range in front spares most characters the long list.
    without_newer = rf"[\g<0>--[[{newer[0]}-{newer[-1]}]&&[{newer}]]]"
    return regex.compile(
        regex.sub(r"\\p\{[LN]\}", without_newer, SPLIT_PATTERN), regex.VERSION1
    )
