"""Tests comparing byte-level BPE with tiktoken, and wavelet-matrix shards with the tokenizers library."""

import base64
import hashlib
import random
import zlib
from collections import Counter
from itertools import accumulate, chain, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer

from fleettrail.llm import queries, token_shards
from fleettrail.llm.arrays import list_array
from fleettrail.llm.bpe import SPLIT_PATTERN, ByteBpe, decode_ids, encode_texts
from fleettrail.llm.merge_replay import Merges
from fleettrail.llm.tables import read_corpus_table
from fleettrail.llm.text import Texts
from fleettrail.llm.token_file import TokenShard
from fleettrail.llm.tokenizer import LibraryEncoder
from fleettrail.llm.wavelet import WaveletMatrix
from fleettrail.llm.word_codes import vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs,
    sort_in_corpus_order,
    generate_text,
    with_conflicting_columns,
)
from tests.support import frame, records, collect_tuples, values

WHITESPACE_CHARS = [chr(code) for code in range(0x3100) if chr(code).isspace()]
TEXT_FRAGMENTS = [*WHITESPACE_CHARS, *" \n" * 6, *".,?×ßжώ", "Word"]
TEXT_FRAGMENTS += [
    "  ",
    "a",
    "the",
    "'s",
    "'ll",
    "12",
    "=",
    "é",
    "漢",
    "🙂",
    "’",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_TEXTS)
    | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
    min_size=1,
)


def encoded(encoder, texts: list) -> list[list[int]]:
    return list_array(
        *encoder.encode(Texts.of(pa.array(texts, pa.string())))
    ).to_pylist()


def standard(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "standard", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks_path() -> str:
    return vocabulary_path(queries.BPE_RANKS)


@pytest.fixture(scope="module")
def codec(ranks_path) -> ByteBpe:
    return ByteBpe.parse(Path(ranks_path).read_bytes())


@pytest.fixture(scope="module")
def expected_ids(ranks_path):
    lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    encoding = standard({base64.b64decode(token): int(rank) for token, rank in lines})
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.SHARD_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def library_encoder() -> LibraryEncoder:
    return LibraryEncoder(Path(vocabulary_path(queries.SHARD_TOKENIZER)).read_bytes())


@settings(deadline=None, database=None)
@given(TEXTS)
def test_bpe_matches_tiktoken(codec, expected_ids, texts):
    assert encoded(codec, texts) == [expected_ids(text) for text in texts]


def test_bpe_handles_long_runs_and_unicode_scripts(codec, expected_ids):
    texts = [unit * 3001 for unit in ("a", " ", "=", "\n", "ha", "0", "é")]
    texts.append(
        "".join(
            f"{chr(code)}'s "
            for code in range(0, 0x1_0000, 7)
            if not 0xD800 <= code < 0xE000
        )
    )
    assert encoded(codec, texts) == [expected_ids(text) for text in texts]


@pytest.mark.parametrize("seed", range(10))
def test_bpe_matches_tiktoken_with_random_merge_ranks(seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(token) for size in range(2, 6) for token in product(b"ab", repeat=size)
    ]
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        *rng.sample(multibyte_tokens, 40),
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = ["".join(rng.choices("aab", k=rng.randint(1, 30))) for _ in range(300)]
    assert encoded(ByteBpe(Merges(ranks)), texts) == list(
        map(standard(ranks).encode_ordinary, texts)
    )


def test_encoding_is_correct_after_word_cache_reset(monkeypatch, codec, expected_ids):
    monkeypatch.setattr("fleettrail.llm.word_codes._MAX_MEMORY_BYTES", 2000)
    for seed in range(5):
        assert encoded(codec, [generate_text(seed, 80, 200)]) == [
            expected_ids(generate_text(seed, 80, 200))
        ]


def test_invalid_utf8_round_trips(codec):
    # Intentionally malformed test input.
    invalid_utf8 = [b"\xff\xfe ab\x80 \xc3", b"\x80 "]
    assert (
        codec.decode(*codec.encode(Texts.of(pa.array(invalid_utf8))))
        .to_arrow()
        .to_pylist()
        == invalid_utf8
    )


def test_encodes_and_decodes_edge_case_rows(spark, ranks_path, expected_ids):
    docs_df = make_docs(
        spark,
        [
            *EDGE_CASE_TEXTS,
            (None, "twice"),
            (None, "twice"),
            generate_text(1, 200_000, 5000),
        ],
    )
    actual = records(
        decode_ids(
            encode_texts(
                with_conflicting_columns(docs_df, "ids", "decoded"), ranks_path
            ),
            ranks_path,
        )
    )
    assert len(actual) == len(EDGE_CASE_TEXTS) + 3
    for row in actual:
        assert (row["ids"], row["decoded"]) == (
            expected_ids(row["text"]),
            (row["text"] or "").encode(),
        )
    ids_df = frame(
        spark,
        "seq int, ids array<int>",
        [(1, None), (2, [-1, *expected_ids("ok"), None, 10**6])],
    )
    assert values(decode_ids(ids_df, ranks_path), "decoded") == [b"", b"ok"]
    assert encode_texts(make_docs(spark, []), ranks_path).collect() == []


def test_bpe_query_matches_tiktoken(spark, data_dir, expected_ids):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = expected_ids(text)
        hash_inputs = (",".join(map(str, ids)), text or "")
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    rows = collect_tuples(
        read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    assert collect_tuples(queries.bpe_round_trip(spark, data_dir)) == [
        build_expected_row(*row) for row in rows
    ]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(
    library_encoder, library_ids, texts
):
    assert encoded(library_encoder, texts) == [library_ids(text) for text in texts]


def test_splitting_at_newlines_and_punctuation_preserves_token_ids(
    codec, expected_ids, library_encoder, library_ids
):
    texts = [
        "".join(parts)
        for parts in product(
            ["\n", " ", "\xa0", ".", ",", "'", "s", "é", "`"], repeat=5
        )
    ]
    assert encoded(codec, texts) == [expected_ids(text) for text in texts]
    assert encoded(library_encoder, texts) == [library_ids(text) for text in texts]


@pytest.mark.parametrize(
    "token", ["<a.b>", "<x,y>", "word", AddedToken(".5", single_word=True)]
)
def test_added_tokens_are_never_split(token):
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.SHARD_TOKENIZER))
    tokenizer.add_tokens([token])
    text = "a <a.b> and<x,y>, words v.5 or .5"
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert encoded(LibraryEncoder(tokenizer.to_str().encode()), [text]) == [expected]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = vocabulary_path("word_bpe_49k.json")
    expected = Tokenizer.from_file(path).encode_batch(
        EDGE_CASE_TEXTS[1:], add_special_tokens=False
    )
    assert encoded(LibraryEncoder(Path(path).read_bytes()), EDGE_CASE_TEXTS[1:]) == [
        encoding.ids for encoding in expected
    ]


@pytest.mark.parametrize(
    ("length", "alphabet"), [(1, 1), (512, 2), (1024, 256), (40_000, 3), (5000, 70_000)]
)
def test_wavelet_matrix_queries_match_numpy(length, alphabet):
    symbols = np.random.default_rng(1).integers(0, alphabet, length, np.uint32)
    matrix = WaveletMatrix.build(symbols)
    assert (
        matrix.symbols().tolist()
        == matrix.access(np.arange(length)).tolist()
        == symbols.tolist()
    )
    query_symbols = symbols[:20].astype(int)
    for start, end in [(0, length), (length // 3, length // 2), (length, length)]:
        assert matrix.count(query_symbols, start, end).tolist() == [
            np.sum(symbols[start:end] == query_symbol) for query_symbol in query_symbols
        ]
    for symbol in query_symbols.tolist():
        assert (
            matrix.occurrences(symbol).tolist()
            == np.flatnonzero(symbols == symbol).tolist()
        )


def test_shard_is_compact_and_detects_corruption():
    ids = (np.random.default_rng(1).zipf(1.3, 100_000) % 50_000).astype(np.int32)
    content = TokenShard.build(pa.array([1]), np.array([len(ids)]), ids).serialize()
    assert len(content) < 1.5 * len(ids)
    # Intentionally corrupt the shard by flipping one bit.
    with pytest.raises(zstandard.ZstdError):
        TokenShard.parse(content[:-40] + bytes([content[-40] ^ 1]) + content[-39:])


def test_shards_support_read_count_and_search_on_edge_case_rows(
    spark, tmp_path, library_ids
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "last"),
        (3, "one"),
        (3, "other"),
        (-5, generate_text(1, 30_000, 500)),
    ]
    path = str(tmp_path / "a folder")
    tokenizer_path = vocabulary_path(queries.SHARD_TOKENIZER)
    token_shards.write_token_shards(
        with_conflicting_columns(make_docs(spark, rows), "start"),
        path,
        tokenizer_path,
        2,
        shard_tokens=50,
    )
    assert token_shards.read_manifest(spark, path).count() > 3

    documents = [
        (doc_id, [*library_ids(text), 2]) for doc_id, text in sort_in_corpus_order(rows)
    ]
    starts = list(accumulate((len(ids) for _, ids in documents), initial=0))
    all_token_ids = list(chain.from_iterable(ids for _, ids in documents))
    assert collect_tuples(
        token_shards.read_token_documents(spark, path), "start", "doc_id", "ids"
    ) == [
        (start, doc_id, np.array(ids, "<u4").tobytes())
        for start, (doc_id, ids) in zip(starts, documents)
    ]
    counts_df = token_shards.count_tokens(spark, path, 7, starts[-1] - 9)
    assert dict(collect_tuples(counts_df)) == Counter(all_token_ids[7:-9])
    assert collect_tuples(token_shards.locate_token(spark, path, 2)) == [
        (start + offset, doc_id, offset)
        for start, (doc_id, ids) in zip(starts, documents)
        for offset, token in enumerate(ids)
        if token == 2
    ]
    positions_df = frame(spark, "position bigint", zip([None, -1, 0, *starts]))
    assert collect_tuples(token_shards.lookup_tokens(positions_df, path)) == [
        (start, all_token_ids[start]) for start in starts[:-1]
    ]
    with pytest.raises(FileExistsError):
        token_shards.write_token_shards(make_docs(spark, []), path, tokenizer_path, 2)


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    token_shards.write_token_shards(
        make_docs(spark, []), str(tmp_path), vocabulary_path(queries.SHARD_TOKENIZER), 2
    )
    assert token_shards.read_token_documents(spark, str(tmp_path)).collect() == []


def test_shard_query_matches_tokenizers_library(spark, data_dir, library_ids):
    expected, start = [], 0
    for doc_id, text in collect_tuples(
        read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        ids = np.array([*library_ids(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_tuples(queries.token_shards(spark, data_dir)) == expected
