"""Tests for Wu-Manber search and benchmark contamination detection."""

import random

import numpy as np
import pyarrow as pa
import pytest

from fleettrail.llm import queries
from fleettrail.llm.decontamination import MAX_BENCHMARK_BYTES, find_contamination
from fleettrail.llm.queries_sql import BENCHMARK_DECONTAMINATION
from fleettrail.llm.text import Texts
from fleettrail.llm.wu_manber import PatternSet
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    make_docs,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import frame, records, collect_tuples

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("letters", [b"a", b"a\0", b"abcd", bytes(range(256))])
def test_search_finds_every_occurrence(letters):
    rng = random.Random(1)
    text = bytes(rng.choices(letters, k=3000))
    patterns = [
        text[start : start + rng.randint(1, 90)]
        for start in rng.sample(range(3000), 80)
    ]
    patterns += [text[:70], text[-70:], text[-70:] + b"\0", text[100:190] + b"?"]
    packed = Texts.of(pa.array(patterns))
    matches = PatternSet(packed.data, packed.offsets[:-1], packed.lengths).find(
        np.frombuffer(text, np.uint8)
    )
    expected = [
        (offset, index)
        for offset in range(3000)
        for index, pattern in enumerate(patterns)
        if text.startswith(pattern, offset)
    ]
    assert sorted(zip(*matches)) == expected


@pytest.mark.parametrize("max_bytes", [MAX_BENCHMARK_BYTES, 250])
def test_contamination_matches_brute_force(spark, max_bytes):
    benchmark_text = generate_text(1, 25)
    words = generate_text(1, 25).split()
    items = [
        (10, benchmark_text),
        (9, generate_text(1, 12)),
        (9, "Two words"),
        (2, "漢字"),
        (None, "it's"),
        (3, None),
        (4, "?!"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(2, 30)} {benchmark_text} {generate_text(3, 5)} {benchmark_text}",
        ",\n".join(words[4:14]).upper(),
        " ".join(words[:9]),
        " ".join(words[9:18]),
        replace_words(benchmark_text, 12),
        f"x{generate_text(1, 10)}",
        "two",
        "words",
    ]
    result = find_contamination(
        make_docs(spark, texts),
        frame(spark, ITEMS_SCHEMA, items),
        max_benchmark_bytes=max_bytes,
    )
    rows = records(result)
    assert len(rows) == len(texts)
    for row in rows:
        expected = brute_force.measure_contamination(row["text"], items)
        assert {name: row[name] for name in expected} == expected
        assert row["contaminated"] == (expected["n_hit"] > 0)


def test_contamination_handles_edge_cases(spark):
    benchmark = with_conflicting_columns(
        frame(spark, ITEMS_SCHEMA, [(1, generate_text(1, 10))] * 2), "size", "doc_id"
    )
    long_text = f"{generate_text(2, 400_000)} {generate_text(1, 10)}"
    docs = with_conflicting_columns(
        make_docs(spark, [(None, long_text), (None, long_text)]),
        "n_hit",
        "item_id",
        "item_ids",
    )
    result = find_contamination(docs, benchmark)
    assert (
        collect_tuples(result, "n_hit", "item_ids", "item_id")
        == [(10, ["1"], "item_id")] * 2
    )
    empty_benchmark_result = find_contamination(
        make_docs(spark, ["a b"]), benchmark.limit(0)
    )
    assert collect_tuples(empty_benchmark_result, "n_words", "n_hit") == [(2, 0)]
    assert find_contamination(make_docs(spark, []), benchmark).collect() == []


def test_query_matches_sql(spark, data_dir):
    assert_matches_corpus_sql(
        queries.benchmark_decontamination(spark, data_dir),
        data_dir,
        BENCHMARK_DECONTAMINATION,
    )
