"""Tests for difference-cover suffix sorting and byte-level substring deduplication."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from fleettrail.llm import queries
from fleettrail.llm.arrays import concat_ranges
from fleettrail.llm.minimizers import find_segments
from fleettrail.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from fleettrail.llm.suffix_dedup import SuffixDedupConfig, remove_repeated_bytes
from fleettrail.llm.tables import read_corpus_table
from fleettrail.llm.text import Texts
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs,
    replace_words,
    sort_in_corpus_order,
    generate_text,
    with_conflicting_columns,
)
from tests.support import records, collect_tuples


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@pytest.mark.parametrize("bucket_suffixes", [50, 100_000])
@pytest.mark.parametrize(
    "text",
    [
        b"x",
        b"\0" * 640,
        b"ab" * 333,
        (generate_text(1, 40) * 5 + generate_text(1, 30)).encode(),
        random.Random(1).randbytes(900),
    ],
    ids=["single", "zeros", "periodic", "copies", "random"],
)
def test_concatenated_buckets_form_suffix_array(text, bucket_suffixes):
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).buckets(
        np.arange(len(text)), bucket_suffixes
    )
    assert np.concatenate(list(buckets)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@pytest.mark.parametrize("length", [8, 40, 100])
def test_segments_cover_each_window_once_and_equal_windows_share_a_key(length):
    texts = Texts.of(
        pa.array(
            [
                *EDGE_CASE_TEXTS,
                generate_text(1, 9000),
                "y" * 100,
                "z" * 99,
                generate_text(1, 3000),
            ]
        )
    )
    segments = find_segments(texts, length)
    starts = concat_ranges(segments["start"], segments["windows"])
    assert (
        starts.tolist()
        == concat_ranges(
            texts.offsets[:-1], np.maximum(texts.lengths - length + 1, 0)
        ).tolist()
    )
    key_by_window = {}
    for start, key in zip(starts, np.repeat(segments["key"], segments["windows"])):
        assert (
            key_by_window.setdefault(texts.data[start : start + length].tobytes(), key)
            == key
        )


@pytest.mark.parametrize(
    "settings",
    [
        SuffixDedupConfig(),
        SuffixDedupConfig(block_bytes=20_000, max_key_segments=2),
        SuffixDedupConfig(min_bytes=12),
    ],
    ids=["standard", "crowded keys", "short windows"],
)
def test_deduplication_matches_brute_force(spark, setting, settings):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 200)
    passage = generate_text(1, 60)
    text_100_bytes = generate_text(2, 40)[:100]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            f"{generate_text(seed, 25)} {passage} {generate_text(-seed - 100, 25)}"
            for seed in range(10, 40)
        ),
        *(replace_words(passage, position) for position in range(0, 60, 7)),
        *(
            f"{delimiter}{part}{delimiter}"
            for delimiter, part in zip(
                "<>[]",
                [
                    text_100_bytes,
                    text_100_bytes,
                    text_100_bytes[:99],
                    text_100_bytes[1:],
                ],
            )
        ),
        *(
            generate_text(50 + n, 30) + (generate_text(70 + n, 30)[:n] * 110)[: 101 + n]
            for n in range(1, 80, 6)
        ),
        "é" * 49 + "ü" + generate_text(3, 30),
        "ñ" * 50 + "ż" + generate_text(3, 30),
        f"{generate_text(4, 12_000)} {generate_text(4, 7000)}",
    ]
    rows = [(500 - 3 * index, text) for index, text in enumerate(texts)]
    actual = records(remove_repeated_bytes(make_docs(spark, rows), settings))
    expected = brute_force.without_repeated_bytes(
        sort_in_corpus_order(rows), settings.min_bytes
    )
    assert sorted(actual, key=lambda row: row["doc_id"]) == expected


def test_null_and_duplicate_ids_are_ordered_deterministically(spark):
    a, b = generate_text(1, 30), generate_text(2, 30)
    rows = [
        (None, a),
        (7, a),
        (7, a),
        (7, f"{b} {a}"),
        (None, b),
        (None, None),
        (3, None),
    ]
    actual = records(
        remove_repeated_bytes(
            with_conflicting_columns(make_docs(spark, rows), "shard", "kept")
        )
    )
    assert sorted(actual, key=str) == sorted(
        brute_force.without_repeated_bytes(sort_in_corpus_order(rows), 100), key=str
    )
    assert remove_repeated_bytes(make_docs(spark, [])).collect() == []


def test_query_matches_brute_force_and_scans_documents_once(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = collect_tuples(
        read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in map(
            dict.values, brute_force.without_repeated_bytes(rows, 100)
        )
    ]
    result_df = queries.suffix_array_dedup(spark, data_dir)
    assert sorted(result_df.collect()) == expected
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1
