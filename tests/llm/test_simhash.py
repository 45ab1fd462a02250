"""Tests for SimHash fingerprints, the Gray-order index and near-duplicate grouping."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from fleettrail.llm import queries
from fleettrail.llm.gray_index import GrayTree, gray_rank, find_hamming_edges
from fleettrail.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    find_near_duplicate_groups,
)
from fleettrail.llm.tables import read_corpus_table
from fleettrail.llm.text import Texts
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import frame, collect_tuples


def generate_clustered_fingerprints(count: int) -> np.ndarray:
    """Generate chains, dense clusters and near misses using random walks of one to three bit flips."""
    rng = random.Random(1)
    fingerprints = [0, 2**64 - 1, 2**63]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        fingerprints.append(
            rng.getrandbits(64)
            if rng.random() < 0.1
            else rng.choice(fingerprints[-5:]) ^ flip_mask
        )
    return np.unique(np.array(fingerprints, np.uint64))


@pytest.mark.parametrize("length", [1, 3, 5])
def test_fingerprints_match_brute_force(length):
    texts = [*EDGE_CASE_TEXTS, "a b c d", generate_text(1, 300)]
    actual = compute_fingerprints(Texts.of(pa.array(texts)), length).view(np.uint64)
    assert actual.tolist() == [brute_force.fingerprint(text, length) for text in texts]


def test_gray_rank_inverts_gray_code(spark):
    ranks = np.array([0, 1, 2, 3, 4, 2**40 + 5, 2**63 - 1, 2**63, 2**64 - 1], np.uint64)
    codes = (ranks ^ (ranks >> 1)).view(np.int64).tolist()
    sorted_df = frame(spark, "code bigint", zip(codes[::-1])).orderBy(
        gray_rank(col("code"))
    )
    assert [row.code for row in sorted_df.collect()] == codes


@pytest.mark.parametrize(("count", "distance"), [(3, 1), (700, 0), (700, 2), (700, 5)])
def test_tree_search_returns_exactly_the_pairs_within_distance(count, distance):
    fingerprints = generate_clustered_fingerprints(count)
    a, b = np.nonzero(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance
    )
    assert sorted(zip(*GrayTree(fingerprints).search(fingerprints, distance))) == list(
        zip(fingerprints[a], fingerprints[b])
    )


def test_multilevel_blocks_preserve_connected_components(spark):
    fingerprints = generate_clustered_fingerprints(400).view(np.int64).tolist()
    edges = set(
        collect_tuples(
            find_hamming_edges(
                frame(spark, "fingerprint bigint", zip(fingerprints * 2)),
                2,
                block_size=5,
            )
        )
    )
    expected = brute_force.find_connected_components(
        fingerprints, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 2
    )
    assert (
        brute_force.find_connected_components(
            fingerprints, lambda a, b: (a, b) in edges or (b, a) in edges
        )
        == expected
    )


def test_grouping_handles_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (5, None),
        (4, " "),
        (9, long_text),
        (-3, replace_words(long_text, 7)),
        (None, long_text),
        (None, "alone"),
        (7, "x"),
        (7, "x"),
    ]
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(make_docs(spark, rows), "fingerprint", "component_id")
    )
    expected = [
        (5, 4),
        (4, 4),
        (9, -3),
        (-3, -3),
        (None, -3),
        (None, None),
        (7, 7),
        (7, 7),
    ]
    assert sorted(
        collect_tuples(groups_df, "doc_id", "component_id"), key=str
    ) == sorted(expected, key=str)
    assert find_near_duplicate_groups(make_docs(spark, [])).collect() == []


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (3, "a b c d"),
        (2, "A  b c d"),
        (None, "a b c d"),
        (7, "e f g"),
        (7, "e f g"),
        (7, "other"),
        (8, None),
    ]
    input_df = with_conflicting_columns(make_docs(spark, rows), "component_id")
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_tuples(deduplicated_df, "doc_id", "text") == [
        (2, "A  b c d"),
        (7, "e f g"),
        (7, "other"),
        (8, None),
    ]


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    ids, texts = zip(
        *collect_tuples(
            read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    )
    fingerprints = [brute_force.fingerprint(text) for text in texts]
    roots = brute_force.find_connected_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= 2
    )
    expected = [
        (doc_id, f"{value:016x}", ids[root])
        for doc_id, value, root in zip(ids, fingerprints, roots)
    ]
    assert collect_tuples(queries.simhash_near_dedup(spark, data_dir)) == expected
