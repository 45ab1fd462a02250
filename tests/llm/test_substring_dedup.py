"""Tests for MinHash banding, paragraph clustering, and paragraph and passage deduplication."""

import random

import numpy as np
import pytest

from fleettrail.llm import queries
from fleettrail.llm.minhash import Banding
from fleettrail.llm.paragraph_clusters import cluster_paragraphs
from fleettrail.llm.substring_dedup import (
    SubstringDedupConfig,
    remove_repeated_passages,
)
from fleettrail.llm.tables import read_corpus_table
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs,
    replace_words,
    lowercase_ascii,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import frame, records, collect_tuples


def shingles(text: str) -> set:
    return set(brute_force.windows(split_words(lowercase_ascii(text)), 5))


def similar(a: set, b: set) -> bool:
    return 5 * len(a & b) >= 4 * len(a | b)


def test_tuned_banding_meets_target_recall():
    banding = Banding.tuned(0.8, 0.999)
    assert (banding.bands, banding.rows) == (14, 4)
    assert banding.collision_chance(0.8) >= 0.999
    hashes = np.random.default_rng(1).integers(0, 2**64, 200_000, np.uint64)
    offsets = np.arange(0, 200_000, 50)

    def collision_rate(shift: int) -> float:
        left, right = (
            banding.keys(hashes, starts, starts + 50 - shift, 1)
            for starts in (offsets, offsets + shift)
        )
        return (left == right).any(axis=1).mean()

    assert collision_rate(5) > 0.997
    assert collision_rate(20) == pytest.approx(banding.collision_chance(0.2), abs=0.01)


@pytest.mark.parametrize(
    "settings", [{"min_paragraph_words": 3}, {"excerpt_words": 25}]
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError, match="impossible"):
        SubstringDedupConfig(**settings)


def test_skewed_bucket_preserves_connected_components(spark):
    rng, texts = random.Random(1), {generate_text(seed, 60) for seed in range(4)}
    while len(texts) < 150:
        base = rng.choice(sorted(texts))
        texts.add(
            replace_words(base, *rng.sample(range(60), rng.randint(1, 2))).rsplit(
                " ", rng.randrange(3)
            )[0]
        )
    texts = sorted(texts)
    rows = [(node, text.encode(), 1, [7]) for node, text in enumerate(texts)]
    paragraphs_df = frame(
        spark, "node bigint, words binary, copies bigint, bands array<bigint>", rows
    )
    labels = [
        cluster
        for _, cluster in collect_tuples(cluster_paragraphs(paragraphs_df, 0.8, 5))
    ]
    expected = brute_force.find_connected_components([*map(shingles, texts)], similar)
    assert [labels.index(label) for label in labels] == expected
    assert 10 < len(set(expected)) < 100


def test_removes_later_occurrences_of_paragraphs_and_passages(spark):
    paragraph = generate_text(1, 49)
    passage = generate_text(2, 51)
    short_text = generate_text(3, 24)
    paragraph_at_threshold = replace_words(paragraph, 20)
    long_text = generate_text(4, 250_000)
    texts = {
        1: f"intro\n{paragraph}\n{short_text}",
        2: f"before\n{paragraph.upper()}\nafter\n",
        3: f"{short_text}\n{paragraph_at_threshold}",
        4: f"only\n{replace_words(paragraph_at_threshold, 30)}",
        5: replace_words(paragraph, 10, 40),
        6: f"{generate_text(5, 80)} {passage} {generate_text(6, 80)}",
        7: f"{long_text} {passage} {generate_text(7, 80)}",
        8: f"{generate_text(8, 30)}\n{generate_text(8, 30)}\n{generate_text(8, 30)}\nend",
        **dict(enumerate(EDGE_CASE_TEXTS[:-1], 100)),
    }
    rows_by_id = {
        row["doc_id"]: row
        for row in records(remove_repeated_passages(make_docs(spark, [*texts.items()])))
    }
    assert rows_by_id[7]["removed_spans"] == [{"start": 250_000, "end": 250_051}]
    remaining = f"{long_text} {generate_text(7, 80)}"
    changed = {
        2: "before\nafter\n",
        3: short_text,
        4: "only",
        7: remaining,
        8: f"{generate_text(8, 30)}\nend",
    }
    assert {
        doc_id: row["text"] for doc_id, row in rows_by_id.items()
    } == texts | changed
    assert rows_by_id[8]["removed_spans"] == [{"start": 30, "end": 90}]
    assert [rows_by_id[doc_id]["n_removed_words"] for doc_id in (1, 2, 8, 100)] == [
        0,
        49,
        60,
        0,
    ]


def test_fully_removes_excerpts_of_duplicated_document(spark):
    rng = random.Random(2)
    source = generate_text(1, 2000).split()
    texts = [" ".join(source)] * 2
    expected = [[], [{"start": 0, "end": 2000}]]
    for seed in range(100, 160):
        length = rng.randint(50, 90)
        prefix_len = rng.choice([0, 1, 10, 11, 40])
        suffix_len = rng.choice([0, 3, 40])
        start = rng.choice([0, 2000 - length, rng.randrange(2000 - length)])
        words = [
            *generate_text(seed, prefix_len).split(),
            *source[start : start + length],
            *generate_text(9 * seed, suffix_len).split(),
        ]
        texts.append("\n".join(words))
        expected.append([{"start": prefix_len, "end": prefix_len + length}])
    actual = records(remove_repeated_passages(make_docs(spark, texts)))
    assert {row["doc_id"]: row["removed_spans"] for row in actual} == dict(
        enumerate(expected)
    )


def test_preserves_input_columns_for_edge_case_rows(spark):
    text = generate_text(1, 30)
    input_df = with_conflicting_columns(
        make_docs(spark, [(None, text), (4, text), (4, text), (4, None)]),
        "n_removed_words",
        "_spans",
    )
    actual = collect_tuples(
        remove_repeated_passages(input_df),
        "doc_id",
        "text",
        "n_removed_words",
        "_spans",
    )
    expected = [(None, "", 30), (4, text, 0), (4, "", 30), (4, None, 0)]
    assert sorted(actual, key=str) == sorted(
        ((*row, "_spans") for row in expected), key=str
    )


def test_query_removes_all_repeated_passages_and_preserves_unique_documents(
    spark, data_dir
):
    removed_spans = dict(
        collect_tuples(
            queries.substring_dedup(spark, data_dir), "doc_id", "removed_spans"
        )
    )
    seen_passages = set()
    seen_shingles = set()
    duplicate_count = 0
    for doc_id, text in collect_tuples(
        read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        words = split_words(lowercase_ascii(text))
        removed_mask = np.zeros(len(words), bool)
        for span in removed_spans[doc_id]:
            removed_mask[span["start"] : span["end"]] = True
        for start, passage in enumerate(map(hash, brute_force.windows(words, 50))):
            if passage in seen_passages:
                assert removed_mask[start : start + 50].all()
                duplicate_count += 1
            seen_passages.add(passage)
        doc_shingles = [hash(shingle) for shingle in brute_force.windows(words, 5)]
        if removed_mask.any():
            assert len(doc_shingles) - len(set(doc_shingles) - seen_shingles) >= 15
        seen_shingles.update(doc_shingles)
    assert duplicate_count > 1000
