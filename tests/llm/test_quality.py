"""Tests for repetition metrics, quality rules and the quality classifier."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleettrail.llm import queries
from fleettrail.llm.boosting import BoostingConfig, fit_forest
from fleettrail.llm.quality_classifier import (
    fit_quality_model,
    load_quality_model,
    save_quality_model,
    score_quality,
)
from fleettrail.llm.quality_rules import QualityRules, apply_quality_rules
from fleettrail.llm.queries_sql import QUALITY_BASE_MEASURES
from fleettrail.llm.repetition import measure_repetition
from fleettrail.llm.tables import read_corpus_table
from fleettrail.llm.text import Texts, Words
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    make_docs,
    generate_text,
    with_conflicting_columns,
)
from tests.support import frame, records, collect_tuples, values

LABELS_SCHEMA = "doc_id bigint, quality int"
TEXT_FRAGMENTS = [
    "a ",
    "b ",
    "é ",
    "A",
    "\n",
    "a b\n",
    " ",
    "#",
    "\r\n",
    "z" * 40 + " ",
    "twelve-bytes ",
]
TEXT = st.sampled_from(EDGE_CASE_TEXTS) | st.lists(
    st.sampled_from(TEXT_FRAGMENTS), max_size=80
).map("".join)


@settings(deadline=None, database=None)
@given(st.lists(TEXT, min_size=1))
def test_repetition_metrics_match_brute_force(texts):
    metrics = measure_repetition(Words(Texts.of(pa.array(texts, pa.string()))))
    for index, text in enumerate(texts):
        expected = brute_force.repetition(text)
        assert {name: metrics[name][index] for name in expected} == pytest.approx(
            expected
        )


def test_base_rules_at_boundary_values(spark):
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    texts = [
        generate_text(0, 49),
        generate_text(0, 50),
        half_repeated,
        half_repeated.replace(generate_text(2, 1) + " ", ""),
    ]
    result = apply_quality_rules(make_docs(spark, texts), QualityRules(limits={}))
    assert collect_tuples(result, "doc_id", "base_failed", "kept") == [
        (0, True, False),
        (1, False, True),
        (2, False, True),
        (3, True, False),
    ]


def test_coverage_limits_reject_documents_that_pass_base_rules(spark):
    repeated_lines = "\n".join([generate_text(1, 100), *["home"] * 4])
    repeated_ngrams = f"{generate_text(2, 100)} {generate_text(2, 12)}"
    result = apply_quality_rules(
        make_docs(
            spark,
            [repeated_lines, repeated_ngrams, generate_text(3, 60).replace("w", "$")],
        )
    )
    exceeded = values(
        result.filter("NOT base_failed AND NOT kept"), "exceeded", by="doc_id"
    )
    assert [names[0] for names in exceeded] == [
        "dup_line_share",
        "dup_5gram_char_share",
        "symbols_per_word",
    ]


def test_rules_handle_edge_cases(spark):
    long_text = generate_text(1, 300_000)
    docs = with_conflicting_columns(
        make_docs(spark, [(None, None), (1, ""), (2, long_text), (2, long_text)]),
        "KEPT",
        "n_words",
    )
    result = apply_quality_rules(docs)
    expected = 2 * [(0, False, "_fields")] + 2 * [(300_000, True, "_fields")]
    assert collect_tuples(result, "n_words", "kept", "_fields") == expected
    assert apply_quality_rules(make_docs(spark, [])).collect() == []


def test_unknown_limit_raises_value_error():
    with pytest.raises(ValueError, match="no such shares"):
        QualityRules(limits={"dup_99gram_char_share": 0.1})


def test_rules_query_matches_sql(spark, data_dir):
    assert_matches_corpus_sql(
        queries.quality_rules(spark, data_dir), data_dir, QUALITY_BASE_MEASURES
    )


def test_forest_learns_feature_interaction_and_matches_tree_traversal():
    features = np.random.default_rng(1).random((3000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)).astype(float)
    forest = fit_forest(features[:2000], labels[:2000], BoostingConfig(trees=30))
    scores = forest.probabilities(features[2000:])
    assert np.mean((scores >= 0.5) == labels[2000:]) > 0.96

    def traverse_tree(row: np.ndarray, tree: int, node: int = 0) -> float:
        if node >= 15:
            return forest.leaf[tree, node - 15]
        return traverse_tree(
            row,
            tree,
            2 * node
            + (
                2
                if row[forest.feature[tree, node]] > forest.threshold[tree, node]
                else 1
            ),
        )

    margins = np.array(
        [
            forest.base + sum(traverse_tree(row, tree) for tree in range(30))
            for row in features[2000:2020]
        ]
    )
    assert scores[:20] == pytest.approx(1 / (1 + np.exp(-margins)))


def test_classifier_handles_edge_cases_and_save_load_round_trip(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        generate_text(doc_id, rng.randrange(40, 90), 100_000 if doc_id % 2 else 3)
        for doc_id in range(120)
    ]
    corpus = make_docs(
        spark,
        [
            *texts,
            (0, texts[0]),
            (None, texts[1]),
            (500, None),
            (501, ""),
            (502, generate_text(1, 200_000)),
        ],
    )
    edge_case_labels = [(None, 1), (3, None), (5, 7), (1, 1), (500, 0), (999, 1)]
    labels = frame(
        spark,
        LABELS_SCHEMA,
        [(doc_id, doc_id % 2) for doc_id in range(80)] + edge_case_labels,
    )
    model = fit_quality_model(
        with_conflicting_columns(corpus, "quality", "target"),
        with_conflicting_columns(labels, "text"),
        max_rows=60,
    )
    save_quality_model(spark, model, str(tmp_path / "model"))

    scored = score_quality(
        with_conflicting_columns(corpus, "score"),
        load_quality_model(spark, str(tmp_path / "model")),
    )
    rows = collect_tuples(scored, "doc_id", "score")
    scores = dict(rows)
    assert len(rows) == 125
    assert [scores[doc_id] >= 0.5 for doc_id in range(80, 120)] == [False, True] * 20
    assert (
        scores[None] == scores[1]
        and scores[500] == scores[501]
        and 0 <= scores[502] <= 1
    )


def test_classifier_without_labels_returns_neutral_score(spark):
    model = fit_quality_model(make_docs(spark, []), frame(spark, LABELS_SCHEMA, []))
    assert collect_tuples(
        score_quality(make_docs(spark, ["some text"]), model), "score"
    ) == [(0.5,)]
    assert score_quality(make_docs(spark, []), model).collect() == []


def test_classifier_query_is_accurate_on_held_out_documents(spark, data_dir):
    labelled = queries.quality_classifier(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    rows = records(labelled.filter("held_out"))
    errors = sum(row["predicted"] != row["quality"] for row in rows)
    assert len(rows) > 100
    assert errors <= sum(row["quality"] == 0 for row in rows) / 2
