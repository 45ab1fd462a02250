"""Tests for the five-stage pipeline from raw documents to token IDs."""

import corpus_pipeline
from fleettrail.llm.tables import materialise
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import frame, records, collect_tuples

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_tables(spark, output_dir, texts: list[tuple], items: list[str]):
    rows = [
        (doc_id, text, None, "made up", text and len(text) or None)
        for doc_id, text in texts
    ]
    documents = with_conflicting_columns(
        frame(spark, DOCUMENTS_SCHEMA, rows),
        "kept",
        "document",
        "n_words",
        "contaminated",
        "ids",
    )
    documents.write.parquet(f"{output_dir}/documents.parquet")
    frame(spark, "item_id bigint, text string", enumerate(items)).write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return documents


def test_stages_filter_documents_preserve_schema_and_tokenize(spark, tmp_path):
    clean_text = generate_text(1, 80)
    shared_text = generate_text(2, 60)
    benchmark_text = generate_text(3, 20)
    texts = [
        *[(1, clean_text)] * 2,
        (2, clean_text.upper()),
        (3, f"{generate_text(4, 200)}\n{shared_text}"),
        (4, f"{generate_text(5, 200)}\n{shared_text}"),
        (5, shared_text),
        (6, f"{generate_text(6, 100)} {benchmark_text}"),
        (7, "spam " * 100),
        (8, None),
        (9, ""),
        (None, generate_text(7, 100_000)),
    ]
    docs = write_tables(spark, tmp_path, texts, [benchmark_text])
    expected_dtypes = docs.dtypes
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialise(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == expected_dtypes
        doc_ids_by_stage.append(sorted(row["doc_id"] or 0 for row in records(docs)))
    assert doc_ids_by_stage == [
        [0, 1, 1, 2, 3, 4, 5, 6],
        [0, 1, 3, 4, 5, 6],
        [0, 1, 3, 4, 6],
        [0, 1, 3, 4],
    ]
    deduplicated = collect_tuples(
        docs.filter("doc_id = 4"), "text", "n_chars", "kept", "n_words", "document"
    )
    assert deduplicated == [
        (
            generate_text(5, 200),
            len(generate_text(5, 200)),
            "kept",
            "n_words",
            "document",
        )
    ]
    tokenized = records(corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)))
    assert [
        row["decodes_to_text"] and row["n_tokens"] == len(row["ids"]) > 0
        for row in tokenized
    ] == [True] * 4


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
