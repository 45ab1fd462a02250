"""Tests for the CLI and for jobs whose tasks fail after writing files."""

import pytest
from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from fleettrail.llm import queries, token_shards, warc
from fleettrail.llm.__main__ import main
from fleettrail.llm.word_codes import vocabulary_path
from tests.llm.support import make_docs, generate_text
from tests.support import frame, collect_tuples


@pytest.fixture
def dying_tasks(monkeypatch):
    """Make the first attempt of every ``mapInArrow`` task fail after finishing its work."""
    original_map_in_arrow = DataFrame.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_on_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of an executor")

        return original_map_in_arrow(df, fail_on_first_attempt, schema)

    monkeypatch.setattr(DataFrame, "mapInArrow", flaky_map_in_arrow)


def test_ignores_token_files_from_failed_attempts(spark, tmp_path, dying_tasks):
    corpus = make_docs(spark, ["a b c"] * 30)
    tokenizer = vocabulary_path(queries.SHARD_TOKENIZER)
    token_shards.write_token_shards(corpus, str(tmp_path), tokenizer, end_id=2)
    result = token_shards.read_token_documents(spark, str(tmp_path))
    assert collect_tuples(result, "doc_id", "start") == [
        (doc_id, 4 * doc_id) for doc_id in range(30)
    ]
    assert (
        len(list(tmp_path.glob("shards/*")))
        > token_shards.read_manifest(spark, str(tmp_path)).count()
    )


def test_ignores_archive_files_from_failed_attempts(spark, tmp_path, dying_tasks):
    pages = [
        (page_id, f"http://a.example/{page_id}", "made up") for page_id in range(30)
    ]
    warc.write_archive(
        frame(spark, "page_id bigint, url string, html string", pages), str(tmp_path)
    )
    assert collect_tuples(
        warc.read_archive(spark, str(tmp_path)), "page_id", "url"
    ) == [page[:2] for page in pages]


def test_cli_encode_decode_round_trip(spark, tmp_path):
    make_docs(spark, [generate_text(1, 20)]).write.parquet(str(tmp_path / "texts"))
    for job, source, target in [("encode", "texts", "ids"), ("decode", "ids", "bytes")]:
        path_args = [f"--input={tmp_path / source}", f"--output={tmp_path / target}"]
        main([job, *path_args, f"--ranks={vocabulary_path(queries.BPE_RANKS)}"])
    assert collect_tuples(spark.read.parquet(str(tmp_path / "bytes")), "decoded") == [
        (generate_text(1, 20).encode(),)
    ]
    with pytest.raises(SystemExit):
        main(["write-tokens", "--input=a", "--output=b", "--tokenizer=c"])
