"""Predefined queries over the text tables in a data directory, each a function of ``(spark, data_dir)``.

Each query runs an operator with its default settings over a full table and reports large outputs as digests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
)

from fleettrail.llm.bpe import encode_texts
from fleettrail.llm.decontamination import find_contamination
from fleettrail.llm.quality_classifier import fit_quality_model, score_quality
from fleettrail.llm.quality_rules import apply_quality_rules
from fleettrail.llm.repetition import SHARES
from fleettrail.llm.simhash import find_near_duplicate_groups
from fleettrail.llm.substring_dedup import remove_repeated_passages
from fleettrail.llm.suffix_dedup import remove_repeated_bytes
from fleettrail.llm.tables import read_corpus_table
from fleettrail.llm.token_shards import read_token_documents, write_token_shards
from fleettrail.llm.warc import fetch_captures, write_archive
from fleettrail.llm.word_codes import vocabulary_path
from fleettrail.runtime.scratch import create_scratch_folder

SHARD_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
BPE_RANKS = "byte_bpe_multi_50k.tiktoken"


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contaminated word count, with a count and digest of the matched benchmark items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all but the first occurrence of each 100-byte substring and return per-document statistics."""
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicate paragraphs and passages removed, along with removal statistics."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    n_spans = size("removed_spans").cast("bigint").alias("n_spans")
    return deduplicated.select(
        "doc_id", "n_removed_words", n_spans, "removed_spans", "text"
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to wavelet-matrix files and read back each document's offset, length and checksum."""
    path = str(create_scratch_folder(spark, "tokens"))
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_shards(docs, path, vocabulary_path(SHARD_TOKENIZER), END_OF_DOCUMENT)
    checksum = crc32("ids").alias("ids_crc32")
    return read_token_documents(spark, path).select(
        "doc_id", "start", "n_tokens", checksum
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE ids and of the decoded bytes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_texts(docs, vocabulary_path(BPE_RANKS), round_trip=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = apply_quality_rules(read_corpus_table(spark, data_dir, "documents"))
    exceeded = array_join("exceeded", ",").alias("exceeded")
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", exceeded, *SHARES
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained with one third of the labels held out."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    scored = score_quality(docs, fit_quality_model(docs, labels.filter(~held_out)))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to a WARC archive, then fetch each record by URL through the archive index."""
    path = str(create_scratch_folder(spark, "archive"))
    pages = read_corpus_table(spark, data_dir, "pages")
    write_archive(pages, path)
    captures = fetch_captures(pages, path)
    return captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
