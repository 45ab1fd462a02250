"""Five-stage pipeline that converts raw documents to token IDs for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns, including extra columns with any name. The first stage drops
documents with null or too-short text, and the second drops duplicate rows. Nulls in other columns
pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, when

from fleettrail.llm.bpe import encode_texts
from fleettrail.llm.decontamination import find_contamination
from fleettrail.llm.quality_rules import apply_quality_rules
from fleettrail.llm.queries import BPE_RANKS
from fleettrail.llm.simhash import SimHashConfig, drop_near_duplicates
from fleettrail.llm.substring_dedup import remove_repeated_passages
from fleettrail.llm.tables import read_corpus_table, materialise
from fleettrail.llm.word_codes import vocabulary_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null text."""
    return (
        apply_quality_rules(_pack_document_struct(docs))
        .filter("kept")
        .select("document.*")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate with SimHash, keeping the row with the lowest ID in each near-duplicate group."""
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=3, max_distance=2))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen paragraphs and passages, dropping documents that become blank as a result."""
    deduplicated = remove_repeated_passages(_pack_document_struct(docs))
    is_unchanged = col("n_removed_words") == 0
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(is_unchanged, col("document.n_chars")).otherwise(length("text"))
        document = document.withField("n_chars", n_chars)
    remaining = deduplicated.filter(is_unchanged | col("text").rlike(r"\S"))
    return remaining.select(document.alias("document")).select("document.*")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage from the benchmark in ``sf_dir``. Rows with null text are kept."""
    flagged = find_contamination(
        _pack_document_struct(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter("NOT contaminated").select("document.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's BPE ``ids`` (empty for null text) and whether they decode back to its text."""
    encoded = encode_texts(
        docs.select("doc_id", "text"), vocabulary_path(BPE_RANKS), round_trip=True
    )
    decodes_to_text = col("decoded") == coalesce("text", lit("")).cast("binary")
    n_tokens = size("ids").cast("bigint").alias("n_tokens")
    return encoded.select(
        "doc_id", n_tokens, "ids", decodes_to_text.alias("decodes_to_text")
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", keep_uncontaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing intermediate results as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


def _pack_document_struct(docs: DataFrame) -> DataFrame:
    """Pack each row into a ``document`` struct to avoid name collisions with columns that operators add."""
    return docs.select("doc_id", "text", struct("*").alias("document"))
