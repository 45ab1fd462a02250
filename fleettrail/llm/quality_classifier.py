"""Score document quality with boosted trees trained on features of labelled texts."""

import string

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from fleettrail.llm.arrays import list_array, mix64
from fleettrail.llm.boosting import BoostingConfig, Forest, fit_forest
from fleettrail.llm.repetition import SHARES, measure_repetition, share
from fleettrail.llm.tasks import Columns, with_text_columns
from fleettrail.llm.text import NEWLINE, Texts, Words

DEFAULT_TRAINING_ROWS = 50_000

# Character classes used for ratio features. Bytes from 0xC0 up are UTF-8 lead bytes of non-ASCII characters.
_CHARACTER_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.punctuation.encode(),
    b"aeiouAEIOU",
    b".!?",
    b",;:",
    bytes(range(0xC0, 0x100)),
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in char_class for char_class in _CHARACTER_CLASSES] for byte in range(256)],
    np.int64,
)
_SENTENCE_ENDS = list(b".!?")
_MODEL_SCHEMA = "base double, feature array<array<int>>, threshold array<array<double>>, leaf array<array<double>>"


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = DEFAULT_TRAINING_ROWS,
    boosting: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Train a model to predict ``labels.quality`` (0 or 1, joined on ``doc_id``) from document text.

    Samples at most ``max_rows`` labelled documents by id hash. This bounds the number of ids broadcast
    and feature rows collected; the texts remain on the executors.

    Labels with a null id or a quality other than 0 or 1 are ignored. Multiple labels for an id are
    averaged, and documents are deduplicated. If there are no valid labels, every score is 0.5.
    """
    id_hash = xxhash64("doc_id")
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    targets = valid_labels.groupBy("doc_id").agg(avg("quality").alias("target"))
    targets = targets.join(docs.select("doc_id"), "doc_id", "semi")
    # Downsample first to keep the combined per-partition top-k results small.
    sample_fraction = (2 * max_rows + 100) / max(targets.count(), 1)
    sampled_targets = (
        targets.filter(id_hash / 2.0**64 + 0.5 <= sample_fraction)
        .orderBy(id_hash)
        .limit(max_rows)
    )

    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_targets), "doc_id"
    )
    with_features = with_text_columns(
        labelled_docs, _compute_feature_column, "features array<double>"
    ).drop("text")
    sample = (
        with_features.distinct().orderBy(id_hash, "features").limit(max_rows).toArrow()
    )
    features = sample["features"].combine_chunks().flatten().to_numpy()
    matrix = features.reshape(len(sample), -1) if len(sample) else np.empty((0, 1))
    return fit_forest(matrix, sample["target"].to_numpy(), boosting)


def score_quality(docs: DataFrame, model: Forest) -> DataFrame:
    """Add ``score``, the probability that a row's full ``text`` is high quality, without a shuffle.

    Only the text is used: duplicates get the same score, other columns may be null, and null text is
    treated as empty. An existing ``score`` column is overwritten, and empty input gives empty output.
    """
    return with_text_columns(
        docs,
        lambda texts: {"score": model.probabilities(extract_document_features(texts))},
        "score double",
    )


def save_quality_model(spark: SparkSession, model: Forest, path: str) -> None:
    """Save a model as a single row in a new Parquet directory."""
    row = (
        model.base,
        model.feature.tolist(),
        model.threshold.tolist(),
        model.leaf.tolist(),
    )
    spark.createDataFrame([row], _MODEL_SCHEMA).coalesce(1).write.parquet(path)


def load_quality_model(spark: SparkSession, path: str) -> Forest:
    """Load a model saved by :func:`save_quality_model`."""
    base, *arrays = spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
    return Forest(base, *map(np.array, arrays))


def extract_document_features(texts: Texts) -> np.ndarray:
    """Return one feature row per text: length, repetition, word and line statistics, character class ratios."""
    words = Words(texts)
    metrics = measure_repetition(words)
    n_words, n_lines, word_chars = (
        metrics[name] for name in ("n_words", "n_lines", "word_chars")
    )
    data = words.texts.data
    word_lengths = words.ends - words.starts

    def count_per_text(selector: np.ndarray) -> np.ndarray:
        return np.bincount(words.owner[selector], minlength=len(texts))

    unique_idx = np.unique(
        words.hashes ^ mix64(words.owner.astype(np.uint64)), return_index=True
    )[1]
    ends_line_with_punct = (data[words.ends] == NEWLINE) & np.isin(
        data[words.ends - 1], _SENTENCE_ENDS
    )
    byte_bins = np.repeat(256 * np.arange(len(texts)), texts.lengths) + texts.data
    class_counts = (
        np.bincount(byte_bins, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_CLASS_MATRIX
    )
    return np.column_stack(
        [
            n_words,
            n_lines,
            share(word_chars, n_words),
            share(n_words, n_lines),
            share(count_per_text(unique_idx), n_words),
            share(count_per_text(word_lengths <= 3), n_words),
            share(count_per_text(word_lengths >= 20), n_words),
            share(count_per_text(ends_line_with_punct), n_lines),
            share(metrics["n_repeat_words"], n_words),
            *(metrics[name] for name in SHARES),
            share(class_counts, word_chars[:, None]),
        ]
    )


def _compute_feature_column(texts: Texts) -> Columns:
    features = extract_document_features(texts)
    return {
        "features": list_array(
            features.ravel(), np.arange(len(texts) + 1) * features.shape[1]
        )
    }
