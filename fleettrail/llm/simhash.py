"""Near-duplicate document detection using SimHash over word shingles (Charikar, STOC 2002)."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from fleettrail.llm.gray_index import BLOCK_SIZE, find_hamming_edges
from fleettrail.llm.tables import materialise, with_row_key
from fleettrail.llm.tasks import with_text_columns
from fleettrail.llm.text import Texts, Words
from fleettrail.operators.components import label_components

# Matches the seed of Spark's xxhash64, so fingerprints can be verified in SQL.
HASH_SEED = 42

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


@dataclass(frozen=True)
class SimHashConfig:
    """Near-duplicate matching settings. ``block_size`` affects how work is partitioned, not the result."""

    shingle_words: int = 3
    max_distance: int = 2
    block_size: int = BLOCK_SIZE

    def __post_init__(self):
        if self.shingle_words < 1 or self.max_distance < 0 or self.block_size < 1:
            raise ValueError(f"impossible settings: {self}")


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return the ``doc_id``, bigint ``fingerprint`` and ``component_id`` of each row.

    Documents are linked when their fingerprints are within Hamming distance ``max_distance``. Each
    connected component is identified by its minimum id. Texts are read once, in full, and never shuffled.
    Exact duplicates share a fingerprint, so any number of them take a single index entry.

    A null text, or one without words, has fingerprint 0 and is matched normally. Every input row,
    including duplicates, produces one output row; equal ids alone do not link rows. A row with a null
    id can connect other rows, but ``component_id`` is null only if all ids in the group are null.
    Other columns are ignored, and empty input produces empty output.
    """
    fingerprinted = with_text_columns(
        docs.select("doc_id", "text"),
        lambda texts: {
            "fingerprint": compute_fingerprints(texts, settings.shingle_words)
        },
        "fingerprint bigint",
    )
    fingerprints = materialise(fingerprinted.drop("text"))
    nodes = fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    edges = find_hamming_edges(fingerprints, settings.max_distance, settings.block_size)
    labelled = materialise(label_components(nodes, "fingerprint", edges, "label"))
    component_ids = materialise(
        labelled.groupBy("label").agg(F.min("least_id").alias("component_id"))
    )
    components = labelled.join(component_ids, "label")
    return fingerprints.join(components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep only the row with the smallest ``doc_id`` in each near-duplicate group, with all columns unchanged.

    Null ids sort last, and ties are broken by the smallest MD5 of the text.
    """
    keyed, row_key = with_row_key(docs, "doc_id", "text")
    groups = find_near_duplicate_groups(
        keyed.select(col(row_key).alias("doc_id"), "text"), settings
    )
    duplicates = groups.filter("doc_id != component_id").select(
        col("doc_id").alias(row_key)
    )
    return keyed.join(duplicates, row_key, "anti").drop(row_key)


def compute_fingerprints(texts: Texts, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Shingles are consecutive ASCII-lowercased words joined by spaces. Repeated shingles count each time.
    """
    words = Words(texts.lowered())
    text_indices, starts, ends = words.windows(shingle_words)
    spaced = words.spaced()
    content = spaced.data.tobytes()
    bounds = zip(spaced.offsets[starts].data, (spaced.offsets[ends] - 1).data)
    hashes = np.fromiter(
        (xxh64_intdigest(content[a:b], HASH_SEED) for a, b in bounds),
        "<u8",
        len(starts),
    )
    bit_counts = [
        np.bincount(256 * text_indices + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=len(texts))[:, None]
    )
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
