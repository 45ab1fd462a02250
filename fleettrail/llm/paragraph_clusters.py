"""Cluster near-duplicate paragraphs by LSH band key without all-pairs comparison within buckets.

Each bucket member is first compared with a pivot, the bucket's most frequent text. This resolves any
bucket whose members fall into one cluster, regardless of size. Members of the remaining buckets go
through an exact similarity join with prefix and positional filtering (Xiao et al., WWW 2008), so no edge
between colliding paragraphs is missed and large groups of mutually dissimilar variants are never paired.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    least,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from fleettrail.llm.minhash import jaccard, shingle_set
from fleettrail.llm.tables import materialise
from fleettrail.operators.components import label_components
from fleettrail.runtime.library import distribute_library

# Tolerance that keeps rounding error from making a filter stricter than the exact comparison.
_EPSILON = 1e-6


def cluster_paragraphs(
    paragraphs: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return the ``cluster`` of each ``node``.

    The input must be materialised, with columns ``node`` (unique), ``words``, ``copies`` and ``bands``.
    """
    distribute_library(paragraphs.sparkSession)
    band_entries = paragraphs.select("node", "copies", explode("bands").alias("band"))
    pivot = max_by("node", col("copies") + xxhash64("node") / 2.0**64)
    buckets = (
        band_entries.groupBy("band")
        .agg(pivot.alias("pivot"), count("*").alias("size"))
        .filter("size > 1")
    )
    members = materialise(
        band_entries.drop("copies").join(materialise(buckets), "band")
    )

    pivot_pairs = (
        members.filter("node != pivot").selectExpr("node AS a", "pivot AS b").distinct()
    )
    edges = materialise(
        _verify_pairs(pivot_pairs, paragraphs, threshold, shingle_words)
    )
    clusters = materialise(
        label_components(members.select("node").distinct(), "node", edges, "cluster")
    )

    large_bucket_members = materialise(
        members.filter("size > 2")
        .join(clusters, "node")
        .select("band", "node", "cluster")
    )
    split_buckets = (
        large_bucket_members.groupBy("band")
        .agg((F.min("cluster") < F.max("cluster")).alias("split"))
        .filter("split")
    )
    unresolved_nodes = (
        large_bucket_members.join(materialise(split_buckets), "band")
        .select("node", "cluster")
        .distinct()
    )
    postings = materialise(
        _build_prefix_postings(
            paragraphs.join(unresolved_nodes, "node"), threshold, shingle_words
        )
    )
    cluster_edges = _verify_pairs(
        _find_candidate_pairs(postings, threshold), paragraphs, threshold, shingle_words
    )
    cluster_edges = materialise(
        cluster_edges.selectExpr("a_cluster AS a", "b_cluster AS b")
    )
    return label_components(clusters, "cluster", cluster_edges, "joined").selectExpr(
        "node", "joined AS cluster"
    )


def _verify_pairs(
    pairs: DataFrame, paragraphs: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return the pairs ``a``, ``b`` whose exact Jaccard similarity is at least ``threshold``."""

    @arrow_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        shingle_sets = (
            (shingle_set(words, shingle_words) for words in side.to_pylist())
            for side in (left, right)
        )
        return pa.array(
            [jaccard(*pair) >= threshold for pair in zip(*shingle_sets)], pa.bool_()
        )

    with_words = pairs
    for side in "ab":
        with_words = with_words.join(
            paragraphs.selectExpr(f"node AS {side}", f"words AS {side}_words"), side
        )
    return with_words.filter(
        is_similar.asNondeterministic()("a_words", "b_words")
    ).select(pairs.columns)


def _build_prefix_postings(
    paragraphs: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Index each paragraph's rarest shingles, using a prefix long enough that similar paragraphs share one.

    ``rest`` is the number of shingles remaining, including this one. ``main`` flags the cluster in which
    the shingle is most frequent; its members do not need to be compared with each other.
    """

    @arrow_udf("array<bigint>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = (
            shingle_set(words, shingle_words) for words in texts.to_pylist()
        )
        hashes = (
            [xxh3_64_intdigest(b" ".join(shingle)) >> 1 for shingle in text_shingles]
            for text_shingles in shingle_sets
        )
        return pa.array(hashes, pa.list_(pa.int64()))

    hashed = materialise(
        paragraphs.select("node", "cluster", hash_shingles("words").alias("shingles"))
    )
    shingles = hashed.select("node", "cluster", explode("shingles").alias("shingle"))
    cluster_counts = shingles.groupBy("shingle", "cluster").count()
    shingle_stats = cluster_counts.groupBy("shingle").agg(
        F.sum("count").alias("frequency"),
        F.max(struct("count", "cluster"))["cluster"].alias("main_cluster"),
    )
    # Shingles unique to one paragraph are the rarest and cannot match, so they only count towards ``size``.
    shared_shingles = hashed.select(
        "node",
        "cluster",
        size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shared_shingles = shared_shingles.join(
        materialise(shingle_stats.filter("frequency > 1")), "shingle"
    )
    entry = struct(
        "frequency", "shingle", (col("cluster") == col("main_cluster")).alias("main")
    )
    ranked = shared_shingles.groupBy("node", "cluster", "size").agg(
        sort_array(collect_list(entry), False).alias("all")
    )
    exploded = ranked.select(
        "node", "cluster", "size", posexplode("all").alias("commoner", "entry")
    )
    postings = exploded.selectExpr(
        "node", "cluster", "entry.shingle", "size", "commoner + 1 AS rest", "entry.main"
    )
    return postings.filter(col("rest") >= threshold * col("size") - _EPSILON)


def _find_candidate_pairs(postings: DataFrame, threshold: float) -> DataFrame:
    """Return cross-cluster paragraph pairs that pass the positional filter at their rarest shared shingle.

    The filter depends only on ``size`` and ``rest``, so it is applied to groups of postings before any
    paragraphs are paired. The number of groups does not grow with the number of variants in a bucket.
    """
    group_cols = ["size", "rest", "main"]

    def prefix_columns(df: DataFrame, side: str) -> DataFrame:
        return df.withColumnsRenamed(
            {"node": side}
            | {name: f"{side}_{name}" for name in [*group_cols, "cluster"]}
        )

    posting_groups = postings.select("shingle", *group_cols).distinct()
    min_overlap = (
        threshold / (1 + threshold) * (col("a_size") + col("b_size")) - _EPSILON
    )
    pairs = (
        prefix_columns(posting_groups.filter("NOT main"), "a")
        .join(prefix_columns(posting_groups, "b"), "shingle")
        .filter(least("a_rest", "b_rest") >= min_overlap)
    )
    for side in "ab":
        pairs = pairs.join(
            prefix_columns(postings, side),
            ["shingle", *(f"{side}_{name}" for name in group_cols)],
        )
    is_canonical_pair = col("b_main") | (col("a_cluster") < col("b_cluster"))
    return (
        pairs.filter(is_canonical_pair)
        .select("a", "b", "a_cluster", "b_cluster")
        .distinct()
    )
