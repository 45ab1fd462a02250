"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from fleettrail.operators.skew import max_group_rows
from fleettrail.runtime.scratch import LoopState, materialize_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` label, given undirected bigint edges ``a``, ``b``.

    The label is one of the component's nodes. Each iteration merges every node into the neighbour
    with the smallest hash, which shrinks any graph, including long chains, by a constant factor.
    Once the remaining edges fit in a single task, a local union-find completes the labelling.
    """
    graph = LoopState(_normalize_edges(edges))
    merges = []
    while graph.frame.count() > max_group_rows(edges.sparkSession):
        merges.append(materialize_table(_merge_targets(graph.frame, seed=len(merges))))
        graph.advance(
            _normalize_edges(
                _relabel(_relabel(graph.frame, "a", merges[-1]), "b", merges[-1])
            )
        )
    labels = materialize_table(_run_local_union_find(graph.frame))
    for merge in reversed(merges):
        labels = materialize_table(_relabel(merge, "component", labels))
    return labels


def label_components(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add the component label of ``node_col`` as ``output_col``. An isolated node is its own component."""
    return _relabel(
        df.withColumn(output_col, col(node_col)),
        output_col,
        connected_components(edges),
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return canonical_edges.filter("a < b").distinct()


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    hash_a = xxhash64(lit(seed), "a")
    hash_b = xxhash64(lit(seed), "b")
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(hash_a <= hash_b, col("a")).otherwise(col("b")).alias("target"),
        least(hash_a, hash_b).alias("hash"),
    )
    return candidates.groupBy("node").agg(min_by("target", "hash").alias("component"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    label_lookup = labels.select(
        col("node").alias(column), col("component").alias("_label")
    )
    joined_df = df.join(label_lookup, column, "left")
    return joined_df.withColumn(column, coalesce("_label", column)).drop("_label")


def _run_local_union_find(edges: DataFrame) -> DataFrame:
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent = {}

        def find_root(node: int) -> int:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                low, high = sorted((find_root(a), find_root(b)))
                parent[high] = low
        columns = {
            "node": list(parent),
            "component": [find_root(node) for node in parent],
        }
        yield pa.record_batch(
            {name: pa.array(ids, pa.int64()) for name, ids in columns.items()}
        )

    return edges.coalesce(1).mapInArrow(union_find, "node bigint, component bigint")
