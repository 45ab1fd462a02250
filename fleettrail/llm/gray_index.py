"""Hamming distance search over 64-bit fingerprints using a Gray-ordered tree index.

Fingerprints adjacent in Gray order share many bits. Each node stores the bits common to its
descendants, so mismatches found during traversal prune entire subtrees (Tang et al., EDBT 2015). Spark
joins traverse the levels above the fingerprint blocks, and NumPy traverses the levels within a block.
Block size is fixed regardless of data skew, and the search is exact.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bitwise_not,
    col,
    collect_list,
    expr,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
)

from fleettrail.llm.tables import materialise
from fleettrail.operators.frames import with_row_index
from fleettrail.runtime.library import distribute_library

BLOCK_SIZE = 8192

_BLOCK_FANOUT = 32
_FANOUT = 4
_PROBE_BATCH_SIZE = 512


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same components as all ``fingerprint`` pairs within ``max_distance``."""
    distribute_library(fingerprints.sparkSession)
    blocks = materialise(_blocks(fingerprints, block_size))
    probe_blocks = blocks.select(col("node").alias("a"), col("members").alias("probes"))
    index_blocks = blocks.select(col("node").alias("b"), "members")

    def may_match(probe: Column) -> Column:
        return (
            _hamming_lower_bound(
                probe, bitwise_not(probe), col("b_ones"), col("b_zeros")
            )
            <= max_distance
        )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(batch["probes"], batch["members"]):
                probes, members = (
                    values.values.to_numpy().view(np.uint64) for values in pair
                )
                a, b = GrayTree(members).links(probes, max_distance)
                yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

    candidates = _find_candidate_block_pairs(blocks, max_distance).join(
        probe_blocks, "a"
    )
    candidates = candidates.select("b", F.filter("probes", may_match).alias("probes"))
    return candidates.join(index_blocks, "b").mapInArrow(search, "a bigint, b bigint")


def gray_rank(fingerprint: Column) -> Column:
    """Return a bigint sort key that puts fingerprints in reflected binary (Gray) code order."""
    rank = fingerprint
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(shiftrightunsigned(rank, shift))
    return rank.bitwiseXOR(lit(-(1 << 63)))


class GrayTree:
    """Tree index over one block of Gray-ordered fingerprints.

    Each node stores a mask and the values of the bits its fingerprints share, excluding bits covered
    by its ancestors. On any root-to-leaf path, each bit appears in exactly one mask.
    """

    def __init__(self, members: np.ndarray):
        self._members = members
        self._levels = []
        ones, zeros = members, ~members
        while len(ones) > 1:
            width = len(ones)
            ones, zeros = (
                np.pad(bits, (0, -width % _FANOUT), "edge") for bits in (ones, zeros)
            )
            child_ones, child_zeros = ones.reshape(-1, _FANOUT), zeros.reshape(
                -1, _FANOUT
            )
            ones, zeros = (
                np.bitwise_and.reduce(bits, axis=1)
                for bits in (child_ones, child_zeros)
            )
            self._levels.append(
                (
                    (child_ones | child_zeros) & ~(ones | zeros)[:, None],
                    child_ones,
                    width,
                )
            )
        self._levels.append(((ones | zeros)[:, None], ones[:, None], 1))

    def search(
        self, probes: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (probe, member) pairs within Hamming distance ``max_distance``."""
        node = np.zeros(len(probes), np.intp)
        distance = np.zeros(len(probes), np.uint8)
        for masks, patterns, width in reversed(self._levels):
            diff_bits = (probes[:, None] ^ patterns.take(node, axis=0)) & masks.take(
                node, axis=0
            )
            child_distances = distance[:, None] + np.bitwise_count(diff_bits)
            row, child = np.nonzero(child_distances <= max_distance)
            node = node[row] * _FANOUT + child
            in_bounds = node < width
            probes = probes[row][in_bounds]
            distance = child_distances[row, child][in_bounds]
            node = node[in_bounds]
        return probes, self._members[node]

    def links(
        self, probes: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return at most one edge per fingerprint, preserving the connected components of :meth:`search`."""
        a = b = probes[:0]
        for start in range(0, len(probes), _PROBE_BATCH_SIZE):
            matched_probes, matched_members = self.search(
                probes[start : start + _PROBE_BATCH_SIZE], max_distance
            )
            a, b = _to_star_edges(
                np.append(a, matched_probes), np.append(b, matched_members)
            )
        return a, b


def _blocks(fingerprints: DataFrame, block_size: int) -> DataFrame:
    """Group distinct fingerprints into Gray-ordered blocks, with masks of their common 1 and 0 bits."""
    sorted_fingerprints = (
        fingerprints.select("fingerprint")
        .distinct()
        .orderBy(gray_rank(col("fingerprint")))
    )
    sorted_members = sort_array(collect_list(struct("position", "fingerprint")))
    return (
        with_row_index(sorted_fingerprints)
        .groupBy(expr(f"position div {block_size}").alias("node"))
        .agg(
            bit_and("fingerprint").alias("ones"),
            bit_and(bitwise_not("fingerprint")).alias("zeros"),
            sorted_members["fingerprint"].alias("members"),
        )
    )


def _find_candidate_block_pairs(blocks: DataFrame, max_distance: int) -> DataFrame:
    """Return block pairs ``a <= b`` whose Hamming lower bound is within ``max_distance`` at every level."""
    block_count = blocks.count()
    spans = [1]
    while spans[-1] * _BLOCK_FANOUT < block_count:
        spans.append(spans[-1] * _BLOCK_FANOUT)
    may_match = (
        _hamming_lower_bound(*map(col, ("a_ones", "a_zeros", "b_ones", "b_zeros")))
        <= max_distance
    )
    pairs = blocks.sparkSession.range(1).selectExpr("id AS a", "id AS b")
    for span in reversed(spans):
        nodes = blocks.groupBy(expr(f"node div {span}").alias("node"))
        level = nodes.agg(
            bit_and("ones").alias("ones"), bit_and("zeros").alias("zeros")
        )
        level = level.selectExpr(f"node div {_BLOCK_FANOUT}", "node", "ones", "zeros")
        pairs = (
            pairs.selectExpr("a AS a_parent", "b AS b_parent")
            .join(level.toDF("a_parent", "a", "a_ones", "a_zeros"), "a_parent")
            .join(level.toDF("b_parent", "b", "b_ones", "b_zeros"), "b_parent")
            .filter((col("a") <= col("b")) & may_match)
        )
    return pairs


def _hamming_lower_bound(
    ones: Column, zeros: Column, other_ones: Column, other_zeros: Column
) -> Column:
    return bit_count(
        ones.bitwiseAND(other_zeros).bitwiseOR(zeros.bitwiseAND(other_ones))
    )


def _to_star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each connected component to a star graph rooted at its minimum value."""
    values, endpoints = np.unique(np.stack([a, b]), return_inverse=True)
    root = np.arange(len(values))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    is_leaf = values[root] != values
    return values[root[is_leaf]], values[is_leaf]
