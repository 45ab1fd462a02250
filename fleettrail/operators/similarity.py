"""Set similarity join: find pairs of sets whose Jaccard similarity meets a threshold.

With members sorted by ascending frequency, two similar sets must share two members of their prefixes,
so each set is indexed by pairs of prefix members (Wang et al., SIGMOD 2016). Two sets in the same bucket
must also pass a positional filter (Xiao et al., WWW 2008) and a bitmap filter (Sandes et al., 2020) to
become a candidate pair. None of these filters produces false negatives. Large clusters of near-duplicate
sets would still be compared pairwise, so callers first compare each set with a few *leaders* (bucket
representatives), which resolves those clusters, and run the exact search only on the remainder.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    bit_count,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from fleettrail.operators.frames import cpu_bound_partition_count, union_all
from fleettrail.runtime.scratch import materialize_table

# A bucket with more entries than this is split into blocks and searched by several tasks.
_BLOCK_ENTRIES = 1_000
_BITMAP_WORDS = 4
# Only members of the same hash class are paired. The class count grows with the overlap, so the
# number of pairs stays linear in the set size.
_SHARED_PER_CLASS = 16


class SetIndex:
    """An inverted index over distinct sets, given as ``id``, ``members`` (an array) and ``weight``.

    ``entries`` has one row for each set and each ``bucket`` it is indexed under.
    """

    def __init__(self, sets: DataFrame, threshold: Fraction):
        self._sets = sets
        self._threshold = threshold
        self.entries = materialize_table(_build_index_entries(sets, threshold))

    def leader_matches(self) -> DataFrame:
        """Match each set against the highest-weight set, overall and of equal size, in a few of its buckets."""
        entries = self.entries.filter("adjacent")

        def pair_with_leader(*keys: str) -> DataFrame:
            leader = F.max(struct("weight", "id"))["id"].alias("other")
            return entries.join(entries.groupBy(*keys).agg(leader), list(keys)).select(
                "id", "other"
            )

        return self._verify(
            union_all([pair_with_leader("bucket"), pair_with_leader("bucket", "size")])
        )

    def search(
        self, probes: DataFrame, targets: DataFrame, apart: str = "id"
    ) -> DataFrame:
        """Return all matches between two subsets of ``entries`` that differ in the column named by ``apart``."""
        return self._verify(self.candidates(probes, targets, apart))

    def candidates(
        self, probes: DataFrame, targets: DataFrame, apart: str = "id"
    ) -> DataFrame:
        """Return the candidate pairs (``id``, ``other``) that :meth:`search` has to verify exactly."""
        block_counts = targets.groupBy("bucket").agg(
            ceil(count("*") / _BLOCK_ENTRIES).alias("blocks")
        )
        salted_targets = targets.join(block_counts, "bucket").select(
            "bucket",
            pmod(xxhash64("id"), col("blocks")).alias("block"),
            struct("id", "size", "rest", "bitmap", col(apart).alias("apart")).alias(
                "target"
            ),
        )
        replicated_probes = probes.join(block_counts, "bucket").withColumn(
            "block", explode(sequence(lit(0), col("blocks") - 1))
        )
        num_partitions = cpu_bound_partition_count(self.entries)
        join_keys = ["bucket", "block"]
        total_size = col("size") + col("target.size")
        max_overlap = least("rest", "target.rest")
        hamming_distance = sum(
            bit_count(col("bitmap")[word].bitwiseXOR(col("target.bitmap")[word]))
            for word in range(_BITMAP_WORDS)
        )
        return (
            replicated_probes.repartition(num_partitions, *join_keys)
            .join(
                salted_targets.repartition(num_partitions, *join_keys).hint("merge"),
                join_keys,
            )
            .filter(col(apart) != col("target.apart"))
            .filter(self._reaches(max_overlap, total_size - max_overlap))
            .filter(
                self._reaches(
                    total_size - hamming_distance, total_size + hamming_distance
                )
            )
            .select("id", col("target.id").alias("other"))
        )

    def _verify(self, candidates: DataFrame) -> DataFrame:
        """Return ``id``, ``other`` and the exact ``similarity`` of candidates that meet the threshold."""
        left_sets = self._sets.select("id", "members")
        right_sets = self._sets.select(
            col("id").alias("other"), col("members").alias("theirs")
        )
        intersection_size = col("shared")
        union_size = array_size("members") + array_size("theirs") - intersection_size
        return (
            candidates.filter("id != other")
            .distinct()
            .join(left_sets, "id")
            .join(right_sets, "other")
            .withColumn("shared", array_size(array_intersect("members", "theirs")))
            .filter(self._reaches(intersection_size, union_size))
            .select("id", "other", (intersection_size / union_size).alias("similarity"))
        )

    def _reaches(self, numerator: Column, denominator: Column) -> Column:
        return (
            numerator * self._threshold.denominator
            >= denominator * self._threshold.numerator
        )


def _build_index_entries(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build the prefix index. ``rest`` is the maximum overlap with a set first encountered in that bucket."""
    size, classes = col("size"), col("classes")
    min_overlap = expr(
        f"(size * {threshold.numerator}L - 1) div {threshold.denominator} + 1"
    )
    powers_of_two = lit([1 << exponent for exponent in range(24)])

    def is_feasible_class_count(num_classes: Column) -> Column:
        required_overlap = num_classes * _SHARED_PER_CLASS
        return ((num_classes == 1) | (required_overlap <= size)) & (
            min_overlap < 2 * required_overlap
        )

    with_size = sets.withColumn("size", array_size("members"))
    with_classes = with_size.withColumn(
        "classes", F.filter(powers_of_two, is_feasible_class_count)
    )
    members = with_classes.withColumn("member", explode("members")).drop("members")
    frequencies = members.groupBy("member").agg(count("*").alias("holders"))
    frequency_window = Window.partitionBy("id").orderBy("holders", "member")
    prefixes = (
        members.join(frequencies, "member")
        .withColumns(
            {
                "place": row_number().over(frequency_window),
                "bitmap": _bitmap(Window.partitionBy("id")),
            }
        )
        .filter("holders > 1")
        .withColumn("classes", explode(classes))
        # At most one shared member per class precedes the second member of the first shared pair.
        .withColumn("rest", least(size, size - col("place") + 1 + classes))
        .filter(col("rest") >= min_overlap)
        .groupBy(
            "id", "weight", "size", "bitmap", "classes", pmod(F.hash("member"), classes)
        )
        .agg(
            sort_array(collect_list(struct("place", "member", "rest"))).alias("prefix")
        )
    )
    # A set that can match on a single shared member is also indexed under that member paired with itself.
    first_members = F.slice(
        "prefix.member", 1, col("second_at") + (min_overlap == 1).cast("int")
    )
    pairs = prefixes.select("*", posexplode("prefix").alias("second_at", "second"))
    return pairs.select(
        "*", posexplode(first_members).alias("first_at", "first")
    ).select(
        *("id", "weight", "size", "bitmap", "second.rest"),
        xxhash64("classes", "first", "second.member").alias("bucket"),
        (col("second_at") - col("first_at") <= 1).alias("adjacent"),
    )


def _bitmap(set_window: WindowSpec) -> Column:
    """Build a set's XOR bitmap, in which each member flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    bit = f"pmod(xxhash64(member), {64 * _BITMAP_WORDS})"
    masks = (
        f"if({bit} div 64 = {word}, shiftleft(1L, int({bit} % 64)), 0)"
        for word in range(_BITMAP_WORDS)
    )
    return array(*(bit_xor(expr(mask)).over(set_window) for mask in masks))
