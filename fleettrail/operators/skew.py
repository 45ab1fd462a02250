"""Data skew handling: detect groups that are too large for one task.

One stuck device or one default ID can account for a third of a feed. Jobs detect such hot groups in a
sample of the key columns and split them. The sample only affects how the work is partitioned: every
row is processed, and the result is the same whichever groups are detected.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

from fleettrail.operators.frames import cpu_bound_partition_count, null_safe_join

MAX_GROUP_ROWS_KEY = "spark.fleettrail.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 50_000
# Caps what is collected and broadcast per key set. Any omitted group holds under 1/50,000 of all rows.
MAX_HOT_GROUPS = 50_000
SAMPLE_SEED = 7

_SAMPLED_ROWS_AT_LIMIT = 32


def max_group_rows(spark: SparkSession) -> int:
    """Return the approximate maximum number of rows from one group that a task should process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, str(DEFAULT_MAX_GROUP_ROWS)))


@dataclass(frozen=True)
class HotGroups:
    """Up to ``MAX_HOT_GROUPS`` skewed key values, each guaranteed to occur more than once."""

    keys: DataFrame
    estimated_rows: float

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotGroups | None":
        """Detect hot groups in one scan of the key columns. Return None if every group fits in a task."""
        return cls.find_each(df, keys)[0]

    @classmethod
    def find_each(
        cls, df: DataFrame, *key_sets: Sequence[str]
    ) -> "list[HotGroups | None]":
        """Detect hot groups like :meth:`find` for several distinct key sets, sharing one scan and sample."""
        spark = df.sparkSession
        limit = max_group_rows(df.sparkSession)
        sample_fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / limit)
        grouping_sets = [list(keys) for keys in key_sets]
        columns = list(dict.fromkeys(key for keys in grouping_sets for key in keys))
        groups = (
            df.select(*columns)
            .sample(sample_fraction, SAMPLE_SEED)
            .groupingSets(grouping_sets, *columns)
        )
        group_sizes = groups.agg(
            F.grouping_id().alias("_left_out"), count("*").alias("count")
        )
        oversized = group_sizes.filter(col("count") > limit * sample_fraction)
        largest = (
            oversized.orderBy(desc("count"))
            .limit(len(grouping_sets) * MAX_HOT_GROUPS)
            .toArrow()
        )

        def get_hot_groups(keys: Sequence[str]) -> "HotGroups | None":
            grouping_id = sum(
                1 << bit
                for bit, name in enumerate(reversed(columns))
                if name not in keys
            )
            matching = largest.filter(largest["_left_out"].to_numpy() == grouping_id)[
                :MAX_HOT_GROUPS
            ]
            if not matching.num_rows:
                return None
            hot_keys = spark.createDataFrame(
                matching.select(keys), oversized.select(*keys).schema
            )
            return cls(hot_keys, sum(matching["count"].to_pylist()) / sample_fraction)

        return [get_hot_groups(keys) for keys in grouping_sets]

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to a hot group."""
        return null_safe_join(df, broadcast(self.keys), self.keys.columns, "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not belong to a hot group."""
        return null_safe_join(df, broadcast(self.keys), self.keys.columns, "left_anti")

    def mark(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Add a boolean column that is true for rows in a hot group."""
        flagged_keys = broadcast(self.keys.withColumn(flag_column, lit(True)))
        return null_safe_join(df, flagged_keys, self.keys.columns, "left").fillna(
            {flag_column: False}
        )


def mark_duplicate_keys(
    df: DataFrame, keys: Sequence[str], hot: HotGroups | None
) -> DataFrame:
    """Add ``repeated``: whether another row has the same keys, using null-safe equality.

    ``hot`` must have been computed from these same rows. Its groups are known duplicates and need no
    counting, so their rows are salted by ``seq`` instead of being shuffled to one partition.
    """
    if hot is None:
        return df.withColumn("repeated", count("*").over(Window.partitionBy(*keys)) > 1)
    salted_window = Window.partitionBy(*keys, when(col("repeated"), col("seq")))
    return hot.mark(df, "repeated").withColumn(
        "repeated", col("repeated") | (count("*").over(salted_window) > 1)
    )


def salted_join(
    large: DataFrame, other: DataFrame, keys: Sequence[str], salt: Column
) -> DataFrame:
    """Inner join on ``keys``, spreading the hot groups of ``large`` across tasks by ``salt``."""
    hot = HotGroups.find(large, keys)
    if hot is None:
        return large.join(other, list(keys))
    num_salts = min(
        cpu_bound_partition_count(large),
        math.ceil(hot.estimated_rows / max_group_rows(large.sparkSession)),
    )
    salts_per_key = when(col("_hot"), num_salts).otherwise(1)
    salted = (
        hot.mark(large, "_hot")
        .withColumn("_part", pmod(salt, salts_per_key))
        .drop("_hot")
    )
    replicated = hot.mark(other, "_hot").withColumn(
        "_part", explode(sequence(lit(0), salts_per_key - 1))
    )
    return salted.join(replicated.drop("_hot"), [*keys, "_part"]).drop("_part")
