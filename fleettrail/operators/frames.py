"""Small general-purpose DataFrame helpers."""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    monotonically_increasing_id,
    shiftright,
)

from fleettrail.runtime.scratch import materialize

ROWS_PER_TASK_KEY = "spark.fleettrail.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000

# monotonically_increasing_id stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe equality on the join keys."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows of each group, with the 1-based row number in ``place``.

    Spark applies the limit within each task before the shuffle, so skew needs no special handling.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column and block predicate pushdown for later filters on it.

    Spark pushes filters below projections, re-evaluating the expression for each column reference.
    It does not push them below a generator, even one that yields exactly one row.
    """
    return df.withColumn(name, explode(array(value)))


def filter_no_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive expressions without predicate pushdown; see :func:`with_column_no_pushdown`."""
    return with_column_no_pushdown(df, "_keep", condition).filter("_keep").drop("_keep")


def spread(scan_df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a scan with few input splits so that CPU-heavy per-row work uses every core.

    A large input already has more splits than the cluster has cores and is returned unchanged.
    """
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    if 2 * scan_df.rdd.getNumPartitions() > parallelism:
        return scan_df
    return scan_df.repartition(parallelism, unique_key)


def cpu_bound_partition_count(df: DataFrame) -> int:
    """Return the partition count for CPU-bound work on a materialized DataFrame, regardless of shuffle size."""
    return max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def sort_partition_count(df: DataFrame) -> int | None:
    """Return the partition count needed to sort a materialized DataFrame in bounded memory.

    Return None if the session defaults are sufficient. Spark never increases the shuffle partition
    count, and it coalesces partitions based on their compressed size.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(
        df.count() / int(spark.conf.get(ROWS_PER_TASK_KEY, str(DEFAULT_ROWS_PER_TASK)))
    )
    return (
        num_partitions
        if num_partitions
        > min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
        else None
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Repartition by ``keys`` for the next window or aggregation; a no-op if ``num_partitions`` is None.

    Avoid floating-point keys: Spark normalises them, which causes a second shuffle.
    """
    return df if num_partitions is None else df.repartition(num_partitions, *keys)


def with_row_index(ordered_df: DataFrame, name: str = "position") -> DataFrame:
    """Add a 0-based row index, preserving the existing row order and partitioning.

    Only one count per partition is collected to the driver.
    """
    indexed_df = materialize(ordered_df.withColumn(name, monotonically_increasing_id()))
    partition_id = shiftright(name, _ROW_BITS).cast("int")
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})")[partition_id]
    return indexed_df.withColumn(
        name, offset + col(name).bitwiseAND((1 << _ROW_BITS) - 1)
    )
