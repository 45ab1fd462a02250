"""Parallel text file reader that adds line numbers, which Spark's text source does not provide."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from fleettrail.runtime.scratch import materialize_table


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read text files with any line ending as ``file_name``, 1-based ``line_no`` and ``line``.

    Large files are split into blocks that are read in parallel. Lines are numbered within each block,
    then offset by the line counts of preceding blocks, which takes only one summary row per block.
    """
    if not paths:
        return spark.sql("SELECT '' AS file_name, 0L AS line_no, '' AS line LIMIT 0")
    block_keys = ["file_path", "file_block_start"]
    lines = materialize_table(
        spark.read.text(list(paths)).select(
            *[f"_metadata.{name}" for name in (*block_keys, "file_name")],
            monotonically_increasing_id().alias("id"),
            col("value").alias("line"),
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets = (
        lines.groupBy(*block_keys)
        .agg(count("*").alias("lines"), F.max("id").alias("last_id"))
        .select(*block_keys, (cumulative_lines - col("last_id")).alias("offset"))
    )
    line_no = (col("id") + col("offset")).alias("line_no")
    return lines.join(materialize_table(offsets), block_keys).select(
        "file_name", line_no, "line"
    )
