"""Full-table exports. Each writes to a new directory and fails if it already exists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv
from pyspark.sql.types import StructType

from fleettrail.schemas import FACT_COLUMNS, FACTS_SCHEMA

# The text format of a database's COPY command: no header, no quotes, and \N for null.
_BULK_FORMAT = {
    "nullValue": r"\N",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
}


def write_by_day(
    df: DataFrame, path: str, day_column: str, file_format: str = "parquet"
) -> None:
    """Write a table partitioned by ``day_column``, rebalancing large partitions across tasks."""
    df.hint("rebalance", day_column).write.partitionBy(day_column).format(
        file_format
    ).save(str(path))


def read_by_day(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table written by :func:`write_by_day`, with columns in schema order."""
    parsed_schema = StructType.fromDDL(schema)
    return (
        spark.read.schema(parsed_schema).parquet(str(path)).select(*parsed_schema.names)
    )


def write_bulk_files(facts: DataFrame, path: str) -> None:
    """Write fact rows as CSV that a database can bulk-load without losing nulls or precision."""
    facts.select(*FACT_COLUMNS).write.options(**_BULK_FORMAT).csv(str(path))


def read_bulk_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a bulk export, returning each raw ``csv_line`` and its five parsed fact columns."""
    parsed_fact = from_csv("value", FACTS_SCHEMA, _BULK_FORMAT).alias("fact")
    lines = spark.read.text(str(path)).select(
        col("value").alias("csv_line"), parsed_fact
    )
    return lines.select("csv_line", "fact.*")


def write_jsonl_records(lines: DataFrame, path: str) -> None:
    """Write archive lines as JSON Lines partitioned by day. Each day's files sort in arrival order."""
    sorted_lines = lines.withColumnRenamed("arrival_day", "day").orderBy(
        "day", "file_name", "seq"
    )
    sorted_lines.select("day", "line").write.partitionBy("day").text(str(path))
