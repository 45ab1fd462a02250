"""Helpers for reading corpus tables, materializing intermediate results and assigning row keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, md5, monotonically_increasing_id

from fleettrail.llm.tasks import unique_column_name, utf8_bytes
from fleettrail.runtime.scratch import materialize, create_scratch_folder
from fleettrail.sources.dataset import table_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``benchmark``, ``labels`` or ``pages`` table in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared scratch folder and let Spark clean up its shuffle files.

    Corpus-sized shuffle files would otherwise remain until garbage collection. Aggregates are also
    materialized before being joined back, since Spark can only then split a skewed join on a hot key.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'phase')}/rows"
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return spark.read.schema(df.schema).parquet(path)


def with_row_key(
    df: DataFrame, id_column: str, content_column: str
) -> tuple[DataFrame, str]:
    """Add a unique, stable bigint key that increases with the id. Return the DataFrame and the key's name.

    Null ids sort last. Rows with the same id are ordered by the MD5 of their content, then by input order.
    If a scan finds the ids unique and non-null, they are used as the key and nothing is materialized.
    """
    key_column = unique_column_name(df, "row_key")
    id_counts = df.groupBy(col(id_column).alias("id")).count()
    if not id_counts.filter("id IS NULL OR count > 1").count():
        return df.withColumn(key_column, col(id_column).cast("bigint")), key_column
    indexed_df = materialize(df.withColumn(key_column, monotonically_increasing_id()))
    sorted_df = indexed_df.orderBy(
        asc_nulls_last(id_column), md5(utf8_bytes(content_column)), key_column
    )
    return (
        materialize(sorted_df.withColumn(key_column, monotonically_increasing_id())),
        key_column,
    )
