"""JDBC sink that loads each batch atomically into a relational fact table."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from fleettrail.runtime.scratch import materialize_table
from fleettrail.schemas import FACT_COLUMNS

_LABEL_TYPE = "label VARCHAR(200)"


class DatabaseTable:
    """An existing table whose five columns match ``FACT_COLUMNS`` by position.

    Spark's JDBC writer commits per task, so a failed job would leave a partial batch and a
    retried task would duplicate rows. Tasks therefore write rows with unique IDs to a staging table.
    One transaction then inserts the deduplicated rows and records the label in ``<table>_loads``.

    ``options`` are Spark's JDBC options, such as ``user``, ``password`` and ``numPartitions``.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.table = table
        self._ledger = f"{table}_loads"
        self._options = {
            "url": url,
            "batchsize": "10000",
            "numPartitions": "16",
            "preferTimestampNTZ": "true",
            **(options or {}),
        }

    def has(self, label: str | None) -> bool:
        """Return whether a load with this label has been committed."""
        empty_labels_df = self.spark.range(0).select(lit("").alias("label"))
        self._writer(empty_labels_df, self._ledger).save(
            mode="ignore", createTableColumnTypes=_LABEL_TYPE
        )
        return not self._read(self._ledger).filter(col("label") == label).isEmpty()

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append the rows atomically, skipping the load if ``label`` is already committed."""
        label = label or uuid.uuid4().hex
        if self.has(label):
            return
        row_id = monotonically_increasing_id().alias("row_id")
        staging_df = materialize_table(df.select(row_id, *FACT_COLUMNS))
        staging_table = f"{self.table}_staging_{uuid.uuid4().hex[:12]}"
        self._writer(staging_df.limit(0), staging_table).save()
        try:
            self._writer(staging_df, staging_table).save(mode="append")
            self._publish(staging_table, label)
        finally:
            with self._transaction() as connection:
                connection.createStatement().executeUpdate(
                    f"DROP TABLE {staging_table}"
                )

    def read(self) -> DataFrame:
        """Read the table. Set JDBC partitioning ``options`` to read a large table in parallel."""
        return self._read(self.table).toDF(*FACT_COLUMNS)

    def _publish(self, staging_table: str, label: str) -> None:
        columns = ", ".join(
            self._dialect().quoteIdentifier(name) for name in FACT_COLUMNS
        )
        dedup_query = (
            f"SELECT {columns} FROM (SELECT DISTINCT * FROM {staging_table}) numbered"
        )
        with self._transaction() as connection:
            connection.createStatement().executeUpdate(
                f"INSERT INTO {self.table} {dedup_query}"
            )
            label_statement = connection.prepareStatement(
                f"INSERT INTO {self._ledger} VALUES (?)"
            )
            label_statement.setString(1, label)
            label_statement.executeUpdate()

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        jvm = self.spark._jvm
        options_map = jvm.PythonUtils.toScalaMap(
            {**self._options, "dbtable": self.table}
        )
        jdbc_options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            options_map
        )
        with closing(
            self._dialect().createConnectionFactory(jdbc_options).apply(-1)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def _dialect(self) -> JavaObject:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self._options["url"]
        )

    def _read(self, table: str) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(**self._options, dbtable=table)
            .load()
        )

    def _writer(self, df: DataFrame, table: str) -> DataFrameWriter:
        return df.write.format("jdbc").options(**self._options, dbtable=table)
