"""Helpers for running this package's NumPy code inside Spark tasks."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fleettrail.llm.text import Texts
from fleettrail.runtime.library import distribute_library

type Columns = Mapping[str, np.ndarray | pa.Array]

# Small enough for the arrays derived from one block to fit in the CPU cache.
BLOCK_BYTES = 1 << 20

_ROW_BATCH_SIZE = 256


def with_text_columns(
    docs: DataFrame,
    compute: Callable[[Texts], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to blocks of whole texts.

    Only ``text`` is sent to the Python workers, with nulls treated as empty. Existing columns with the
    same names are replaced.
    """
    distribute_library(docs.sparkSession)
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    @arrow_udf(struct_type)
    def compute_text_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in Texts.of(batch).blocks(block_bytes):
                columns = compute(texts)
                values = [columns[name] for name in struct_type.names]
                yield pa.StructArray.from_arrays(values, struct_type.names).cast(
                    arrow_type
                )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return with_fields(
        docs,
        compute_text_columns.asNondeterministic()(utf8_bytes("text")),
        struct_type.names,
    )


def with_fields(df: DataFrame, struct: Column, names: list[str]) -> DataFrame:
    """Add struct fields as top-level columns, replacing existing columns with the same names."""
    temp_column = unique_column_name(df, "fields")
    fields = {name: col(temp_column)[name] for name in names}
    return df.withColumn(temp_column, struct).withColumns(fields).drop(temp_column)


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts for per-record writes or seeks, converting a small slice at a time."""
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            yield from batch[start : start + _ROW_BATCH_SIZE].to_pylist()


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while (base_name := f"_{base_name}") in existing_names:
        pass
    return base_name


def utf8_bytes(name: str) -> Column:
    """Cast a text column to binary, replacing nulls with empty bytes."""
    return coalesce(col(name).cast("binary"), lit(b""))
