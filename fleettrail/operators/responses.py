"""Classify the vehicle service's HTTP responses and split them into records."""

import codecs

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    lower,
    posexplode,
    when,
)

from fleettrail.functions.json_text import (
    array_elements,
    array_length,
    is_json,
    utf8_text,
)
from fleettrail.operators.frames import get_shuffle_partitions

OK = "ok"
NO_RECORDS = "no_records"
URL_ERROR = "url_error"
HTTP_ERROR = "http_error"
OTHER_ERROR = "other_error"
FAILURES = (URL_ERROR, HTTP_ERROR, OTHER_ERROR)
OUTCOMES = (OK, NO_RECORDS, *FAILURES)

# Python accepts these codecs for decoding, but they are not character sets.
_NON_CHARSET_CODECS = (
    "charmap",
    "idna",
    "punycode",
    "raw-unicode-escape",
    "undefined",
    "unicode-escape",
)
_RECORDS_PER_BLOCK = 64


def classify_responses(
    responses: DataFrame, include_elements: bool = False
) -> DataFrame:
    """Replace ``body`` with its decoded ``content``, and add ``outcome`` and the number of ``records``.

    A connection failure is a ``url_error``, a status outside 200..299 is an ``http_error``, and a
    body that does not decode to a single JSON value is an ``other_error``. Only a non-empty array
    is ``ok``. With ``include_elements``, the same parse also returns the records as ``elements``.
    """
    status = col("http_status")
    content = col("content")
    record_count = col("records")
    succeeded = status.between(200, 299)
    outcome = (
        when(status.isNull(), URL_ERROR)
        .when(~succeeded, HTTP_ERROR)
        .when(record_count > 0, OK)
        .when(is_json(content), NO_RECORDS)
        .otherwise(OTHER_ERROR)
    )
    decoded_df = responses.withColumn(
        "content", _decode(when(succeeded, col("body")), col("charset"))
    )
    if include_elements:
        decoded_df = decoded_df.withColumn("elements", array_elements(content))
    length = array_size("elements") if include_elements else array_length(content)
    counted_df = decoded_df.withColumn(
        "records", coalesce(length, lit(0)).cast("bigint")
    )
    return counted_df.withColumn("outcome", outcome).drop("body")


def explode_records(documents: DataFrame) -> DataFrame:
    """Explode ``content`` into one row per array element, with a 0-based ``element_no`` and ``payload``.

    Nulls and unknown keys are preserved. A document that is not a well-formed array yields no rows,
    even if it has a valid prefix. The records of a large document are distributed across partitions.
    """
    elements = posexplode(array_elements(col("content"))).alias("element_no", "payload")
    document_columns = [name for name in documents.columns if name != "content"]
    block_id = expr(f"element_no div {_RECORDS_PER_BLOCK}")
    records = documents.select(*document_columns, elements)
    return records.repartition(
        get_shuffle_partitions(documents.sparkSession), *document_columns, block_id
    )


def publish_counts(roster: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count roster entries, responses, failed responses and published messages per roster ID."""
    roster_counts = roster.groupBy("requested_id").agg(count("*").alias("listed"))
    response_counts = outcomes.groupBy("requested_id").agg(
        count("*").alias("responses"),
        count_if(col("outcome").isin(*FAILURES)).alias("failed"),
        F.sum("records").alias("records"),
    )
    counts = roster_counts.join(response_counts, "requested_id", "left").fillna(0)
    return counts.withColumn("published", col("listed") * col("records")).drop(
        "records"
    )


def _decode(body: Column, charset: Column) -> Column:
    """Decode the body to a string, or null on failure. Only non-UTF-8 bodies are sent to the Python UDF.

    Spark's built-in ``decode`` supports few charsets and fails the whole job on one invalid byte.
    """

    def transcode(data: bytes | None, encoding: str | None) -> bytes | None:
        try:
            if data is None or codecs.lookup(encoding).name in _NON_CHARSET_CODECS:
                return None
            return data.decode(encoding).encode()
        except (LookupError, ValueError):
            return None

    @arrow_udf("binary")
    def to_utf8(bodies: pa.Array, charsets: pa.Array) -> pa.Array:
        return pa.array(
            map(transcode, bodies.to_pylist(), charsets.to_pylist()), pa.binary()
        )

    is_non_utf8 = ~lower(coalesce(charset, lit(""))).isin("", "utf-8")
    return utf8_text(
        when(is_non_utf8, to_utf8(when(is_non_utf8, body), charset)).otherwise(body)
    )
