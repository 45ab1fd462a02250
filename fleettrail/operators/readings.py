"""Convert readings between three representations: JSON records, raw strings and typed values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least, octet_length, struct, to_json

from fleettrail.functions.clock import add_seconds, parse_service_date
from fleettrail.functions.json_text import is_blank, object_fields, utf8_text
from fleettrail.functions.numbers import parse_id, parse_number
from fleettrail.schemas import MEASUREMENTS, RECORD_KEYS


def coerce_measurements(raw_df: DataFrame) -> DataFrame:
    """Parse the six measurement strings as numbers. An invalid value nulls only its own field."""
    parsed_columns = {
        name: _isolate_codegen(parse_number(col(name))) for name in MEASUREMENTS
    }
    return raw_df.withColumns(parsed_columns).withColumnsRenamed(MEASUREMENTS)


def add_timestamp(readings: DataFrame) -> DataFrame:
    """Add ``service_date`` and ``tstamp`` (the service date plus ``act_time`` seconds)."""
    dated_df = readings.withColumn(
        "service_date", _isolate_codegen(parse_service_date(col("opd_date")))
    )
    return dated_df.withColumn(
        "tstamp", add_seconds(col("service_date"), col("act_time"))
    )


def cast_readings(raw_df: DataFrame) -> DataFrame:
    """Convert raw readings to typed readings. No rows are dropped, and other columns pass through."""
    return add_timestamp(coerce_measurements(raw_df)).withColumnRenamed(
        "event_no_trip", "trip_id"
    )


def decode_records(df: DataFrame, text: Column) -> DataFrame:
    """Parse the JSON record in ``text`` and add its fields as typed columns.

    Text that is not exactly one JSON object is flagged as ``corrupt`` and gets null fields, so it
    is rejected by validation like any other invalid reading without failing the job.
    """
    record = col("_record")
    fields = {key.lower(): record[key] for key in RECORD_KEYS}
    fields["vehicle_id"] = parse_id(record["VEHICLE_ID"])
    fields["event_no_trip"] = parse_id(record["EVENT_NO_TRIP"])
    raw_df = (
        df.withColumn("_text", text)
        .withColumn(
            "_record", object_fields(col("_text"), RECORD_KEYS, verbatim=["OPD_DATE"])
        )
        .withColumns({"corrupt": record.isNull(), **fields})
        .drop("_text", "_record")
    )
    return cast_readings(raw_df)


def has_payload() -> Column:
    """Check for a non-empty payload. Empty topic messages contain no reading and are skipped."""
    return octet_length("payload") > 0


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode non-empty messages into typed readings and drop ``payload``."""
    return decode_records(
        messages.filter(has_payload()), utf8_text(col("payload"))
    ).drop("payload")


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop blank archive lines. Every remaining line counts as a record."""
    return lines.filter(~is_blank(col("line")))


def decode_lines(lines: DataFrame) -> DataFrame:
    """Decode archive records into typed readings, keeping the original ``line``."""
    return decode_records(drop_blank_lines(lines), utf8_text(col("line")))


def encode_readings(raw_df: DataFrame) -> DataFrame:
    """Serialize each raw reading to single-line JSON in ``payload``, including null fields."""
    record = struct(*[col(key.lower()).alias(key) for key in RECORD_KEYS])
    return raw_df.withColumn("payload", to_json(record, {"ignoreNullFields": "false"}))


def _isolate_codegen(value: Column) -> Column:
    """Return the same value, repeated so that subexpression elimination generates a separate method for it.

    With all parsers in one method, the JVM spends seconds recompiling it for each new kind of
    malformed input. Separate methods make parsing two to three times as fast on a cold JVM.
    """
    return least(value, value)
