"""Batch text records into upload payloads and parse payloads into readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from roadpulse.functions import parsing
from roadpulse.functions.sql import struct
from roadpulse.operators.frames import with_sql_columns, summarize
from roadpulse.operators.series import Series
from roadpulse.schemas import POSITION, SENSORS, UPLOAD_KEY

RECORDS_PER_PAYLOAD = 10

# A record's comma-separated fields, in order, mapped to their parsers.
RECORD_FIELDS = {
    "date_time": parsing.parse_satellite_time,
    **dict.fromkeys(SENSORS, parsing.parse_sensor),
    **dict.fromkeys(POSITION, parsing.parse_coordinate),
}

# Sentinel ``record_no`` for a payload that cannot be parsed.
PAYLOAD_ERROR_RECORD_NO = -1

_IS_PARSEABLE = f"(record_no <> {PAYLOAD_ERROR_RECORD_NO} AND size(split(record, ',')) = {len(RECORD_FIELDS)})"


def parse_queue_lines(lines_df: DataFrame) -> DataFrame:
    """Trim queue lines into records. Blank lines are dropped; malformed ones are kept for upload."""
    records_df = lines_df.selectExpr(
        "line_id", "device_id", f"{parsing.trim_whitespace('line')} AS record"
    )
    return records_df.filter("record <> ''")


def batch_payloads(
    records_df: DataFrame, order: Sequence[str], batch_size: int = RECORDS_PER_PAYLOAD
) -> DataFrame:
    """Batch each device's records, oldest first, into payloads of up to ``batch_size`` records.

    ``batch_no`` starts at 0. As on the device, a payload is formatted as a JSON array without
    escaping. It is not always parseable, so ``contents`` lists its records with their ``order``
    columns.
    """
    if batch_size < 1:
        raise ValueError("A payload must hold at least one record")
    numbered_df = Series.of(records_df, ["device_id"], order).numbered(
        records_df, "place"
    )
    batches_df = summarize(
        with_sql_columns(numbered_df, batch_no=f"(place - 1) div {batch_size}"),
        ["device_id", "batch_no"],
        contents=f"sort_array(collect_list({struct([*order, 'record'])}))",
    )
    return with_sql_columns(
        batches_df,
        record_count="size(contents)",
        payload="""concat('["', array_join(contents.record, '","'), '"]')""",
    )


def unpack_messages(messages_df: DataFrame) -> DataFrame:
    """Deduplicate messages and explode each payload into ``record_no`` and ``record`` rows.

    A payload that is not a strict JSON array of strings produces one row, numbered
    ``PAYLOAD_ERROR_RECORD_NO``, with the raw payload as its record. Supports streaming DataFrames.
    """
    return unpack_distinct_messages(messages_df.distinct())


def unpack_distinct_messages(messages_df: DataFrame) -> DataFrame:
    """Explode already deduplicated messages into records. See ``unpack_messages``."""
    parsed_df = with_sql_columns(
        messages_df, strings=parsing.parse_string_array("payload")
    ).selectExpr(
        "message_id",
        "device_id",
        "received_at",
        "strings IS NULL AS unreadable",
        "coalesce(strings, array(payload)) AS strings",
    )
    exploded_df = parsed_df.selectExpr("*", "posexplode(strings) AS (place, record)")
    return exploded_df.selectExpr(
        "message_id",
        f"IF(unreadable, {PAYLOAD_ERROR_RECORD_NO}, place) AS record_no",
        "device_id",
        "received_at",
        "record",
    )


def decode_records(records_df: DataFrame) -> DataFrame:
    """Parse each ``record`` into typed columns. Uptime timestamps and malformed fields become null."""
    field_exprs = {
        name: parser(f"get(_fields, {index})")
        for index, (name, parser) in enumerate(RECORD_FIELDS.items())
    }
    return with_sql_columns(
        with_sql_columns(records_df, _fields="split(record, ',')"), **field_exprs
    ).drop("_fields")


def parse_uploaded_readings(unpacked_df: DataFrame) -> DataFrame:
    """Parse the unpacked records that have seven fields into typed, unvalidated readings."""
    return decode_records(unpacked_df.filter(_IS_PARSEABLE)).drop("record")


def get_unparseable_uploads(unpacked_df: DataFrame) -> DataFrame:
    """Return the payloads and records that cannot be parsed, with the reason and raw text."""
    return unpacked_df.filter(f"NOT {_IS_PARSEABLE}").selectExpr(
        *UPLOAD_KEY,
        "device_id",
        f"IF(record_no = {PAYLOAD_ERROR_RECORD_NO}, 'bad_payload', 'bad_record') AS reason",
        "record AS raw_text",
    )
