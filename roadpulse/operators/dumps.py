"""Parse CSV export lines into typed readings."""

from pyspark.sql import DataFrame

from roadpulse.functions import parsing
from roadpulse.functions.sql import quote
from roadpulse.operators.frames import with_sql_columns
from roadpulse.schemas import POSITION, SENSORS

# The export's unquoted columns in file order, mapped to their parsers. The CSV header names the
# second column vehicle_id.
DUMP_FIELDS = {
    "id": parsing.parse_id,
    "device_id": lambda text: f"nullif({text}, '')",
    "date_time": parsing.parse_time,
    **dict.fromkeys(SENSORS, parsing.parse_sensor),
    **dict.fromkeys(POSITION, parsing.parse_coordinate),
    "received_at": parsing.parse_time,
}
HEADER_PREFIX = "id,"


def parse_dump(lines: DataFrame) -> DataFrame:
    """Parse each non-empty, non-header line into typed values and parse error flags.

    A line is ``malformed``, and all its values null, unless it has ten fields and a parseable id.
    In other lines an unparseable field becomes null; ``bad_date_time`` flags this for the
    reading's timestamp, and ``bad_time`` for either timestamp.
    """
    data_lines = with_sql_columns(lines, text=r"trim(TRAILING '\r' FROM line)").filter(
        f"text <> '' AND NOT startswith(text, {quote(HEADER_PREFIX)})"
    )
    split_df = with_sql_columns(
        with_sql_columns(data_lines, fields="split(text, ',')"),
        malformed=f"size(fields) <> {len(DUMP_FIELDS)} OR {parsing.parse_id('fields[0]')} IS NULL",
    )
    raw_exprs = {
        name: f"get(fields, {index})" for index, name in enumerate(DUMP_FIELDS)
    }
    typed_df = with_sql_columns(
        split_df,
        **{
            name: f"IF(malformed, NULL, {parse(raw_exprs[name])})"
            for name, parse in DUMP_FIELDS.items()
        },
    )

    def parse_failed(name: str) -> str:
        return f"(NOT malformed AND {raw_exprs[name]} <> '' AND {name} IS NULL)"

    return with_sql_columns(
        typed_df,
        bad_date_time=parse_failed("date_time"),
        bad_time=f"{parse_failed('date_time')} OR {parse_failed('received_at')}",
    ).drop("text", "fields")
