"""SQL expressions for decoding raw device events: CAN frames, modem lines and voltage samples."""

from roadpulse.functions.parsing import trim_whitespace
from roadpulse.functions.sql import quote

# OBD-II: the CAN ID of engine responses, and each sensor's parameter ID (PID) with its decoding
# formula over the data bytes A and B.
ENGINE_REPLY_ID = 0x7E8
OBD_PARAMETERS = {
    "rpm": (0x0C, "(256 * {A} + {B}) div 4"),
    "speed": (0x0D, "{A}"),
    "coolant_temp": (0x05, "{A} - 40"),
    "engine_load": (0x04, "(100 * {A}) div 255"),
}

# Prefix and zero-based field indices of the modem's GNSS report.
GNSS_PREFIX = "+CGNSINF:"
GNSS_FIELDS = {"fix": 1, "gps_time": 2, "latitude": 3, "longitude": 4}

# Supply voltage is measured by a 10-bit, 3.3 V ADC behind an 11:1 voltage divider.
SUPPLY_VOLTAGE = "(adc * (3.3D / 1023) * 11)"
LOW_VOLTAGE = 11.5

IS_POWER_SAMPLE = "(kind = 'power' AND adc IS NOT NULL)"
IS_POWER_LOW = f"({SUPPLY_VOLTAGE} < {LOW_VOLTAGE})"
IS_ENGINE_FRAME = f"(kind = 'can' AND can_id = {ENGINE_REPLY_ID})"


def frame_byte(index: int) -> str:
    """Extract the unsigned byte at zero-based ``index``; null if the payload is too short."""
    return f"int(conv(hex(substr(payload, {index + 1}, 1)), 16, 10))"


def frame_sensor() -> str:
    """Return the sensor name of an engine frame, or null for any other event.

    As on the device, only the PID byte is used: the length and mode bytes are not validated.
    """
    when_clauses = " ".join(
        f"WHEN X'{pid:02X}' THEN '{sensor}'"
        for sensor, (pid, _) in OBD_PARAMETERS.items()
    )
    return f"IF({IS_ENGINE_FRAME}, CASE substr(payload, 3, 1) {when_clauses} END, NULL)"


def frame_value(sensor: str) -> str:
    """Decode the frame's value for ``sensor``; null if the payload is too short."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN int({formula.format(A=frame_byte(3), B=frame_byte(4))})"
        for name, (_, formula) in OBD_PARAMETERS.items()
    )
    return f"CASE {sensor} {when_clauses} END"


def report_fields() -> str:
    """Split a GNSS report into its comma-separated fields; null for any other event."""
    line = trim_whitespace("line")
    body = trim_whitespace(f"substr({line}, {len(GNSS_PREFIX) + 1})")
    fields = f"split({body}, ',', {max(GNSS_FIELDS.values()) + 2})"
    return f"IF(kind = 'gnss' AND startswith({line}, {quote(GNSS_PREFIX)}), {fields}, NULL)"


def report_field(fields: str, name: str) -> str:
    """Extract a GNSS report field as a string; empty if the line has too few fields."""
    return f"coalesce(get({fields}, {GNSS_FIELDS[name]}), '')"


def report_has_fix(fields: str) -> str:
    """Check whether a GNSS report indicates a satellite fix."""
    return f"({report_field(fields, 'fix')} = '1')"
