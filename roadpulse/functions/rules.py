"""Validation rules and rejection messages for sensor readings."""

from dataclasses import asdict, dataclass

from roadpulse.functions.sql import all_of, any_of, comma_separated, all_not_null, quote
from roadpulse.schemas import POSITION, READING_FIELDS

Range = tuple[float, float]

# Audit reasons are persisted and read by other tools, so their wording must not change.
MISSING_LABEL = "Campo obrigatório ausente"
RANGE_LABELS = {
    "rpm": "RPM fora da faixa",
    "speed": "Velocidade fora da faixa",
    "coolant_temp": "Temperatura do motor fora da faixa",
    "engine_load": "Carga do motor fora da faixa",
    "latitude": "Latitude inválida",
    "longitude": "Longitude inválida",
}
DUPLICATE_REASON = "Registro duplicado"
REASON_SEPARATOR = "; "

IS_ACCEPTED = "invalid_reason IS NULL"
IS_REJECTED = "invalid_reason IS NOT NULL"
IS_DUPLICATE = f"invalid_reason = {quote(DUPLICATE_REASON)}"
IS_INVALID = f"invalid_reason <> {quote(DUPLICATE_REASON)}"


@dataclass(frozen=True)
class SensorLimits:
    """Inclusive minimum and maximum plausible values for each measurement."""

    rpm: Range = (0, 9000)
    speed: Range = (0, 250)
    coolant_temp: Range = (-40, 140)
    engine_load: Range = (0, 100)
    latitude: Range = (-90, 90)
    longitude: Range = (-180, 180)

    def __post_init__(self) -> None:
        for field, (low, high) in self.ranges().items():
            if not -float("inf") < low <= high < float("inf"):
                raise ValueError(f"{low}..{high} is not a usable range for {field}")

    def ranges(self) -> dict[str, Range]:
        """Return the ranges keyed by column name, in the order that errors are reported."""
        return asdict(self)


DEFAULT_LIMITS = SensorLimits()
# Covers the full output range of the frame decoder.
DECODER_LIMITS = SensorLimits(rpm=(0, 16383), speed=(0, 255), coolant_temp=(-40, 215))


def is_missing(field: str) -> str:
    """Check whether a field is null or NaN. An empty string does not count as missing."""
    return (
        f"({field} IS NULL OR isnan({field}))"
        if field in POSITION
        else f"{field} IS NULL"
    )


def is_valid_reading(limits: SensorLimits) -> str:
    """Build a validity predicate that can be pushed down to Parquet and JDBC scans."""
    range_checks = [
        f"{f} >= {low} AND {f} <= {high}" for f, (low, high) in limits.ranges().items()
    ]
    return all_of([all_not_null(READING_FIELDS), *range_checks])


def missing_field_errors() -> str:
    """Concatenate one error message per missing field; empty if there are none."""
    return _joined(
        [
            f"IF({is_missing(f)}, {quote(f'{MISSING_LABEL}: {f}')}, NULL)"
            for f in READING_FIELDS
        ]
    )


def range_errors(limits: SensorLimits) -> str:
    """Concatenate one error message per out-of-range value; empty if there are none."""
    return _joined(
        [
            f"IF({f} NOT BETWEEN {low} AND {high}, '{RANGE_LABELS[f]}: ' || string({f}), NULL)"
            for f, (low, high) in limits.ranges().items()
        ]
    )


def invalid_reason(limits: SensorLimits) -> str:
    """Return the rejection reason, or null if the reading is valid.

    Range errors are only reported if no field is missing.
    """
    return (
        f"CASE WHEN {is_valid_reading(limits)} THEN NULL"
        f" WHEN {any_of(map(is_missing, READING_FIELDS))} THEN {missing_field_errors()}"
        f" ELSE {range_errors(limits)} END"
    )


def _joined(messages: list[str]) -> str:
    return f"concat_ws({quote(REASON_SEPARATOR)}, {comma_separated(messages)})"
