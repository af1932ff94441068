"""Validation and deduplication of readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.rules import (
    DEFAULT_LIMITS,
    DUPLICATE_REASON,
    IS_DUPLICATE,
    IS_INVALID,
    IS_ACCEPTED,
    IS_REJECTED,
    SensorLimits,
    invalid_reason,
    is_valid_reading,
)
from roadpulse.functions.sql import comma_separated, quote, struct
from roadpulse.operators.frames import (
    with_sql_columns,
    get_last_n_per_key,
    summarize,
    replace_nan_with_null,
)
from roadpulse.operators.series import Series
from roadpulse.schemas import READING_COLUMNS, READING_FIELDS, READING_VALUES
from roadpulse.sources.workspace import materialize

# Metrics reported by a cleaning run, as aggregates over validated readings.
CLEANING_COUNTS = {
    "loaded": "count(*)",
    "invalid": f"count_if({IS_INVALID})",
    "duplicates": f"count_if({IS_DUPLICATE})",
    "removed": "count(invalid_reason)",
}

_ROW_HASH = f"xxhash64({comma_separated(READING_FIELDS)})"
# Size of the bitmap filter of repeated row hashes in 64-bit words, independent of table size.
_FILTER_WORDS = 1 << 18


def validate(readings: DataFrame, limits: SensorLimits = DEFAULT_LIMITS) -> DataFrame:
    """Add ``invalid_reason``: missing fields, otherwise values out of range, otherwise null."""
    return with_sql_columns(readings, invalid_reason=invalid_reason(limits))


def validate_and_flag_duplicates(
    readings: DataFrame,
    limits: SensorLimits = DEFAULT_LIMITS,
    order: Sequence[str] = ("id",),
) -> DataFrame:
    """Validate readings and flag all but the first of identical valid readings as duplicates.

    Adds ``invalid_reason``, null for an accepted row, and ``original``, the ``order`` columns of
    the first identical row. Identical invalid rows are all marked invalid, never duplicate.
    """
    sort_key = struct(order)
    duplicate_groups = Series.of(readings, READING_FIELDS, order)
    duplicate_reason = f"IF({sort_key} > original, {quote(DUPLICATE_REASON)}, NULL)"
    return with_sql_columns(
        duplicate_groups.running(readings, original=("min", sort_key)),
        invalid_reason=f"coalesce({invalid_reason(limits)}, {duplicate_reason})",
    )


def validate_table(
    readings: DataFrame, limits: SensorLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Add ``invalid_reason`` like ``validate_and_flag_duplicates``, but shuffle fewer rows.

    Only row hashes are shuffled at first, and each repeated hash sets a bit in a broadcast filter.
    A row whose bit is unset is unique and is validated without a shuffle. The rest are compared
    field by field, so false positives never change the result. ``readings`` is scanned several
    times and should be materialized.
    """
    word_index = f"pmod(shiftright(_fingerprint, 6), {_FILTER_WORDS})"
    bit_mask = "shiftleft(1L, int(_fingerprint & 63))"
    hashed_df = with_sql_columns(readings, _fingerprint=_ROW_HASH)
    repeated_hashes = summarize(hashed_df, ["_fingerprint"], copies="count(*)").filter(
        "copies > 1"
    )
    bitmap_df = materialize(
        summarize(
            with_sql_columns(repeated_hashes, _word=word_index),
            ["_word"],
            _bits=f"bit_or({bit_mask})",
        )
    )
    joined_df = with_sql_columns(hashed_df, _word=word_index).join(
        F.broadcast(bitmap_df), "_word", "left"
    )
    is_unique = f"(coalesce(_bits, 0L) & {bit_mask}) = 0"
    unique_df = joined_df.filter(is_unique).select(*readings.columns)
    candidates_df = materialize(
        joined_df.filter(f"NOT {is_unique}").select(*readings.columns)
    )
    return validate(unique_df, limits).unionByName(
        validate_and_flag_duplicates(candidates_df, limits).drop("original")
    )


def validate_new_readings(
    new_df: DataFrame,
    existing_df: DataFrame,
    limits: SensorLimits = DEFAULT_LIMITS,
    order: Sequence[str] = ("id",),
) -> DataFrame:
    """Validate new readings, flagging duplicates both within them and against ``existing_df``.

    ``original.is_new`` indicates whether the first identical row is new or already exists.
    """
    history_df = existing_df.selectExpr("id", *READING_FIELDS, "false AS is_new")
    combined_df = with_sql_columns(new_df, is_new="true").unionByName(
        history_df, allowMissingColumns=True
    )
    return (
        validate_and_flag_duplicates(combined_df, limits, ["is_new", *order])
        .filter("is_new")
        .drop("is_new")
    )


def get_clean_readings(
    readings: DataFrame, limits: SensorLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the required fields and ``id`` of valid, deduplicated readings. Works on streams."""
    return summarize(
        readings.filter(is_valid_reading(limits)), READING_FIELDS, id="min(id)"
    )


def build_audit_rows(validated_df: DataFrame) -> DataFrame:
    """Convert invalid and duplicate rows to audit rows, with ``removed_at`` set to now."""
    rejected_df = replace_nan_with_null(validated_df.filter(IS_REJECTED))
    return with_sql_columns(
        rejected_df, original_id="id", removed_at="localtimestamp()"
    )


def with_duplicate_links(validated_df: DataFrame) -> DataFrame:
    """Add ``duplicate_of``: for a duplicate, the id of the accepted row that it repeats."""
    return with_sql_columns(
        validated_df, duplicate_of=f"IF({IS_DUPLICATE}, original.id, NULL)"
    )


def union_clean_and_audit(clean_df: DataFrame, audit_df: DataFrame) -> DataFrame:
    """Union a clean table with its audit table, using the original reading id as ``id``."""
    return clean_df.unionByName(
        with_sql_columns(audit_df, id="original_id"), allowMissingColumns=True
    )


def remove_by_id(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop the rows listed in ``ids``, whose only column is the join key into ``rows``."""
    return rows.join(ids.distinct(), ids.columns, "left_anti")


def get_restorable_readings(
    audit_df: DataFrame, readings: DataFrame, limits: SensorLimits
) -> DataFrame:
    """Return audited readings that pass ``limits`` and would not duplicate an id or a reading."""
    candidates_df = (
        get_last_n_per_key(audit_df, ["original_id"], ["id"], 1)
        .selectExpr("original_id AS id", *READING_VALUES)
        .filter(is_valid_reading(limits))
        .join(readings.select("id"), "id", "left_anti")
    )
    deduped_df = summarize(
        candidates_df, READING_FIELDS, reading=f"min({struct(READING_COLUMNS)})"
    )
    existing_df = (
        readings.filter(is_valid_reading(limits)).select(*READING_FIELDS).distinct()
    )
    return deduped_df.join(existing_df, list(READING_FIELDS), "left_anti").select(
        "reading.*"
    )


def refresh_flags(
    readings: DataFrame, limits: SensorLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Set ``is_valid`` to whether cleaning accepts the row; ``was_valid`` holds the old flag."""
    validated_df = validate_and_flag_duplicates(
        readings.withColumnRenamed("is_valid", "was_valid"), limits
    )
    return with_sql_columns(
        validated_df, is_valid=IS_ACCEPTED, changed=f"NOT was_valid <=> ({IS_ACCEPTED})"
    )
