"""Merge uploads and exported corrections with the stored readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.rules import (
    DEFAULT_LIMITS,
    IS_INVALID,
    IS_ACCEPTED,
    SensorLimits,
    is_valid_reading,
)
from roadpulse.functions.sql import all_of, struct
from roadpulse.operators.cleaning import validate_new_readings
from roadpulse.operators.frames import (
    with_sql_columns,
    get_last_n_per_key,
    replace_nan_with_null,
)
from roadpulse.schemas import READING_VALUES, UPLOAD_KEY


def classify_uploads(
    uploads_df: DataFrame, stored_df: DataFrame, limits: SensorLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Label each uploaded reading with an ``outcome``: invalid, stored, repeat or inserted.

    For a reading that is already in the table, ``stored_id`` is the lowest matching id.
    """
    # Only stored readings from the same dates can match. Distinct dates are few enough to broadcast.
    upload_dates_df = uploads_df.selectExpr("date(date_time) AS day").distinct()
    candidates_df = stored_df.filter(is_valid_reading(limits)).join(
        F.broadcast(upload_dates_df), F.expr("date(date_time) = day"), "left_semi"
    )
    classified_df = with_sql_columns(
        validate_new_readings(uploads_df, candidates_df, limits, ["id", *UPLOAD_KEY]),
        outcome=(
            f"CASE WHEN {IS_ACCEPTED} THEN 'inserted' WHEN {IS_INVALID} THEN 'invalid'"
            " WHEN original.is_new THEN 'repeat' ELSE 'stored' END"
        ),
    )
    stored_id_expr = "IF(outcome = 'stored', original.id, NULL)"
    return with_sql_columns(classified_df, stored_id=stored_id_expr).drop(
        "id", "original"
    )


def upsert_readings(stored_df: DataFrame, corrections_df: DataFrame) -> DataFrame:
    """Upsert corrections by id, adding ``action``: inserted, updated or unchanged.

    Corrections are deduplicated by id, keeping the highest ``line_id``. A correction overwrites
    all nine values, including with nulls, and leaves ``is_valid`` unchanged.
    """
    values_struct = struct(READING_VALUES)
    target_df = replace_nan_with_null(stored_df).selectExpr(
        "id", f"{values_struct} AS was", "is_valid"
    )
    updates_df = get_last_n_per_key(corrections_df, ["id"], ["line_id"], 1).selectExpr(
        "id", f"{values_struct} AS fixed"
    )
    is_unchanged = all_of(f"was.{name} <=> fixed.{name}" for name in READING_VALUES)
    merged_df = with_sql_columns(
        target_df.join(updates_df, "id", "full"),
        reading="coalesce(fixed, was)",
        action=(
            "CASE WHEN was IS NULL THEN 'inserted'"
            f" WHEN fixed IS NULL OR {is_unchanged} THEN 'unchanged' ELSE 'updated' END"
        ),
    )
    return merged_df.select("id", "reading.*", "is_valid", "action")
