"""Text file I/O: read CSV exports and write device record lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roadpulse import schemas
from roadpulse.functions.sql import comma_separated
from roadpulse.operators.numbering import with_increasing_ids
from roadpulse.sources.folders import Folder
from roadpulse.sources.tables import Table


def read_dump_lines(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Read export lines with their ``line_id`` and ``file_name`` from one of three layouts.

    ``csv`` is a directory of raw exports, ``listing`` is the output of ``write_listing``,
    and ``table`` is a Parquet table of lines.
    """
    readers = {
        "csv": _read_exports,
        "listing": _read_listing,
        "table": _read_line_table,
    }
    if layout not in readers:
        raise ValueError(f"Unknown layout {layout!r}; use one of {', '.join(readers)}")
    return readers[layout](spark, path)


def write_listing(lines_df: DataFrame, path: str) -> None:
    """Write export lines as tab-separated text, preserving each line's id and file name."""
    lines_df.selectExpr(
        _build_tsv_line_expr(["string(line_id)", "file_name", "line"])
    ).write.text(path)


def write_record_lines(
    records_df: DataFrame,
    order_by: Sequence[str],
    path: str,
    folder_per_device: bool = False,
) -> None:
    """Write text files that list each device's records in order when read in file name order.

    Each line is prefixed with its device id and a tab. With ``folder_per_device``, the output is
    partitioned by device and the lines are unprefixed, as on the device's storage card. That
    creates at least one file per device, so it is only suitable for a small number of devices.
    """
    sort_cols = ["device_id", *order_by]
    sorted_df = records_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    if folder_per_device:
        writer = sorted_df.select("device_id", "record").write.partitionBy("device_id")
    else:
        writer = sorted_df.selectExpr(
            _build_tsv_line_expr(["device_id", "record"])
        ).write
    with Folder(records_df.sparkSession, path).replacing() as staging_dir:
        writer.text(staging_dir.path)


def _build_tsv_line_expr(fields: Sequence[str]) -> str:
    """Build the SQL for a TSV line, percent-encoding tabs, line feeds and percent signs."""
    escaped_fields = (
        rf"replace(replace(replace({field}, '%', '%25'), '\n', '%0A'), '\t', '%09')"
        for field in fields
    )
    return rf"concat_ws('\t', {comma_separated(escaped_fields)})"


def _build_unescape_expr(field: str) -> str:
    return rf"replace(replace(replace({field}, '%09', '\t'), '%0A', '\n'), '%25', '%')"


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text split on line feeds only, leaving carriage returns for the parser to handle."""
    return spark.read.schema("value string").text(path, lineSep="\n")


def _read_exports(spark: SparkSession, path: str) -> DataFrame:
    lines_df = _read_text(spark, path).selectExpr(
        "_metadata.file_name",
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS place",
        "value AS line",
    )
    numbered_df = with_increasing_ids(
        lines_df, "line_id", ["file_path", "file_block_start", "place"], 0
    )
    return numbered_df.select("line_id", "file_name", "line")


def _read_listing(spark: SparkSession, path: str) -> DataFrame:
    return (
        _read_text(spark, path)
        .selectExpr(r"split(value, '\t') AS entry")
        .selectExpr(
            "bigint(entry[0]) AS line_id",
            f"{_build_unescape_expr('entry[1]')} AS file_name",
            f"{_build_unescape_expr('entry[2]')} AS line",
        )
    )


def _read_line_table(spark: SparkSession, path: str) -> DataFrame:
    return Table(spark, path, schemas.DUMP_LINES_SCHEMA).read()
