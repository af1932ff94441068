"""Helpers for building small test inputs. All ids, positions and malformed lines are synthetic."""

import tracemalloc
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BASE_TIME = datetime(2025, 3, 3)


def at_minute(minutes: float) -> datetime:
    return BASE_TIME + timedelta(minutes=minutes)


def reading(id: int, **overrides: object) -> dict:
    """Build a valid reading, by default timestamped ``id % 100_000`` minutes after ``BASE_TIME``."""
    return {
        "id": id,
        "device_id": "van",
        "date_time": at_minute(id % 100_000),
        "rpm": 2000,
        "speed": 60,
        "coolant_temp": 90,
        "engine_load": 40,
        "latitude": -23.5,
        "longitude": -46.6,
        "received_at": at_minute(id % 100_000 + 1),
        "is_valid": True,
        **overrides,
    }


def make_event(
    seq: int, uptime_ms: int, content: bytes | str | int, **overrides: object
) -> dict:
    """Build a log event: a CAN frame for bytes, a modem line for str, a voltage sample for int."""
    fields_by_type = {
        bytes: {"kind": "can", "can_id": 2024, "payload": content},
        str: {"kind": "gnss", "line": content},
        int: {"kind": "power", "adc": content},
    }
    boot_key = {"device_id": "van", "boot_id": 1}
    return {
        **boot_key,
        "seq": seq,
        "uptime_ms": uptime_ms,
        **fields_by_type[type(content)],
        **overrides,
    }


def make_arrow_table(rows: Iterable[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, rows: Iterable[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def append_parquet(
    directory: Path, rows: Iterable[dict] | pa.Table, schema: str | None = None
) -> str:
    """Write the rows to a new Parquet file in ``directory`` and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    table = make_arrow_table(rows, schema) if schema else rows
    pq.write_table(table, directory / f"given-{len(list(directory.iterdir()))}.parquet")
    return str(directory)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as scalars for a single column."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def measure_peak_memory_mb(func: Callable[[], object]) -> float:
    """Return the peak memory, in MB, allocated by Python and NumPy while running ``func``."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


class Stopped(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def stopping_at(target: object, name: str, call: int = 1) -> Iterator[None]:
    """Patch a function to raise ``Stopped`` on its ``call``-th call, and expect the block to fail."""
    original: Callable = getattr(target, name)
    calls = []

    def fail_on_nth_call(*args: object, **kwargs: object) -> object:
        calls.append(args)
        if len(calls) == call:
            raise Stopped("Stopped on purpose")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(target, name, fail_on_nth_call)
        with pytest.raises(Exception, match="Stopped on purpose"):
            yield
