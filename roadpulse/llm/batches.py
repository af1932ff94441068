"""Arrow and NumPy idioms for the functions that run inside tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 1 << 21
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches whose text ``column`` has about ``max_bytes`` plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        cuts = find_run_starts((np.cumsum(sizes) - sizes) // max_bytes).tolist()
        for start, stop in pairwise([*cuts, batch.num_rows]):
            yield batch.slice(start, stop - start)


def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """The rows one by one. Lists of integers become NumPy arrays, and the rest Python objects."""

    def values(column: pa.Array) -> Iterator:
        if pa.types.is_list(column.type) and pa.types.is_integer(
            column.type.value_type
        ):
            return (cell.values.to_numpy() for cell in column)
        return (cell.as_py() for cell in column)

    for batch in batches:
        names = batch.schema.names
        yield from (dict(zip(names, row)) for row in zip(*map(values, batch.columns)))


def map_records(
    rows: DataFrame,
    convert: Callable[[Iterator[dict]], Iterator[dict]],
    schema: str,
    rows_at_once: int = 64,
) -> DataFrame:
    """Stream each partition through ``convert``, returning ``rows_at_once`` results at a time."""
    declared = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(declared)

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = convert(iter_records(batches))
        while some := list(islice(results, rows_at_once)):
            yield pa.RecordBatch.from_pylist(some, arrow_schema)

    return rows.mapInArrow(convert_batches, declared)


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in order, with A-Z lowered, and the number of words in each text."""
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = pieces.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    owners = pc.list_parent_indices(pieces).to_numpy()[is_word]
    return words.filter(is_word), np.bincount(owners, minlength=len(texts))


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of some consecutive pieces starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    begins = np.ones(len(values), dtype=bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


def to_list_array(
    values: pa.Array | np.ndarray, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Cut ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)
