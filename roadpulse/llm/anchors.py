"""Prefilter for repeated text, based on winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window's anchor is the minimum fingerprint of its fixed-length substrings. Equal windows have
equal anchors at equal offsets, so a window whose anchor occurs once in the corpus is unique.
The filter has no false negatives and produces one small row per few dozen bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from roadpulse.llm.batches import split_batches_by_bytes, offsets, find_run_starts
from roadpulse.llm.records import rolling_fingerprints
from roadpulse.operators.frames import summarize

# Process windows in chunks that fit in the CPU cache.
_CHUNK_SIZE = 1 << 15
_POSITION_MASK = (1 << 31) - 1


def compute_anchor_spans(texts_df: DataFrame, width: int) -> DataFrame:
    """Return the spans of consecutive windows that share an anchor.

    ``texts_df`` must have ``text_hash`` and ``bytes`` columns. In the result, ``occurrences`` is 2
    if the anchor occurs more than once within the span, and 1 otherwise.
    """
    schema = "text_hash long, start int, stop int, anchor long, occurrences int"
    return texts_df.select("text_hash", "bytes").mapInArrow(
        partial(_compute_span_batches, width=width), schema
    )


def find_shared_anchors(spans_df: DataFrame) -> DataFrame:
    """Return the repeated anchors from :func:`compute_anchor_spans`, each with a ``family`` key.

    Windows in different families cannot be equal. The key is the minimum ``text_hash`` among texts
    containing the anchor, so anchors within one shared passage almost always share a family.
    """
    totals_df = summarize(
        spans_df, ["anchor"], total="sum(occurrences)", family="min(text_hash)"
    )
    return totals_df.filter("total > 1").drop("total")


def _compute_span_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "bytes"):
        data = np.frombuffer(b"".join(batch["bytes"].to_pylist()), np.uint8)
        text_offsets = offsets(pc.binary_length(batch["bytes"]).to_numpy())
        chunks = [
            _find_anchor_runs(data, text_offsets, pos, width)
            for pos in range(0, len(data) - width + 1, _CHUNK_SIZE)
        ]
        if not chunks:
            continue
        starts, anchors, first_seen, last_seen = map(np.concatenate, zip(*chunks))
        row_indices = np.searchsorted(text_offsets, starts, side="right") - 1

        # Merge runs split by a chunk boundary, then drop windows that cross a text boundary.
        run_starts = np.union1d(find_run_starts(anchors), find_run_starts(row_indices))
        is_repeated = (
            first_seen[run_starts]
            != last_seen[np.append(run_starts[1:], len(starts)) - 1]
        )
        starts = starts[run_starts]
        row_indices = row_indices[run_starts]
        stops = np.minimum(
            np.append(starts[1:] + width - 1, len(data)), text_offsets[row_indices + 1]
        )
        yield pa.record_batch(
            {
                "text_hash": batch["text_hash"].take(row_indices),
                "start": (starts - text_offsets[row_indices]).astype(np.int32),
                "stop": (stops - text_offsets[row_indices]).astype(np.int32),
                "anchor": anchors[run_starts],
                "occurrences": is_repeated.astype(np.int32) + 1,
            }
        ).filter(stops - starts >= width)


def _find_anchor_runs(
    data: np.ndarray, text_offsets: np.ndarray, chunk_start: int, width: int
) -> tuple[np.ndarray, ...]:
    """Return the start, anchor, and first and last anchor position of each run in a chunk."""
    num_candidates = max(width // 3, 1)
    fingerprints = rolling_fingerprints(
        data[chunk_start : chunk_start + _CHUNK_SIZE + width - 1],
        width - num_candidates + 1,
    )
    minima = fingerprints & ~_POSITION_MASK | np.arange(len(fingerprints))
    covered = 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    positions = minima & _POSITION_MASK
    anchors = fingerprints[positions]
    text_starts = text_offsets[
        slice(*np.searchsorted(text_offsets, [chunk_start, chunk_start + len(anchors)]))
    ]
    run_starts = np.union1d(find_run_starts(anchors), text_starts - chunk_start)
    run_ends = np.append(run_starts[1:], len(anchors)) - 1
    return (
        run_starts + chunk_start,
        anchors[run_starts],
        positions[run_starts] + chunk_start,
        positions[run_ends] + chunk_start,
    )
