"""Exact substring deduplication: find and remove long repeated passages using suffix arrays.

1. Filter out text that cannot repeat, and group the remaining passages into families such that no
   match crosses families (:mod:`~roadpulse.llm.anchors`).
2. Deduplicate and count the candidate passages, so identical copies are sorted only once.
3. Sort their suffixes and compare adjacent ones (:mod:`~roadpulse.llm.suffix_array`).
   Families that fit in a task are sorted locally in parallel; larger ones use a distributed sort.
4. Join each passage's repeated spans back to every text that contains it.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.anchors import compute_anchor_spans, find_shared_anchors
from roadpulse.llm.batches import split_batches_by_bytes, map_records, offsets
from roadpulse.llm.columns import WORD_PATTERN, digest, bind_once, pack_row, utf8_bytes
from roadpulse.llm.records import unpack_records
from roadpulse.llm.scratch import broadcast_if_small, materialize, stored
from roadpulse.llm.shingles import hash_words
from roadpulse.llm.suffix_array import repeats_across, find_repeats_within_block
from roadpulse.operators.frames import repartition_for_parallelism, summarize

SYMBOLS_PER_TASK = 1 << 19
SUFFIX_ARRAY_BYTES = 1 << 35

_WORD_HASH_BYTES = 4
_EMPTY_SPANS = "CAST(array() AS array<struct<start: int, stop: int>>)"
# Size hash partitions at 1/N of a task's capacity, so that a few collisions cannot overload a task.
_PARTITIONS_PER_TASK = 8


def find_repeats(
    docs: DataFrame,
    width: int = 400,
    task_symbols: int = SYMBOLS_PER_TASK,
    array_bytes: int = SUFFIX_ARRAY_BYTES,
    words: int | None = None,
) -> DataFrame:
    """Add or overwrite ``repeats``, the duplicated byte spans ``[start, stop)`` of ``text``.

    Spans are the maximal UTF-8 byte ranges covered by ``width``-byte substrings that also occur at
    another position, in the same text or another. All occurrences count, including overlapping
    ones, and matches never cross text boundaries. Null or short texts have no repeats, and
    duplicate rows match each other. Only ``text`` is read. Empty input gives empty output.

    A long passage of short words may have fewer than ``width`` bytes. If ``words`` is set, a
    ``repeated_words`` column is also added, with the spans (in word offsets) covered by duplicate
    sequences of that many words. Words are compared as in :func:`remove_repeated_words`.

    Each task sorts about ``task_symbols`` suffixes at a time. Larger families are batched into
    suffix arrays of about ``array_bytes``, built sequentially to bound scratch space and the size
    of the samples used for range partitioning. Neither setting affects the result.
    """
    if width < 1:
        raise ValueError("The width must be at least one byte")
    if words is not None and words < 1:
        raise ValueError("A passage must have at least one word")
    texts = docs.select(_text_key(), utf8_bytes("text").alias("bytes"))
    repeats_by_text = _find_repeats_by_text(texts, width, task_symbols, array_bytes)
    if words is not None:
        word_repeats = _find_repeats_by_text(
            _hash_document_words(docs),
            words * _WORD_HASH_BYTES,
            task_symbols,
            array_bytes,
            unit=_WORD_HASH_BYTES,
        ).withColumnRenamed("repeats", "repeated_words")
        repeats_by_text = materialize(
            repeats_by_text.join(word_repeats, "text_key", "full"), "repeats"
        )
    return _with_repeats(docs, repeats_by_text)


def remove_byte_spans(data: Column, spans: Column) -> Column:
    """Remove the sorted, non-overlapping ``spans`` from binary ``data``."""

    def concat_gaps(content: Column, ranges: Column) -> Column:
        parts = _map_span_gaps(
            ranges,
            F.length(content),
            lambda start, stop: content.substr(start + 1, stop - start),
        )
        # array_join only accepts strings. These casts neither validate nor modify the bytes.
        return F.array_join(parts.cast("array<string>"), "").cast("binary")

    return bind_once(
        data,
        lambda content: bind_once(spans, lambda ranges: concat_gaps(content, ranges)),
    )


def remove_repeats(docs: DataFrame, width: int = 400) -> DataFrame:
    """Remove the :func:`find_repeats` spans from ``text``, preserving all rows and other columns.

    Partially covered characters are kept, so the text remains valid UTF-8. Null text stays null.
    """
    docs_with_repeats = find_repeats(docs.select(pack_row(docs), "text"), width)

    def remove_aligned_spans(data: Column) -> Column:
        def align_to_chars(span: Column) -> Column:
            start = _nearest_char_boundary(data, span["start"], 1)
            stop = _nearest_char_boundary(data, span["stop"], -1)
            return F.struct(start.alias("start"), F.greatest(start, stop).alias("stop"))

        return remove_byte_spans(data, F.transform("repeats", align_to_chars))

    return _replace_repeated_text(
        docs_with_repeats,
        bind_once(utf8_bytes("text"), remove_aligned_spans).cast("string"),
    )


def remove_repeated_words(docs: DataFrame, words: int = 50) -> DataFrame:
    """Remove from ``text`` every sequence of ``words`` words that also occurs at another position.

    Unlike :func:`remove_repeats`, matching ignores byte length, whitespace differences and ASCII
    case. The suffix array is built over a 32-bit hash of each word. Words are removed together
    with their trailing whitespace.

    All occurrences are removed, within and across texts, and duplicate rows match each other. Null
    texts, shorter texts and other columns are unchanged. Empty input gives empty output.
    """
    if words < 1:
        raise ValueError("A passage must have at least one word")
    repeats_by_text = _find_repeats_by_text(
        _hash_document_words(docs),
        words * _WORD_HASH_BYTES,
        SYMBOLS_PER_TASK,
        SUFFIX_ARRAY_BYTES,
    )
    docs_with_repeats = _with_repeats(
        docs.select(pack_row(docs), "text"), repeats_by_text
    )

    def remove_word_spans(tokens: Column) -> Column:
        def slice_gap(start: Column, stop: Column) -> Column:
            # A span may partially overlap adjacent word hashes by chance. Keep those words.
            word_start = F.floor(start / _WORD_HASH_BYTES)
            word_stop = F.ceil(stop / _WORD_HASH_BYTES)
            return F.slice(
                tokens,
                (word_start + 1).cast("int"),
                (word_stop - word_start).cast("int"),
            )

        gaps = _map_span_gaps(
            F.col("repeats"), F.size(tokens) * _WORD_HASH_BYTES, slice_gap
        )
        return F.array_join(F.flatten(gaps), "")

    words_with_whitespace = F.regexp_extract_all(
        "text", F.lit(rf"\G\s*{WORD_PATTERN}\s*"), 0
    )
    return _replace_repeated_text(
        docs_with_repeats, bind_once(words_with_whitespace, remove_word_spans)
    )


def _hash_document_words(docs: DataFrame) -> DataFrame:
    return docs.select(_text_key(), "text").mapInArrow(
        _hash_word_batches, "text_key binary, bytes binary"
    )


def _hash_word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text"):
        hashes, counts = hash_words(batch["text"])
        hashes_by_text = np.split(
            hashes.astype(f"<u{_WORD_HASH_BYTES}"), np.cumsum(counts)[:-1]
        )
        encoded = pa.array([part.tobytes() for part in hashes_by_text], pa.binary())
        yield pa.record_batch({"text_key": batch["text_key"], "bytes": encoded})


def _text_key() -> Column:
    return digest(utf8_bytes("text")).alias("text_key")


def _find_repeats_by_text(
    texts: DataFrame, width: int, task_symbols: int, array_bytes: int, unit: int = 1
) -> DataFrame:
    """Find and materialize the ``repeats`` in ``bytes`` for each ``text_key`` that has any.

    Span offsets are measured in whole elements of ``unit`` bytes.
    """
    texts = texts.filter(F.length("bytes") >= width).withColumn(
        "text_hash", F.xxhash64("bytes")
    )
    with ExitStack() as stack:
        passages = _find_candidate_passages(
            texts, width, max(task_symbols // _PARTITIONS_PER_TASK, 1), stack
        )
        passage_spans = _find_repeats_in_passages(
            passages, width, task_symbols, array_bytes, stack
        )
        spans = passages.join(passage_spans, "passage").selectExpr(
            "text_key",
            f"int((offset + start + {unit - 1}) div {unit}) AS start",
            f"int((offset + stop) div {unit}) AS stop",
        )
        spans = spans.filter(f"stop - start >= {width // unit}")
        sorted_spans = F.sort_array(F.collect_list(F.struct("start", "stop"))).alias(
            "repeats"
        )
        return materialize(
            _merge_spans(spans, ["text_key"]).groupBy("text_key").agg(sorted_spans),
            "repeats",
        )


def _with_repeats(docs: DataFrame, repeats_by_text: DataFrame) -> DataFrame:
    span_exprs = {
        name: f"coalesce({name}, {_EMPTY_SPANS})"
        for name in repeats_by_text.drop("text_key").columns
    }
    row_size_expr = " + ".join(
        f"64 + 32 * size({expr})" for expr in span_exprs.values()
    )
    keyed_docs = docs.select(pack_row(docs, span_exprs), _text_key())
    joined = keyed_docs.join(
        broadcast_if_small(repeats_by_text, row_size_expr), "text_key", "left"
    )
    return joined.selectExpr(
        "row.*", *(f"{expr} AS {name}" for name, expr in span_exprs.items())
    )


def _replace_repeated_text(df: DataFrame, deduplicated_text: Column) -> DataFrame:
    """Unpack each ``row``, replacing its text with ``deduplicated_text`` if it has ``repeats``."""
    text = F.when(F.size("repeats") > 0, deduplicated_text).otherwise(F.col("text"))
    # A generator is evaluated once per row; a later filter on a plain column would recompute the text.
    deduplicated = df.select("row", F.explode(F.array(text)).alias("rest"))
    return deduplicated.withColumn(
        "row", F.col("row").withField("text", F.col("rest"))
    ).select("row.*")


def _map_span_gaps(
    spans: Column, length: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(start, stop)`` to the gaps before, between and after ``spans``."""
    starts = F.concat(F.array(F.lit(0)), spans["stop"])
    return F.zip_with(starts, F.concat(spans["start"], F.array(length)), func)


def _nearest_char_boundary(data: Column, offset: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary from ``offset`` in the given direction."""
    candidates = F.array(*(offset + direction * step for step in range(4)))
    return F.get(F.filter(candidates, lambda pos: ~_is_continuation_byte(data, pos)), 0)


def _is_continuation_byte(data: Column, offset: Column) -> Column:
    return data.substr(offset + 1, F.lit(1)).between(F.lit(b"\x80"), F.lit(b"\xbf"))


def _merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent spans within each key (gaps and islands)."""
    window = Window.partitionBy(*keys).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.select(*keys, "start", "stop")
        .distinct()
        .withColumn("after_gap", F.col("start") > prev_max_stop)
        .withColumn("island", F.count_if("after_gap").over(window))
        .groupBy(*keys, "island")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    )


def _find_candidate_passages(
    texts: DataFrame, width: int, max_windows: int, stack: ExitStack
) -> DataFrame:
    """Return the passages that may contain a repeat, one row per passage per input row.

    A passage holds the bytes of up to ``max_windows`` consecutive windows of one family. Passages
    may overlap, but each candidate window starts in exactly one, which prevents self-matches.
    """
    with (
        stored(compute_anchor_spans(texts, width)) as spans,
        stored(find_shared_anchors(spans)) as shared_anchors,
    ):
        candidates = spans.join(shared_anchors, "anchor")
        window_starts = candidates.withColumn("stop", F.col("stop") - (width - 1))
        slices = _merge_spans(window_starts, ["text_hash", "family"]).withColumn(
            "offset", F.explode(F.expr(f"sequence(start, stop - 1, {max_windows})"))
        )
        slice_expr = f"struct(family, offset, least(stop - offset, {max_windows}) + {width - 1} AS length)"
        slices_by_text = summarize(
            slices, ["text_hash"], cuts=f"collect_list({slice_expr})"
        )
        slices_by_text = stack.enter_context(stored(slices_by_text))
    passages = (
        texts.join(
            broadcast_if_small(slices_by_text, "48 + 40 * size(cuts)"), "text_hash"
        )
        .select("text_key", F.inline(bind_once(F.col("bytes"), _slice_passages)))
        .filter(F.length("bytes") >= width)
        .withColumn("passage", digest(F.col("bytes")))
    )
    return stack.enter_context(stored(passages))


def _slice_passages(data: Column) -> Column:
    def with_bytes(span: Column) -> Column:
        return span.withField("bytes", data.substr(span["offset"] + 1, span["length"]))

    return F.transform("cuts", lambda span: with_bytes(span).dropFields("length"))


def _find_repeats_in_passages(
    passages: DataFrame,
    width: int,
    task_symbols: int,
    array_bytes: int,
    stack: ExitStack,
) -> DataFrame:
    """Return repeated (``passage``, ``start``, ``stop``) spans from suffix arrays of distinct passages."""
    passage_counts = summarize(
        passages, ["family", "passage"], bytes="first(bytes)", n="count(*)"
    )
    distinct_passages = stack.enter_context(
        stored(passage_counts.withColumn("length", F.length("bytes")))
    )
    families = summarize(distinct_passages, ["family"], size="sum(length)")
    families = stack.enter_context(stored(families))
    is_large = F.col("size") > task_symbols
    total_bytes = dict(families.groupBy(is_large).sum("size").collect())

    def select_passages(selected_families: DataFrame) -> DataFrame:
        return distinct_passages.join(selected_families, "family", "left_semi")

    num_blocks = total_bytes.get(False, 0) * _PARTITIONS_PER_TASK // task_symbols + 1
    local_blocks = _group_into_blocks(
        select_passages(families.filter(~is_large)), "family", num_blocks
    )
    spans = _offsets_to_spans(
        local_blocks,
        width,
        lambda block: find_repeats_within_block(block["passages"], width),
    )
    if True in total_bytes:
        bucket = F.pmod(
            F.xxhash64("family"), F.lit(total_bytes[True] // array_bytes + 1)
        )
        for bucket_id, bucket_bytes in (
            families.filter(is_large).groupBy(bucket).sum("size").collect()
        ):
            bucket_passages = select_passages(
                families.filter(is_large & (bucket == bucket_id))
            )
            distributed_blocks = _group_into_blocks(
                bucket_passages, "passage", bucket_bytes // task_symbols + 1
            )
            spans = spans.union(
                _find_spans_across_blocks(
                    distributed_blocks, width, task_symbols, stack
                )
            )
    return spans.union(
        distinct_passages.filter("n > 1").selectExpr("passage", "0", "length")
    )


def _group_into_blocks(
    passages: DataFrame, partition_key: str, num_blocks: int
) -> DataFrame:
    """Hash-partition passages into ``num_blocks`` rows of aligned byte, digest and length arrays."""
    bucketed = passages.withColumn(
        "block", F.pmod(F.xxhash64(partition_key), F.lit(num_blocks))
    )
    collect_expr = "collect_list(struct(passage, bytes, length))"
    return summarize(
        repartition_for_parallelism(bucketed, ["block"]), ["block"], held=collect_expr
    ).selectExpr("block", "held.bytes AS passages", "held.passage", "held.length")


def _find_spans_across_blocks(
    blocks: DataFrame, width: int, task_symbols: int, stack: ExitStack
) -> DataFrame:
    def get_window_offsets(block: dict) -> np.ndarray:
        return np.sort(
            np.concatenate([unpack_records(packed)[0] for packed in block["offsets"]])
        )

    with (
        stored(blocks) as blocks,
        repeats_across(
            blocks.select("block", "passages"), width, task_symbols
        ) as repeat_offsets,
    ):
        offsets_by_block = summarize(
            repeat_offsets, ["block"], offsets="collect_list(offsets)"
        )
        spans = _offsets_to_spans(
            blocks.drop("passages").join(offsets_by_block, "block"),
            width,
            get_window_offsets,
        )
        return stack.enter_context(stored(spans))


def _offsets_to_spans(
    blocks: DataFrame, width: int, get_window_offsets: Callable[[dict], np.ndarray]
) -> DataFrame:
    """Convert the sorted offsets of each block's repeated windows into passage-relative spans."""

    def to_spans(partition: Iterator[dict]) -> Iterator[dict]:
        for block in partition:
            bounds = offsets(block["length"])
            windows = get_window_offsets(block)
            passage_indices = np.searchsorted(bounds, windows, side="right") - 1
            run_starts = np.flatnonzero(
                np.diff(windows + passage_indices, prepend=-2) > 1
            )
            run_ends = np.append(run_starts, len(windows))[1:] - 1
            base_offsets = bounds[passage_indices[run_starts]]
            digests = (block["passage"][i] for i in passage_indices[run_starts])
            starts = windows[run_starts] - base_offsets
            stops = windows[run_ends] - base_offsets + width
            yield {"spans": [*zip(digests, starts.tolist(), stops.tolist())]}

    schema = "spans array<struct<passage: binary, start: int, stop: int>>"
    return map_records(blocks, to_spans, schema, rows_at_once=1).select(
        F.inline("spans")
    )
