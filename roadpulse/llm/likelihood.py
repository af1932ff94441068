"""Score documents by their marginal probability under a unigram subword model.

The pieces and their initial scores come from an existing vocabulary. Expectation maximization (EM)
on the training documents updates the scores but never the pieces. A document's probability is the
product of its word probabilities, so each distinct word in the corpus is scored only once. The most
frequent words are looked up in a broadcast table and the rest by a join, which avoids key skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.batches import (
    to_list_array,
    split_batches_by_bytes,
    split_lowercase_words,
    offsets,
)
from roadpulse.llm.columns import coalesce_empty
from roadpulse.llm.lattice import END_OF_TEXT, Lattice, PieceMatcher, PieceModel
from roadpulse.llm.scratch import materialize, stored

_LATTICE_BYTES = 1 << 17
# Per-token columns that are summed for each document.
_SUM_COLUMNS = ("known", "log_count", "log_prob")


@dataclass(frozen=True)
class Lexicon:
    """The distinct tokens of a corpus and their contributions to document scores."""

    # Columns: ``token``; ``frequency`` across all documents; ``known``: 1 if seen in training;
    # ``log_count``: log10(training count + 1); ``log_prob``: log10 of the token's probability.
    tokens: DataFrame
    model: PieceModel
    train_tokens: int
    train_types: int


def build_lexicon(
    docs: DataFrame, held_out: Column, model: PieceModel, em_iterations: int = 1
) -> Lexicon:
    """Count all tokens, fit ``model`` to those that are not held out, and score each token.

    A text's tokens are its words, with A-Z lowercased, followed by an end-of-text token. If
    ``em_iterations`` is 0, the vocabulary's original scores are used unchanged.
    """
    texts = docs.select(coalesce_empty("text").alias("text"), _held_out_flag(held_out))
    partial_counts = texts.mapInArrow(
        _count_tokens, "token binary, frequency long, count long"
    )
    aggregations = (
        F.sum("frequency").alias("frequency"),
        F.sum("count").alias("count"),
    )
    with stored(partial_counts.groupBy("token").agg(*aggregations)) as counts:
        train_counts = counts.filter("count > 0").select("token", "count")
        train_tokens, train_types = train_counts.agg(
            F.sum("count"), F.count("*")
        ).first()
        for _ in range(em_iterations):
            model = _run_em_step(model, train_counts)
        schema = f"{counts.schema.toDDL()}, log_prob double"
        scored = counts.mapInArrow(
            partial(_score_tokens, model=model), schema
        ).selectExpr(
            "token",
            "frequency",
            "double(count > 0) AS known",
            "log10(count + 1) AS log_count",
            "log_prob",
        )
        return Lexicon(
            materialize(scored, "lexicon"), model, train_tokens or 0, train_types
        )


def score_documents(
    docs: DataFrame,
    held_out: Column,
    model: PieceModel,
    em_iterations: int = 1,
    max_broadcast_tokens: int = 1 << 18,
) -> DataFrame:
    """Score each row's full ``text`` with the model fitted to the corpus, one output row per input.

    - ``doc_id``; ``held_out``: whether the text was excluded from training. Null counts as false.
    - ``n_tokens``; ``n_known``: tokens seen in training; ``train_tokens``: total training tokens.
    - ``base_score``: baseline log10 probability under a word unigram model with add-one smoothing.
    - ``score``: log10 probability of the text and end-of-text token, summed over all segmentations.

    A null text is treated as empty and has only the end-of-text token. Null ids, duplicate ids and
    duplicate rows are scored normally. Other columns are ignored. Empty input produces empty
    output. ``max_broadcast_tokens`` limits the broadcast table; it affects the plan, not the result.
    """
    lexicon = build_lexicon(docs, held_out, model, em_iterations)
    broadcast_tokens = docs.sparkSession.sparkContext.broadcast(
        _collect_frequent_tokens(lexicon, max_broadcast_tokens)
    )

    keyed = docs.select(
        "doc_id",
        _held_out_flag(held_out),
        F.xxhash64(coalesce_empty("text")).alias("content"),
        "text",
    )
    key_cols = keyed.columns[:-1]
    frequent_ddl = ", ".join(f"frequent_{name} double" for name in _SUM_COLUMNS)
    partial_scores = keyed.mapInArrow(
        lambda batches: _sum_frequent_token_scores(batches, broadcast_tokens.value),
        f"{keyed.select(*key_cols).schema.toDDL()}, n_tokens long, {frequent_ddl}, rare array<binary>",
    )
    with stored(partial_scores) as partial_scores:
        rare_tokens = partial_scores.select(*key_cols, F.explode("rare").alias("token"))
        rare_means = (
            rare_tokens.join(lexicon.tokens, "token")
            .groupBy(F.struct(*key_cols).alias("key"))
            .agg(*(F.avg(name).alias(f"rare_{name}") for name in _SUM_COLUMNS))
        )
        # Compute the sum as mean * rare token count so that duplicate rows do not inflate it.
        sum_exprs = [
            f"frequent_{name} + coalesce(rare_{name} * n_rare, 0) AS {name}"
            for name in _SUM_COLUMNS
        ]
        rows = partial_scores.withColumns(
            {"key": F.struct(*key_cols), "n_rare": F.size("rare")}
        )
        totals = rows.join(rare_means, "key", "left").selectExpr(
            *key_cols, "n_tokens", *sum_exprs
        )
        totals = materialize(totals, "document-scores")

    log_normalizer = np.log10(lexicon.train_tokens + lexicon.train_types + 1)
    return totals.select(
        "doc_id",
        "held_out",
        "n_tokens",
        F.round("known").cast("long").alias("n_known"),
        F.lit(lexicon.train_tokens).cast("long").alias("train_tokens"),
        (F.col("log_count") - F.col("n_tokens") * float(log_normalizer)).alias(
            "base_score"
        ),
        F.col("log_prob").alias("score"),
    )


def _collect_frequent_tokens(lexicon: Lexicon, limit: int) -> pa.Table:
    """Collect up to ``limit`` short tokens, taking whole frequency buckets from the highest down."""
    short_tokens = lexicon.tokens.filter("length(token) <= 64")
    bucket = F.floor(4 * F.log2("frequency"))
    bucket_sizes = dict(
        sorted(short_tokens.groupBy(bucket).count().collect(), reverse=True)
    )
    top_buckets = [
        bucket_id
        for bucket_id, total in zip(bucket_sizes, accumulate(bucket_sizes.values()))
        if total <= limit
    ]
    return (
        short_tokens.filter(bucket.isin(top_buckets))
        .select("token", *_SUM_COLUMNS)
        .toArrow()
        .combine_chunks()
    )


def _held_out_flag(held_out: Column) -> Column:
    return F.coalesce(held_out, F.lit(False)).alias("held_out")


def _tokenize_batch(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a batch's vocabulary, its flattened token ids and each text's token count."""
    words, counts = split_lowercase_words(texts)
    encoded = words.cast(pa.binary()).dictionary_encode()
    vocab = pa.concat_arrays([encoded.dictionary, pa.array([END_OF_TEXT])])
    token_ids = np.insert(
        encoded.indices.to_numpy(), offsets(counts)[1:], len(vocab) - 1
    )
    return vocab, token_ids, counts + 1


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", 1 << 23):
        vocab, token_ids, lengths = _tokenize_batch(batch["text"])
        is_train = np.repeat(~batch["held_out"].to_numpy(zero_copy_only=False), lengths)
        counts = (
            np.bincount(ids, minlength=len(vocab))
            for ids in (token_ids, token_ids[is_train])
        )
        yield pa.record_batch([vocab, *counts], names=["token", "frequency", "count"])


def _build_lattices(
    batches: Iterator[pa.RecordBatch], model: PieceModel
) -> Iterator[tuple[pa.RecordBatch, Lattice]]:
    matcher = None
    for batch in split_batches_by_bytes(batches, "token", _LATTICE_BYTES):
        matcher = matcher or PieceMatcher(model.pieces)
        yield batch, Lattice(batch["token"].to_pylist(), matcher, model)


def _run_em_step(model: PieceModel, counts: DataFrame) -> PieceModel:
    """Run one EM iteration, collecting at most one row per piece to the driver."""

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        expected = np.zeros(len(model.pieces))
        for batch, lattice in _build_lattices(batches, model):
            expected += lattice.expected_counts(batch["count"].to_numpy())
        piece_ids = np.flatnonzero(expected)
        yield pa.record_batch([piece_ids, expected[piece_ids]], names=["piece", "uses"])

    partial_counts = counts.mapInArrow(
        compute_expected_counts, "piece long, uses double"
    )
    piece_counts = (
        partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    )
    expected = np.zeros(len(model.pieces))
    expected[piece_counts["piece"].to_numpy()] = piece_counts["uses"].to_numpy()
    return model.updated(expected)


def _score_tokens(
    batches: Iterator[pa.RecordBatch], model: PieceModel
) -> Iterator[pa.RecordBatch]:
    for batch, lattice in _build_lattices(batches, model):
        yield batch.append_column(
            "log_prob", pa.array(lattice.log_likelihoods() / np.log(10))
        )


def _sum_frequent_token_scores(
    batches: Iterator[pa.RecordBatch], frequent_tokens: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Replace each text with its token count, frequent-token score sums and list of rare tokens."""
    # Append a zero to each column so that tokens missing from the table (index -1) add nothing.
    columns = [
        np.append(frequent_tokens[name].to_numpy(), 0.0) for name in _SUM_COLUMNS
    ]
    for batch in split_batches_by_bytes(batches, "text", 1 << 23):
        vocab, token_ids, lengths = _tokenize_batch(batch["text"])
        lookup_indices = (
            pc.index_in(vocab, frequent_tokens["token"])
            .fill_null(-1)
            .to_numpy()[token_ids]
        )
        doc_starts = offsets(lengths)[:-1]
        result = batch.drop_columns("text").append_column("n_tokens", pa.array(lengths))
        for name, column in zip(_SUM_COLUMNS, columns):
            sums = np.add.reduceat(column[lookup_indices], doc_starts)
            result = result.append_column(f"frequent_{name}", pa.array(sums))
        is_rare = lookup_indices < 0
        rare_counts = np.add.reduceat(is_rare, doc_starts, dtype=np.int64)
        yield result.append_column(
            "rare", to_list_array(vocab.take(token_ids[is_rare]), rare_counts)
        )
