"""Quality filtering with heuristic rules and a likelihood ratio over hashed n-grams.

Two multinomials over hashed unigrams and bigrams are fitted, one on trusted documents and one on
the raw corpus (Xie et al., "Data Selection for Language Models via Importance Resampling", 2023).
Documents are scored by mean log ratio per n-gram and compared with a fixed threshold. Only
built-in Spark expressions are used, and no text is shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.columns import (
    WORD_PATTERN,
    bind_once,
    coalesce_empty,
    pack_row,
    split_words,
)
from roadpulse.llm.sampling import bounded_sample

_SYMBOL_PATTERN = "[#*$%&|<>]"
_STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_VERDICT_COLUMNS = ("base_failed", "kept", "log_ratio")


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds and settings for estimating the likelihood ratio."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # In nats per n-gram. Ordinary text scores near 0, as the raw corpus is mostly ordinary too.
    min_log_ratio: float = -0.06
    bucket_bits: int = 14
    # Additive smoothing for both counts of every bucket, so sparse buckets get a ratio near 1.
    pseudo_count: float = 8.0
    # Maximum number of trusted documents used for fitting, sampled by a hash of their id.
    max_trusted: int = 200_000

    @property
    def buckets(self) -> int:
        return 1 << self.bucket_bits

    def bucket_of(self, ngram_hash: Column) -> Column:
        return F.shiftrightunsigned(ngram_hash, 64 - self.bucket_bits)


DEFAULT_RULES = QualityRules()


def get_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with at least one good label and no bad or toxic labels."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    )
    return doc_labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select(
        "doc_id"
    )


def fit_log_ratios(
    docs: DataFrame, trusted_ids: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> list[float]:
    """Estimate log P(bucket | trusted documents) - log P(bucket | all documents) per bucket.

    Null and duplicate ``doc_id`` values in ``trusted_ids`` are ignored. If no trusted document has
    any words, every log ratio is 0 and only the heuristic rules reject documents.
    """
    sample = bounded_sample(trusted_ids.select("doc_id"), rules.max_trusted)
    sample = sample.withColumn("trusted", F.lit(True))
    flagged_docs = docs.select("doc_id", "text").join(
        F.broadcast(sample), "doc_id", "left"
    )
    ngrams = _with_hashes(
        coalesce_empty("text"), lambda _, unigrams, bigrams: F.concat(unigrams, bigrams)
    )
    counts = (
        flagged_docs.select("trusted", F.explode(ngrams).alias("ngram"))
        .groupBy(rules.bucket_of(F.col("ngram")))
        .agg(F.count("trusted").alias("target"), F.count("*").alias("raw"))
        .collect()
    )
    target_fraction = sum(row.target for row in counts) / max(
        sum(row.raw for row in counts), 1
    )
    log_ratios = [0.0] * rules.buckets
    for bucket, target_count, raw_count in counts:
        expected = raw_count * target_fraction
        log_ratios[bucket] = log(
            (target_count + rules.pseudo_count) / (expected + rules.pseudo_count)
        )
    return log_ratios


def evaluate_quality(
    docs: DataFrame, log_ratios: Sequence[float], rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Add statistics of the full ``text`` and filter results, overwriting same-named columns.

    - ``n_words``; ``word_chars``: code points in words; ``n_symbols``: markup-like characters.
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once.
    - ``base_failed``: too short or too repetitive.
    - ``kept``: not ``base_failed``, and ``log_ratio`` is at or above the threshold.

    Rows are evaluated independently, so duplicates get the same result. Null text is treated as
    empty, with all statistics 0.
    """
    if len(log_ratios) != rules.buckets:
        raise ValueError(f"Expected {rules.buckets} ratios, got {len(log_ratios)}")
    text = coalesce_empty("text")

    def compute_stats(words: Column, unigrams: Column, bigrams: Column) -> Column:
        stats = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            _count_duplicate_lines(text),
            _count_repeated_words(words, unigrams, bigrams),
        )
        return F.struct(
            *(
                stat.cast("long").alias(name)
                for name, stat in zip(_STATISTIC_COLUMNS, stats)
            ),
            _mean_log_ratio(F.concat(unigrams, bigrams), log_ratios, rules).alias(
                "log_ratio"
            ),
        )

    stats = _with_hashes(text, compute_stats)
    # A generator is evaluated once per row; filtering on a plain column would recompute the stats.
    stats_df = docs.select(
        pack_row(docs, _STATISTIC_COLUMNS + _VERDICT_COLUMNS), F.inline(F.array(stats))
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    is_kept = ~base_failed & (F.col("log_ratio") >= rules.min_log_ratio)
    return stats_df.select(
        "row.*",
        *_STATISTIC_COLUMNS,
        base_failed.alias("base_failed"),
        is_kept.alias("kept"),
        "log_ratio",
    )


def _with_hashes(
    text: Column, func: Callable[[Column, Column, Column], Column]
) -> Column:
    """Apply ``func`` to the words, unigram hashes and bigram hashes of ``text``."""

    def bind_unigrams(words: Column) -> Column:
        def bind_bigrams(unigrams: Column) -> Column:
            bigrams = F.transform(
                _drop_first(unigrams, 1),
                lambda h, i: _extend_ngram_hash(unigrams[i], h),
            )
            return bind_once(
                bigrams, lambda bound_bigrams: func(words, unigrams, bound_bigrams)
            )

        return bind_once(
            F.transform(words, lambda word: F.xxhash64(word)), bind_bigrams
        )

    return bind_once(split_words(text), bind_unigrams)


def _extend_ngram_hash(ngram_hash: Column, word_hash: Column) -> Column:
    """Extend an n-gram hash by one word. Kept cheap because array lambdas are interpreted."""
    return F.shiftleft(ngram_hash, 1).bitwiseXOR(word_hash)


def _drop_first(items: Column, n: int) -> Column:
    return F.slice(items, n + 1, F.size(items))


def _mean_log_ratio(
    ngrams: Column, log_ratios: Sequence[float], rules: QualityRules
) -> Column:
    # One string, constant-folded into an array, is far cheaper to plan than thousands of literals.
    lookup = F.split(F.lit(",".join(f"{ratio:.4f}" for ratio in log_ratios)), ",")
    lookup = lookup.cast("array<double>")

    def mean(hashes: Column) -> Column:
        total = F.aggregate(
            hashes, F.lit(0.0), lambda acc, h: acc + lookup[rules.bucket_of(h)]
        )
        return total / F.greatest(F.size(hashes), F.lit(1))

    return bind_once(ngrams, mean)


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr)))


def _items_with_duplicate_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items with a non-unique key. Sorting the items must also order them by key."""

    def find_duplicates(sorted_items: Column) -> Column:
        matches = F.transform(
            _drop_first(sorted_items, 1),
            lambda item, i: F.when(key(item) == key(sorted_items[i]), i),
        )
        indices = bind_once(
            F.array_except(matches, F.array(F.lit(None))),
            lambda pair_starts: F.array_union(
                pair_starts, F.transform(pair_starts, lambda i: i + 1)
            ),
        )
        return F.transform(indices, lambda i: sorted_items[i])

    return bind_once(F.sort_array(items), find_duplicates)


def _count_repeated_words(words: Column, unigrams: Column, bigrams: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Each trigram is packed into a long holding a 32-bit hash and its start index. Candidates with
    matching hashes are then compared as text, so the count is exact.
    """

    def pack_trigram(last_word_hash: Column, start: Column) -> Column:
        return F.shiftleft(
            _extend_ngram_hash(bigrams[start], last_word_hash), 32
        ).bitwiseOR(start)

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1)
        phrase = F.concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts, lambda s, i: F.least(s - F.get(starts, i - 1), F.lit(3))
        )
        return F.aggregate(
            new_word_counts, F.lit(0).cast("long"), lambda acc, x: acc + x
        )

    trigrams = F.transform(_drop_first(unigrams, 2), pack_trigram)
    candidates = _items_with_duplicate_key(
        trigrams, lambda packed: F.shiftright(packed, 32)
    )
    repeated = _items_with_duplicate_key(
        F.transform(candidates, unpack_trigram), lambda trigram: trigram["phrase"]
    )
    return bind_once(F.sort_array(repeated["start"]), count_covered_words)
