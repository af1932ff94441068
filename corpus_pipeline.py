"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last preserve the schema of ``docs``, so stages can be skipped or reordered. See each stage's
operator for how it handles edge cases. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import bpe, jaccard, mixing, quality, repeats
from roadpulse.llm.columns import WORD_PATTERN, count_words, pack_row
from roadpulse.llm.queries import MIX_CONFIG, load_multilingual_codec, read_table
from roadpulse.llm.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or unlike the trusted documents."""
    trusted_ids = quality.get_trusted_ids(read_table(spark, sf_dir, "labels"))
    packed_df = docs.select(pack_row(docs).alias("document"), "text")
    evaluated_df = quality.evaluate_quality(
        packed_df, quality.fit_log_ratios(docs, trusted_ids)
    )
    return evaluated_df.filter("kept").select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster, at 80% Jaccard similarity on 5-word shingles."""
    return jaccard.drop_near_duplicates(
        docs, jaccard.SimilarityConfig(words=5, percent=80)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated 50-word sequence and drop documents that end up empty."""
    deduped_df = repeats.remove_repeated_words(docs, words=50).filter(
        F.col("text").rlike(WORD_PATTERN)
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source has its target share of words."""
    packed_df = docs.select(pack_row(docs).alias("document"), "doc_id", "source")
    plan_df = mixing.plan_mix(packed_df, count_words("document.text"), MIX_CONFIG)
    return mixing.apply_mix_plan(plan_df).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``source``, ``token_ids`` and ``n_tokens``."""
    encoded_df = bpe.encode(docs, load_multilingual_codec(), keep=("doc_id", "source"))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mix_sources", mix_sources),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
