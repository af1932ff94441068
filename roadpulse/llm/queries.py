"""Query entry points that run the operators on ``(spark, data_dir)`` with production settings.

Each query processes a full table in ``data_dir`` and returns one row per item, with digests in
place of large outputs. Vocabulary files are read from ``tokenizer_dir``, which defaults to
``$TOKENIZER_DIR``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import (
    bpe,
    jaccard,
    likelihood,
    mixing,
    neighbours,
    quality,
    repeats,
    sharding,
)
from roadpulse.llm.chat_trees import build_prefix_trees
from roadpulse.llm.columns import count_words, utf8_bytes
from roadpulse.llm.lattice import PieceModel
from roadpulse.llm.pages import extraction

MIX_CONFIG = mixing.MixConfig(
    mixing.cyclic_weights((5, 2, 1)), budget=1.5, max_epochs=2
)
REPEAT_BYTES = 400
REPEAT_WORDS = 50


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_multilingual_codec(tokenizer_dir: str | None = None) -> bpe.BytePairCodec:
    path = _vocabulary_path(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    return bpe.BytePairCodec.from_rank_file(path)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into eight shards whose row counts differ by at most one."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(utf8_bytes("text")).cast("long") + 1).alias("size"),
        F.crc32(utf8_bytes("text")).alias("text_crc32"),
    )
    return sharding.assign_shards(docs, shards=8).selectExpr(
        *docs.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "row_no",
    )


def conversation_trees(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Convert the conversations into tokenized prefix trees for training."""
    turns = read_table(spark, data_dir, "conversations")
    return build_prefix_trees(turns, load_multilingual_codec(tokenizer_dir))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model that identifies article blocks, then extract the article text of every page."""
    pages = read_table(spark, data_dir, "pages")
    model = extraction.fit_extractor(extraction.build_labelled_sample(pages))
    extracted = extraction.extract_text(pages, model)
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(vectors)
    return neighbours.search(index, vectors.filter("vec_id % 20 = 0"), k=20)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix 1.5x the corpus size."""
    docs = read_table(spark, data_dir, "documents")
    sizes = docs.select("doc_id", "source", count_words("text").alias("size"))
    mix_plan = mixing.plan_mix(sizes, F.col("size"), MIX_CONFIG)
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def score_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log probability under models trained on 6/7 of the corpus."""
    model = PieceModel.from_sentencepiece(
        _vocabulary_path(tokenizer_dir, "piece_bpe_32k.model")
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return likelihood.score_documents(
        read_table(spark, data_dir, "documents"), is_held_out, model
    )


def encode_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through BPE and return digests of the token ids and decoded text."""
    codec = load_multilingual_codec(tokenizer_dir)
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), codec)
    return bpe.decode(encoded, codec).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document is covered by duplicate 400-byte substrings.

    ``n_repeated_words`` counts the words in duplicate 50-word sequences of any byte length.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeats.find_repeats(docs, REPEAT_BYTES, words=REPEAT_WORDS).select(
        "doc_id",
        F.length(utf8_bytes("text")).cast("long").alias("n_bytes"),
        _total_span_length("repeats").alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(
            repeats.remove_byte_spans(utf8_bytes("text"), F.col("repeats")), 256
        ).alias("kept_sha256"),
        _total_span_length("repeated_words").alias("n_repeated_words"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 90% Jaccard similarity over three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard.cluster_similar_documents(
        docs, jaccard.SimilarityConfig(words=3, percent=90)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics and filter results, with documents labelled good as the trusted set."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    trusted_ids = quality.get_trusted_ids(read_table(spark, data_dir, "labels"))
    return quality.evaluate_quality(
        docs, quality.fit_log_ratios(docs, trusted_ids)
    ).drop("text")


def _total_span_length(spans_col: str) -> Column:
    return F.expr(f"aggregate({spans_col}, 0L, (total, r) -> total + r.stop - r.start)")


def _vocabulary_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
