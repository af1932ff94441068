from itertools import accumulate

from pyspark.sql import functions as F

import corpus_pipeline
from roadpulse.llm.bpe import decode
from roadpulse.llm.scratch import materialize
from roadpulse.operators.frames import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    apply_random_edits,
    generate_text,
)

SCHEMA = "doc_id long, text string, source string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def write_tables(spark, data_dir, rows, labels):
    extra_columns = {
        name: F.lit("extra") for name in ("kept", "size", "repeats", "row", "document")
    }
    docs = create_small_df(spark, rows, SCHEMA).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs.withColumns(extra_columns).write.parquet(f"{data_dir}/documents.parquet")
    create_small_df(spark, labels, LABELS_SCHEMA).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path, codec):
    clean = {i: generate_text(150 + i, i) for i in range(60)}
    passage = generate_text(51, 500)
    # Uppercase words separated by pipes are synthetic low-quality text that passes the heuristic rules.
    low_quality = {
        200 + i: " | ".join(generate_text(150, 300 + i).upper().split())
        for i in range(5)
    }
    duplicates = {
        100: clean[0],
        101: apply_random_edits(clean[1], 2, 1),
        102: f"{generate_text(90, 501)} {passage}",
        103: f"{passage} {generate_text(90, 502)}",
    }
    texts = clean | duplicates | low_quality | dict(enumerate(EDGE_CASE_TEXTS, 300))
    rows = [(i, text, ("a", "b", None)[i % 3]) for i, text in texts.items()]
    docs = write_tables(
        spark, tmp_path, [*rows, rows[5]], [(i, 1, 0) for i in range(0, 60, 2)]
    )

    def run_stage(df, stage):
        return materialize(stage[1](spark, df, str(tmp_path)), "test")

    _, *outputs, encoded = accumulate(corpus_pipeline.STAGES, run_stage, initial=docs)
    assert all(output.dtypes == docs.dtypes for output in outputs)
    filtered, deduplicated, trimmed, mixed = (output.collect() for output in outputs)
    assert sorted(row.doc_id for row in filtered) == sorted([*clean, *duplicates, 5])
    assert sorted(row.doc_id for row in deduplicated) == [*clean, 102, 103]
    remainders = {102: generate_text(90, 501) + " ", 103: generate_text(90, 502)}
    assert {row.doc_id: row.text for row in trimmed} == clean | remainders
    assert all(row.n_chars == len(row.text) for row in trimmed)
    word_counts = [
        sum(len(row.text.split()) for row in stage_rows)
        for stage_rows in (trimmed, mixed)
    ]
    assert (
        set(mixed) <= set(trimmed) and abs(word_counts[1] - 1.5 * word_counts[0]) < 100
    )
    decoded = decode(encoded, codec).select("doc_id", "decoded")
    assert to_multiset(decoded) == to_multiset(
        (row.doc_id, row.text.encode()) for row in mixed
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns == ["doc_id", "source", "token_ids", "n_tokens"]
        and result.count() == 0
    )
