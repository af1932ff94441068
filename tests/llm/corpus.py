"""Small synthetic corpora and shared helpers for the tests."""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators.frames import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "two words\n",
    "É é İ K ß no\xa0break\x1fhere\u2003either\x85",
    "nul\x00byte 🙂🙂 日本語 <|endoftext|> it's 12345 'LL",
    "a\r\na\r\n\n \n \na",
]
_SYLLABLES = "an ber cho dé en fi gu ha in jo ka lü mi no or pa qui re so th".split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate random words of one to three syllables. Shorter words repeat more often."""
    rng = Random(seed)
    word_syllables = (
        rng.choices(_SYLLABLES, k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def numbered(texts: Sequence[str | None]) -> list[tuple[int | None, str | None]]:
    """Assign sequential IDs, then append a duplicate row, a duplicate ID with new text, and two null-ID rows."""
    rows = list(enumerate(texts))
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_text(70, 9001)),
        (None, generate_text(60, 9002)),
        (None, None),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], clashing: Iterable[str] = ()
) -> DataFrame:
    """Create a three-partition DataFrame of ``doc_id`` and ``text``, plus a constant column per ``clashing`` name."""
    docs = create_small_df(spark, rows, "doc_id long, text string").repartition(3)
    return docs.select("*", *(F.lit("extra").alias(name) for name in clashing))


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
