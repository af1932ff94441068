"""Bounded samples for fitting small models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, limit: int, seed: int = 0) -> DataFrame:
    """Sample up to ``limit`` distinct rows by content hash. Small inputs keep all distinct rows.

    Rows are pre-filtered to about twice the limit before sorting. Otherwise every partition
    would send its own top ``limit`` rows to a single task.
    """
    row_hash = F.xxhash64(F.lit(seed), *df.columns)
    candidates = df.filter(F.pmod(row_hash, F.lit(max(df.count(), 1))) < 2 * limit)
    return candidates.distinct().orderBy(row_hash).limit(limit)
