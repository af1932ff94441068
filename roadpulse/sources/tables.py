"""Parquet tables with idempotent writes, so failed or retried runs never lose or duplicate rows."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadpulse.functions.sql import struct
from roadpulse.sources.folders import Folder

# Spark config key and default for the number of batches between compactions of upserts.
COMPACTION_INTERVAL_KEY = "spark.roadpulse.compactEvery"
DEFAULT_COMPACTION_INTERVAL = 1000

_BATCH_PARTITION_PREFIX = "batch="


class MixedLayoutError(ValueError):
    """Raised when mixing versioned and batch-partitioned layouts would make readers miss rows."""


class Table:
    """A Parquet file or directory with a declared schema."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.folder = Folder(spark, path)
        self.schema = schema

    def exists(self) -> bool:
        return self.folder.exists()

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.folder.current().path)

    def highest(self, column: str) -> int:
        """Return the maximum value of an id column, or 0 if the table is missing or empty."""
        if not self.exists():
            return 0
        return self.read().selectExpr(f"coalesce(max({column}), 0)").first()[0]

    def last_id(self) -> int:
        """Return the ``id`` high-water mark, including deleted and reserved ids."""
        return max([self.highest("id"), *(self.folder / "_retired_ids").numbers("")])

    def retire_ids(self, max_id: int) -> None:
        """Reserve ids up to ``max_id``, so ``last_id`` never drops below it if rows are deleted."""
        marker_dir = self.folder / "_retired_ids"
        if max_id > max(marker_dir.numbers(""), default=0):
            marker_dir.write_text(str(max_id), "")

    def without_stored(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose key is not already in the table."""
        if not self.exists():
            return df
        return df.join(self.read().select(*key).distinct(), list(key), "left_anti")

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if it is missing, even when ``df`` is empty.

        Spark's append mode would also commit task files left behind by a killed run,
        so the files are written to a staging directory first.
        """
        self._refuse_batches()
        target_dir = self.folder.current()
        with self.folder.staging() as staging_dir:
            _conform_to_schema(df, self.schema).write.parquet(staging_dir.path)
            for file_name in staging_dir.names("part-*"):
                (staging_dir / file_name).move_to(target_dir / file_name)

    def append_new(self, df: DataFrame, key: Sequence[str]) -> None:
        """Append only the rows whose key is not already in the table."""
        self.append(self.without_stored(df, key))

    def replace(self, df: DataFrame) -> None:
        """Publish ``df`` as the next table version. ``df`` may be derived from this table."""
        self._prepare_version()
        with self.folder.replacing() as staging_dir:
            _conform_to_schema(df, self.schema).write.parquet(staging_dir.path)

    @contextmanager
    def sifting(self, df: DataFrame, reason_col: str) -> Iterator[DataFrame]:
        """Overwrite the table with the rows whose string column ``reason_col`` is null.

        Yields the rejected rows and publishes the new version on exit. Both partitions are
        written in one pass, and the valid partition is then renamed into place, not copied.
        """
        self._prepare_version()
        schema = f"{self.schema}, {reason_col} string, kept boolean"
        flagged_df = _conform_to_schema(
            df.selectExpr("*", f"{reason_col} IS NULL AS kept"), schema
        )
        with self.folder.staging() as staging_dir, self.folder.replacing() as version_dir:
            flagged_df.write.partitionBy("kept").parquet(staging_dir.path)
            yield self.spark.read.schema(schema).parquet(staging_dir.path).filter(
                "NOT kept"
            )
            valid_dir = staging_dir / "kept=true"
            valid_dir.create()
            valid_dir.move_to(version_dir)

    def _prepare_version(self) -> None:
        """Check the layout and reserve the existing ids before writing a new version.

        The new version may drop rows whose ids are still referenced by audit and alert tables.
        """
        self._refuse_batches()
        if "id" in StructType.fromDDL(self.schema).names:
            self.retire_ids(self.highest("id"))

    def _refuse_batches(self) -> None:
        if self.folder.names(f"{_BATCH_PARTITION_PREFIX}*"):
            raise MixedLayoutError(
                f"{self.path} is written batch by batch and cannot be changed in place;"
                " write the result to another folder"
            )


class BatchTable:
    """A Parquet table partitioned by ``batch``. Each batch is written atomically, exactly once."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.folder = Folder(spark, path)
        self.schema = schema
        self.folder.create()

    def batches(self) -> list[int]:
        return self.folder.numbers(_BATCH_PARTITION_PREFIX)

    def has(self, batch_id: int) -> bool:
        return (self.folder / f"{_BATCH_PARTITION_PREFIX}{batch_id}").exists()

    def add(
        self, df: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Write one batch, unless an earlier attempt already committed it."""
        # If the previous batch exists, the table cannot be versioned, so skip the directory listing.
        if not self.has(batch_id - 1) and self.folder.version():
            raise MixedLayoutError(
                f"{self.path} is replaced as a whole and cannot take batches"
            )
        if not self.has(batch_id):
            with self.folder.publishing(
                f"{_BATCH_PARTITION_PREFIX}{batch_id}"
            ) as staging_dir:
                _conform_to_schema(df, self.schema).write.partitionBy(
                    *partition_by
                ).parquet(staging_dir.path)

    def read(self) -> DataFrame:
        """Read all rows, including the ``batch`` partition column."""
        return self.spark.read.schema(f"{self.schema}, batch bigint").parquet(self.path)

    def read_batch(self, batch_id: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            f"{self.path}/{_BATCH_PARTITION_PREFIX}{batch_id}"
        )

    def latest(self, key: Sequence[str]) -> DataFrame:
        """Return the latest row for each key, treating the batches as upserts."""
        snapshot_dir = self.folder / "_compacted"
        snapshot_batch_id = max(snapshot_dir.numbers("through-"), default=-1)
        df = (
            self.read()
            if snapshot_batch_id < 0
            else self._since_snapshot(snapshot_dir, snapshot_batch_id)
        )
        value_struct = struct(c for c in df.columns if c not in (*key, "batch"))
        latest_values = F.expr(f"max_by({value_struct}, batch) AS newest")
        return df.groupBy(*key).agg(latest_values).select(*key, "newest.*")

    def upsert(self, df: DataFrame, batch_id: int, key: Sequence[str]) -> None:
        """Write a batch of upserts, to be read with ``latest``.

        Periodically writes a compacted snapshot as well, so readers can skip earlier batches.
        """
        self.add(df, batch_id)
        compaction_interval = int(
            self.spark.conf.get(
                COMPACTION_INTERVAL_KEY, str(DEFAULT_COMPACTION_INTERVAL)
            )
        )
        snapshot_dir = self.folder / "_compacted"
        if (
            batch_id - max(snapshot_dir.numbers("through-"), default=-1)
            >= compaction_interval
        ):
            with snapshot_dir.publishing(f"through-{batch_id}") as staging_dir:
                _conform_to_schema(self.latest(key), self.schema).write.parquet(
                    staging_dir.path
                )

    def _since_snapshot(
        self, snapshot_dir: Folder, snapshot_batch_id: int
    ) -> DataFrame:
        snapshot_df = self.spark.read.schema(self.schema).parquet(
            f"{snapshot_dir.path}/through-{snapshot_batch_id}"
        )
        df = snapshot_df.withColumn("batch", F.lit(snapshot_batch_id).cast("bigint"))
        newer_paths = [
            f"{self.path}/{_BATCH_PARTITION_PREFIX}{batch_id}"
            for batch_id in self.batches()
            if batch_id > snapshot_batch_id
        ]
        if not newer_paths:
            return df
        reader = self.spark.read.schema(df.schema.toNullable()).option(
            "basePath", self.path
        )
        return df.unionByName(reader.parquet(*newer_paths))


def _conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, order and cast columns to match ``schema``. Raises if a column is missing."""
    target_schema = StructType.fromDDL(schema)
    return df.select(*target_schema.names).to(target_schema)
