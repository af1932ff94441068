"""JDBC access to relational database tables."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import (
    AbstractContextManager,
    closing,
    contextmanager,
    nullcontext,
    suppress,
)
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from roadpulse.functions.sql import all_of, comma_separated

# Maximum concurrent connections per read or write, and rows per round trip.
NUM_CONNECTIONS = 8
JDBC_BATCH_SIZE = 10_000

_COLUMN_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE PRECISION",
    "boolean": "BOOLEAN",
    "string": "TEXT",
    "timestamp_ntz": "TIMESTAMP",
}


@dataclass(frozen=True)
class Database:
    """A PostgreSQL or Derby database. Its JDBC driver JAR must be on Spark's classpath."""

    spark: SparkSession
    url: str = field(repr=False)
    credentials: Mapping[str, str] = field(default_factory=dict, repr=False)

    @staticmethod
    def is_configured() -> bool:
        return "DB_URL" in os.environ or "DB_HOST" in os.environ

    @classmethod
    def from_environment(cls, spark: SparkSession) -> Database:
        """Return the database configured through environment variables.

        ``DB_URL`` is a full JDBC URL. If it is not set, a PostgreSQL URL is built from
        ``DB_HOST``, ``DB_PORT`` and ``DB_NAME``. ``DB_USER`` and ``DB_PASS`` apply in both cases.
        """
        if not cls.is_configured():
            raise RuntimeError(
                "Set DB_URL, or DB_HOST and DB_NAME, to name the database"
            )
        env = os.environ
        url = env.get("DB_URL")
        if not url:
            server = f"{env['DB_HOST']}:{env.get('DB_PORT', '5432')}"
            url = f"jdbc:postgresql://{server}/{env['DB_NAME']}"
        credential_vars = {"user": "DB_USER", "password": "DB_PASS"}
        return cls(
            spark,
            url,
            {key: env[var] for key, var in credential_vars.items() if var in env},
        )

    @classmethod
    @contextmanager
    def embedded(cls, spark: SparkSession) -> Iterator[Database]:
        """Yield a temporary in-memory Derby database, which tasks can only access in local mode."""
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                "Executors cannot see an embedded database; set DB_URL or DB_HOST"
            )
        # Prevent Derby from writing a log file to the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        url = f"jdbc:derby:memory:roadpulse_{uuid.uuid4().hex}"
        cls(spark, f"{url};create=true").execute()
        try:
            yield cls(spark, url)
        finally:
            # Derby raises an exception even when the drop succeeds.
            with suppress(Py4JJavaError):
                cls(spark, f"{url};drop=true").execute()

    @classmethod
    def configured_or_embedded(
        cls, spark: SparkSession
    ) -> AbstractContextManager[Database]:
        """Return a context manager for the configured database, or else a temporary embedded one."""
        if cls.is_configured():
            return nullcontext(cls.from_environment(spark))
        return cls.embedded(spark)

    def read(self, table: str, split_on: str) -> DataFrame:
        """Read a table in parallel, range-partitioned on the integer column ``split_on``."""
        reader = self.spark.read.format("jdbc").options(
            url=self.url,
            fetchsize=JDBC_BATCH_SIZE,
            preferTimestampNTZ=True,
            **self.credentials,
        )
        lower_bound, upper_bound = self._bounds(table, split_on)
        df = reader.options(
            dbtable=_validate_identifier(table),
            partitionColumn=split_on,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=NUM_CONNECTIONS,
        ).load()
        return df.toDF(*(name.lower() for name in df.columns))

    def append(self, df: DataFrame, table: str) -> None:
        df.write.format("jdbc").mode("append").options(
            url=self.url,
            dbtable=_validate_identifier(table),
            batchsize=JDBC_BATCH_SIZE,
            numPartitions=NUM_CONNECTIONS,
            **self.credentials,
        ).save()

    def create(
        self,
        table: str,
        schema: str,
        generate_ids: bool = False,
        compared: Sequence[str] = (),
    ) -> None:
        """Create a table if it does not exist. A column named ``id`` becomes the primary key.

        Derby cannot compare CLOB values, so string columns listed in ``compared`` use VARCHAR.
        """
        if self._has(table):
            return

        def get_sql_type(column: StructField) -> str:
            spark_type = column.dataType.simpleString()
            if spark_type == "string" and self.url.startswith("jdbc:derby"):
                return "VARCHAR(32672)" if column.name in compared else "CLOB"
            return _COLUMN_TYPES[spark_type]

        primary_key_clause = (
            f"{' GENERATED BY DEFAULT AS IDENTITY' if generate_ids else ''} PRIMARY KEY"
        )
        column_defs = ", ".join(
            f"{c.name} {get_sql_type(c)}{primary_key_clause if c.name == 'id' else ''}"
            for c in StructType.fromDDL(schema)
        )
        self.execute(f"CREATE TABLE {_validate_identifier(table)} ({column_defs})")

    def insert_new(
        self,
        df: DataFrame,
        table: str,
        key: Sequence[str],
        delete_from: str | None = None,
    ) -> None:
        """Insert the rows whose key is not already in the table.

        Executors write to a staging table, where task retries may leave duplicates, so the insert
        deduplicates by key. If ``delete_from`` is set, the same transaction deletes the rows of
        that table whose ``id`` matches a staged key.
        """
        table = _validate_identifier(table)
        staging_table = f"work_{uuid.uuid4().hex}"
        dtypes = dict(df.dtypes)
        columns = comma_separated(df.columns)
        join_condition = all_of(f"t.{column} = n.{column}" for column in key)
        group_by_cols = comma_separated(f"n.{column}" for column in key)
        statements = [
            f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table} w JOIN ("
            f" SELECT min(n.id) AS first_id FROM {staging_table} n LEFT JOIN {table} t ON {join_condition}"
            f" WHERE t.{key[0]} IS NULL GROUP BY {group_by_cols}) f ON w.id = f.first_id"
        ]
        if delete_from:
            ids_query = f"SELECT {comma_separated(key)} FROM {staging_table}"
            statements.append(
                f"DELETE FROM {_validate_identifier(delete_from)} WHERE id IN ({ids_query})"
            )

        column_defs = comma_separated(
            f"{name} {dtype}" for name, dtype in dtypes.items()
        )
        self.create(
            staging_table, f"id bigint, {column_defs}", generate_ids=True, compared=key
        )
        try:
            self.append(df, staging_table)
            self.execute(*statements)
        finally:
            self.execute(f"DROP TABLE {staging_table}")

    def execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self._statement() as statement:
            connection = statement.getConnection()
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    statement.executeUpdate(sql)
                connection.commit()
            finally:
                connection.rollback()

    def _has(self, table: str) -> bool:
        with self._statement() as statement:
            try:
                statement.executeQuery(
                    f"SELECT 1 FROM {_validate_identifier(table)} WHERE 1 = 0"
                )
            except Py4JJavaError:
                return False
        return True

    def _bounds(self, table: str, column: str) -> tuple[int, int]:
        with self._statement() as statement:
            result = statement.executeQuery(
                f"SELECT min({column}), max({column}) FROM {_validate_identifier(table)}"
            )
            result.next()
            return result.getLong(1), result.getLong(2)

    @contextmanager
    def _statement(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.credentials.items():
            properties.setProperty(key, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            with closing(connection.createStatement()) as statement:
                yield statement


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?", name):
        raise ValueError(f"{name!r} is not a table name")
    return name
