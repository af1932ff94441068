"""Replay a stored table to a streaming job to simulate incoming data."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roadpulse.sources.folders import Folder

_QUANTILE_RELATIVE_ERROR = 0.01


class TableReplayer:
    """Range-partitions a table on an integer column and moves the parts into ``inbox`` in order."""

    def __init__(
        self, rows: DataFrame, order_by: str, base_dir: str, num_parts: int = 3
    ) -> None:
        root = Folder(rows.sparkSession, base_dir)
        self._waiting = root / "waiting"
        self._inbox = root / "inbox"
        self.inbox = self._inbox.path
        boundaries = rows.approxQuantile(
            order_by,
            [n / num_parts for n in range(1, num_parts)],
            _QUANTILE_RELATIVE_ERROR,
        )
        part_expr = " + ".join(
            ["0", *(f"int({order_by} > {int(boundary)})" for boundary in boundaries)]
        )
        # Write each part separately, because a partitioned write sorts each task's entire input.
        for part in range(len(boundaries) + 1):
            part_df = rows.filter(f"{part_expr} = {part}")
            if not part_df.isEmpty():
                part_df.write.parquet((self._waiting / f"part={part}").path)
        self._inbox.create()

    def releases(self) -> Iterator[int]:
        """Atomically move one pending part into the inbox per iteration and yield its number."""
        for part in self._waiting.numbers("part="):
            (self._waiting / f"part={part}").move_to(self._inbox / f"part{part}")
            yield part

    def feed(self, query: StreamingQuery) -> None:
        """Feed each part to a running query as a separate micro-batch, then stop the query."""
        try:
            for _ in self.releases():
                query.processAllAvailable()
        finally:
            query.stop()
