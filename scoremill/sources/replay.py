"""Replay captured rows, unchanged, into log files and topics."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremill.functions.time import floor_div
from scoremill.sources.topics import FolderTopic
from scoremill.storage import files
from scoremill.storage.scratch import temporary_folder

_LINES_PER_PART = 100_000


@dataclass(frozen=True)
class Replay:
    """Numbered batches held in a staging folder until they are moved into a watched folder."""

    spark: SparkSession
    waiting: str
    folder: str

    @property
    def topic(self) -> FolderTopic:
        """The watched folder as a topic."""
        return FolderTopic(self.folder)

    def pending(self) -> list[int]:
        """Return the IDs of the undelivered batches in ascending order."""
        names = files.children(self.spark, self.waiting)
        return sorted(int(name.removeprefix("delivery=")) for name in names)

    def deliver(self, batch_id: int) -> None:
        """Move one batch into the watched folder. This is a no-op for an empty batch."""
        source = f"{self.waiting}/delivery={batch_id}"
        if files.exists(self.spark, source):
            files.rename(self.spark, source, f"{self.folder}/delivery{batch_id}")


@contextmanager
def restored_logs(lines: DataFrame) -> Iterator[str]:
    """Yield a temporary folder containing the captured lines as text files."""
    with temporary_folder(lines.sparkSession, "logs") as folder:
        _write_log_files(lines, folder, "file_name")
        yield folder


@contextmanager
def replayed_logs(lines: DataFrame, num_batches: int) -> Iterator[Replay]:
    """Yield a replay of all captured log files, batched by file name hash regardless of time."""
    with _create_replay(lines.sparkSession) as replay:
        batched = lines.withColumn(
            "delivery", F.pmod(F.xxhash64("file_name"), F.lit(num_batches))
        )
        _write_log_files(batched, replay.waiting, "delivery", "file_name")
        yield replay


@contextmanager
def replayed_topic(messages: DataFrame, batch_id: Column) -> Iterator[Replay]:
    """Yield a replay of captured messages, batched by the integer expression ``batch_id``."""
    with _create_replay(messages.sparkSession) as replay:
        messages.withColumn("delivery", batch_id).write.parquet(
            replay.waiting, partitionBy="delivery"
        )
        yield replay


def publish_periods(messages: DataFrame, num_periods: int) -> Column:
    """Return a batch ID column that buckets publish times into ``num_periods`` equal intervals."""
    publish_ms = F.unix_millis("publish_time")
    min_ms, max_ms = messages.agg(F.min(publish_ms), F.max(publish_ms)).first()
    if min_ms is None:
        return F.lit(0)
    period = floor_div(publish_ms - min_ms, (max_ms - min_ms) // num_periods + 1)
    return F.least(F.greatest(period, F.lit(0)), F.lit(num_periods - 1))


@contextmanager
def _create_replay(spark: SparkSession) -> Iterator[Replay]:
    with temporary_folder(spark, "replay") as folder:
        replay = Replay(spark, f"{folder}/waiting", f"{folder}/delivered")
        files.make_folder(spark, replay.folder)
        yield replay


def _write_log_files(lines: DataFrame, folder: str, *partition_cols: str) -> None:
    """Write each log as part files, so that large logs can be processed in parallel.

    Each part's path encodes the log name and the part's first line number, so the readers in
    ``sources.logs`` can restore both.
    """
    first_line = floor_div(F.col("line_no") - 1, _LINES_PER_PART) * _LINES_PER_PART + 1
    partition_cols = (*partition_cols, "first_line")
    parts = lines.withColumn("first_line", first_line).hint(
        "rebalance", *partition_cols
    )
    sorted_lines = parts.sortWithinPartitions(*partition_cols, "line_no").select(
        *partition_cols, "raw_line"
    )
    sorted_lines.write.mode("append").partitionBy(*partition_cols).text(folder)
