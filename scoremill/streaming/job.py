"""Run a set of streaming queries as one restartable job."""

import logging
import time
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from scoremill.functions.time import MIN_EPOCH_MS, MAX_EPOCH_MS, MILLISECOND
from scoremill.operators.clock import interval
from scoremill.schemas import TIME_ATTRIBUTE
from scoremill.session import session_settings, get_unset_defaults
from scoremill.sources.progress import ProgressReports
from scoremill.sources.topics import Topic, open_topic
from scoremill.storage import files
from scoremill.storage.tables import Table

logger = logging.getLogger(__name__)

BatchAction = Callable[[DataFrame, int], None]

TRIGGER_INTERVAL = timedelta(seconds=10)

# Later than any event time plus its window duration and allowed lateness.
END_OF_TIME_MS = 2 * MAX_EPOCH_MS

# A watermark delay large enough that no event can close a window, regardless of its timestamp.
_WATERMARK_HOLD_MS = 2 * (MAX_EPOCH_MS - MIN_EPOCH_MS)

_STREAMING = "org.apache.spark.sql.execution.streaming"

_DEFAULT_SETTINGS = {
    # Keep state on disk instead of the heap, and upload only each batch's changelog.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would require a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge sessions within each partition before the shuffle to reduce skew from hot keys.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# On local disk, Spark's default checkpoint file manager spawns several processes per rename.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class _Output:
    rows: DataFrame
    mode: str
    sink: Table | BatchAction


class LiveJob:
    """A group of streaming outputs that share a checkpoint directory and start and stop together.

    Register outputs, then call a ``run_*`` method or ``drain`` as often as needed. A new
    ``LiveJob`` with the same checkpoint and outputs resumes where the previous one stopped.

    By default, the latest event time advances the watermark and closes earlier windows. The job
    also reads an internal stream of progress markers, each declaring the input complete up to a
    timestamp. In two modes, only these markers close windows:

    - With ``backlog``, all windows stay open until ``drain``, so stored messages may arrive in any
      order and in any number of batches. A later job on the same checkpoint may omit this option.
    - With ``progress``, windows close when the broker reports progress past them, even while the
      topic is idle. Wall-clock time is never used.

    ``state_partitions`` sets the number of state store partitions. It cannot change after the first
    run and defaults to the session's shuffle partition count.

    A single score with a far-future timestamp would close every earlier window. With ``max_ahead``,
    scores whose event time exceeds their publish time by more than that are dead-lettered instead.
    ``time_attribute`` names the message attribute that holds a score's event time.

    ``counters`` accumulates metrics across this instance's runs: ``parsed_records``,
    ``parse_errors`` and ``late_rows_dropped``. The last is a lower bound on dropped events, because
    late events are pre-aggregated by team and window before they are dropped. With
    ``stores_counters``, a job that reads scores also persists its parse counts to a table, where
    they are available to other readers and survive restarts.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        state_partitions: int | None = None,
        max_ahead: timedelta | None = None,
        *,
        backlog: bool = False,
        progress: ProgressReports | None = None,
        time_attribute: str = TIME_ATTRIBUTE,
        stores_counters: bool = False,
    ):
        self.spark = spark
        self.checkpoint = files.qualify_path(spark, checkpoint)
        self.state_partitions = state_partitions
        self.max_ahead = max_ahead
        self.time_attribute = time_attribute
        self.stores_counters = stores_counters
        self.counters: Counter[str] = Counter()
        self._progress = progress
        self._hold_ms = _WATERMARK_HOLD_MS if backlog or progress else 0
        self._marks = f"{self.checkpoint}/progress"
        self._outputs: dict[str, _Output] = {}
        self._queries: dict[str, StreamingQuery] = {}
        self._counted_batch: dict[str, int] = {}
        self._paced = False

    def subscribe(self, topic: str | Topic) -> DataFrame:
        """Return a topic's messages as a streaming DataFrame."""
        topic = open_topic(topic)
        self._paced |= topic.is_paced
        return topic.subscribe(self.spark)

    def with_progress(self, df: DataFrame, time_column: str) -> DataFrame:
        """Union ``df`` with one row per progress marker, with only ``time_column`` populated."""
        files.make_folder(self.spark, self._marks)
        markers = self.spark.readStream.text(self._marks)
        marker_ms = F.col("value").cast("long") + self._hold_ms
        marker_time = F.timestamp_millis(marker_ms).alias(time_column)
        return df.unionByName(markers.select(marker_time), allowMissingColumns=True)

    def allowance(self, lateness: timedelta) -> timedelta:
        """Return the watermark delay for an output with the given allowed ``lateness``.

        When only progress markers may close windows, the delay includes the same offset that is
        added to marker timestamps.
        """
        return lateness + self._hold_ms * MILLISECOND

    def append(self, df: DataFrame, table: Table) -> Table:
        """Register an output that appends each finalized row to a table exactly once."""
        if not files.children(self.spark, f"{self._folder_of(table.name)}/offsets"):
            table.require_unused()
        self._add(table.name, _Output(table.conformed(df), "append", table))
        return table

    def for_each_batch(
        self, name: str, df: DataFrame, action: BatchAction, mode: str = "append"
    ) -> None:
        """Register a ``foreachBatch`` output. The last batch may be replayed after a crash."""
        self._add(name, _Output(df, mode, action))

    def pin(self, name: str, value: str) -> None:
        """Store a parameter in the checkpoint and raise if a restart changes its value."""
        stored_value = files.get_or_create_text_file(
            self.spark, f"{self.checkpoint}/parameters/{name}", value
        )
        if stored_value != value:
            raise ValueError(
                f"this checkpoint was started with {name} {stored_value}, not {value}"
            )

    def mark_progress(self, epoch_ms: int) -> None:
        """Mark the input complete up to ``epoch_ms``, as an event with that timestamp would."""
        files.get_or_create_text_file(
            self.spark, f"{self._marks}/{epoch_ms}", str(epoch_ms)
        )

    def run_available(self) -> None:
        """Process all available input and write any windows that close as a result.

        A job that is already ``running`` stays active. Otherwise, it is started and then stopped.
        """
        # A progress report covers only the messages before it, so fetch it first and apply it last.
        progress_ms = self._progress.advance(self.spark) if self._progress else None
        self._catch_up()
        if progress_ms is not None:
            self.mark_progress(progress_ms)
            self._catch_up()

    def drain(self) -> None:
        """Process all available input and permanently close every window; later events are late."""
        # Messages and the marker share a batch only in a newly started job with no rate limit.
        if self._paced or self._queries:
            self._catch_up()
        self.mark_progress(END_OF_TIME_MS)
        self._catch_up()

    @contextmanager
    def running(self, trigger: timedelta = TRIGGER_INTERVAL) -> Iterator[None]:
        """Run the queries on a processing-time trigger for the duration of a ``with`` block."""
        with self._started(processingTime=interval(trigger)):
            yield

    def run_until_cancelled(
        self,
        trigger: timedelta = TRIGGER_INTERVAL,
        is_cancelled: Callable[[], bool] = lambda: False,
    ) -> None:
        """Run until ``is_cancelled`` returns true, a query fails or the process is interrupted."""
        if self._progress:
            # A busy topic always has new data, so each run reads only what was available at its start.
            while not is_cancelled():
                self.run_available()
                time.sleep(trigger.total_seconds())
            return
        with self.running(trigger):
            while not is_cancelled():
                time.sleep(min(trigger.total_seconds(), 1.0))
                self._check_and_count()

    def _catch_up(self) -> None:
        if self._queries:
            for query in self._queries.values():
                query.processAllAvailable()
            self._check_and_count()
            return
        with self._started(availableNow=True):
            for query in self._queries.values():
                while not query.awaitTermination(1):
                    self._check_and_count()

    def _add(self, name: str, output: _Output) -> None:
        if name in self._outputs:
            raise ValueError(f"the job already has an output named {name}")
        self._outputs[name] = output

    @contextmanager
    def _started(self, **trigger: str | bool) -> Iterator[None]:
        try:
            # A query copies the session's settings when it starts.
            with session_settings(self.spark, self._settings()):
                for name, output in self._outputs.items():
                    self._queries[name] = self._start(name, output, trigger)
            yield
            self._check_and_count()
        finally:
            for query in self._queries.values():
                query.stop()
            self._queries = {}

    def _settings(self) -> dict[str, str]:
        on_local_disk = self.checkpoint.startswith("file:")
        defaults = _DEFAULT_SETTINGS | (_LOCAL_DISK_SETTINGS if on_local_disk else {})
        settings = get_unset_defaults(self.spark, defaults)
        settings["spark.sql.streaming.noDataMicroBatches.enabled"] = "true"
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        return settings

    def _folder_of(self, output_name: str) -> str:
        return f"{self.checkpoint}/outputs/{output_name}"

    def _start(
        self, name: str, output: _Output, trigger: dict[str, str | bool]
    ) -> StreamingQuery:
        writer = output.rows.writeStream.outputMode(output.mode).trigger(**trigger)
        writer = writer.option("checkpointLocation", self._folder_of(name))
        if isinstance(output.sink, Table):
            return output.sink.start_stream(writer)
        return writer.foreachBatch(output.sink).start()

    def _check_and_count(self) -> None:
        """Raise the exception of any failed query and update the counters from new batches."""
        for name, query in self._queries.items():
            if (error := query.exception()) is not None:
                raise error
            if (last_report := query.lastProgress) is None:
                continue
            last_counted_id = self._counted_batch.get(name, -1)
            # Fetching the full progress history is slow, so do it only when a batch was missed.
            reports = (
                query.recentProgress
                if last_report.batchId > last_counted_id + 1
                else [last_report]
            )
            for report in reports:
                if report.batchId > last_counted_id and _has_executed_batch(report):
                    self._count(name, report)
            self._counted_batch[name] = _last_finished_batch(reports[-1])

    def _count(self, name: str, progress: StreamingQueryProgress) -> None:
        for metrics in progress.observedMetrics.values():
            self.counters.update(metrics.asDict())
        late_row_count = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        if late_row_count and self._outputs[name].mode == "append":
            self.counters["late_rows_dropped"] += late_row_count
            logger.warning(
                "%s dropped at least %d events as too late", name, late_row_count
            )


def _has_executed_batch(report: StreamingQueryProgress) -> bool:
    return "addBatch" in report.durationMs


def _last_finished_batch(report: StreamingQueryProgress) -> int:
    """Return the last completed batch ID. An idle progress report carries the next batch's ID."""
    return report.batchId if _has_executed_batch(report) else report.batchId - 1
