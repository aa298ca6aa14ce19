"""What a broker reports about how far the partitions of a topic have come in event time."""

from pyspark.sql import SparkSession

from scoremill.functions.time import MIN_EPOCH_MS, MAX_EPOCH_MS
from scoremill.schemas import BIGINT, make_schema
from scoremill.storage import files

PROGRESS_REPORTS = make_schema(partition_id=BIGINT, progress_ms=BIGINT)


class ProgressReports:
    """Tracks Parquet reports of ``partition_id, progress_ms`` as they arrive in a folder tree.

    Each report is a watermark: its partition expects no more events before that time. The topic
    watermark is the minimum across partitions, and is undefined until all ``partitions`` report.
    """

    def __init__(self, folder: str, partitions: int):
        self.folder = folder
        self.partitions = partitions
        self._files_read: set[str] = set()
        self._furthest: dict[int, int] = {}
        self._announced = MIN_EPOCH_MS

    def advance(self, spark: SparkSession) -> int | None:
        """Return the topic watermark in epoch ms if it advanced since the last call, else None."""
        self._read_new_files(spark)
        if len(self._furthest) < max(1, self.partitions):
            return None
        watermark_ms = min(*self._furthest.values(), MAX_EPOCH_MS)
        if watermark_ms <= self._announced:
            return None
        self._announced = watermark_ms
        return watermark_ms

    def _read_new_files(self, spark: SparkSession) -> None:
        """Read new reports and keep the maximum per partition, since progress can regress."""
        if not files.exists(spark, self.folder):
            return
        reader = spark.read.schema(PROGRESS_REPORTS).option("recursiveFileLookup", True)
        if (
            new_files := set(reader.parquet(self.folder).inputFiles())
            - self._files_read
        ):
            reports = reader.parquet(*map(files.literal_path, new_files)).dropna()
            for partition, ms in (
                reports.groupBy("partition_id").max("progress_ms").collect()
            ):
                self._furthest[partition] = max(ms, self._furthest.get(partition, ms))
            self._files_read |= new_files
