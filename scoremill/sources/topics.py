"""Message topics. Every implementation yields ``message_id, publish_time, payload, attributes``."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoremill.schemas import BROKER_RECORDS, MESSAGES, conform_to_schema
from scoremill.session import session_settings
from scoremill.storage import files

# A Kafka message ID is the partition number followed by this many bits of offset.
_OFFSET_BITS = 47

# A task writing to two output partitions sorts its rows first, unless it may open over two writers.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}

DeadLetterHandler = Callable[[DataFrame], None]


class Topic(ABC):
    """Interface for publishing and subscribing to score or play messages."""

    options: Mapping[str, str]

    @abstractmethod
    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream the topic's messages, starting from the earliest retained message."""

    @abstractmethod
    def publish(self, messages: DataFrame) -> None:
        """Append rows of ``payload`` and ``attributes``; the topic adds IDs and publish times."""

    @property
    def is_paced(self) -> bool:
        """Whether an option such as ``maxOffsetsPerTrigger`` limits the micro-batch size."""
        return any(name.lower().endswith("pertrigger") for name in self.options)


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A topic backed by a Parquet file or folder tree. Supports only one publisher at a time."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        return _stream_parquet(spark, self.path, MESSAGES, self.options)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the messages published so far as a batch DataFrame."""
        return spark.read.schema(MESSAGES).parquet(self.path, recursiveFileLookup=True)

    def publish(
        self, messages: DataFrame, on_dead_letter: DeadLetterHandler | None = None
    ) -> None:
        """Write the messages to a staging folder, then commit them atomically.

        If ``on_dead_letter`` is given, rows with a null payload go to it instead, before the commit.
        """
        spark = messages.sparkSession
        first_id = self._next_message_id(spark)
        enriched = messages.withColumns(
            {
                "message_id": F.monotonically_increasing_id() + first_id,
                "publish_time": F.current_timestamp(),
            }
        )
        staging = files.ManagedFolder(spark, self.path, "_publishing")
        df = conform_to_schema(enriched, MESSAGES)
        batch_path = f"{self.path}/from-{first_id:019d}"
        if on_dead_letter is None:
            df.write.mode("append").parquet(staging.path)
            files.rename(spark, staging.path, batch_path)
            return
        try:
            valid_path, dead_letter_path = _write_split_by_payload(df, staging.path)
            on_dead_letter(FolderTopic(dead_letter_path).read(spark))
            files.rename(spark, valid_path, batch_path)
        finally:
            staging.remove()

    def _next_message_id(self, spark: SparkSession) -> int:
        """Return an ID above all existing ones. Batch folders are named after their first ID."""
        names = files.children(spark, self.path)
        if not names:
            return 0
        batch_names = [name for name in names if name.startswith("from-")]
        lower_bound = int(batch_names[-1].removeprefix("from-")) if batch_names else -1
        scan_path = f"{self.path}/{names[-1]}" if batch_names == names else self.path
        (max_id,) = FolderTopic(scan_path).read(spark).agg(F.max("message_id")).first()
        return max(lower_bound, -1 if max_id is None else max_id) + 1


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic that stores attributes as record headers. Requires Spark's Kafka connector."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **self.options,
        }
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, messages: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        to_kafka_records(messages).write.format("kafka").options(**options).save()


@dataclass(frozen=True)
class RecordedTopic(Topic):
    """A read-only topic backed by a folder tree of raw broker records, decoded as Kafka records."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        column_mapping = {
            "partition_id": "partition",
            "record_offset": "offset",
            "publish_time": "timestamp",
            "payload": "value",
        }
        records = _stream_parquet(spark, self.path, BROKER_RECORDS, self.options)
        return from_kafka_records(records.withColumnsRenamed(column_mapping))

    def publish(self, messages: DataFrame) -> None:
        raise ValueError("a recorded topic takes no new messages")


def open_topic(address: str | Topic) -> Topic:
    """Open a topic at ``kafka://host:port/name`` or a folder, with optional ``?option=value``."""
    if isinstance(address, Topic):
        return address
    parts = urlsplit(address)
    if parts.scheme != "kafka":
        folder, _, options = address.partition("?")
        return FolderTopic(folder, dict(parse_qsl(options)))
    name = parts.path.strip("/")
    if not parts.netloc or not name:
        raise ValueError(f"expected kafka://host:port/topic, got {address!r}")
    return KafkaTopic(parts.netloc, name, dict(parse_qsl(parts.query)))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to messages, using the last value for duplicate header keys."""
    headers = F.col("headers")

    def get_last_header_value(key: Column) -> Column:
        matching_headers = F.filter(headers, lambda header: header["key"] == key)
        return F.element_at(matching_headers, -1)["value"].cast("string")

    keys = F.array_distinct(F.array_compact(headers["key"]))
    partition_bits = F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS)
    return records.select(
        (partition_bits + F.col("offset")).alias("message_id"),
        F.col("timestamp").alias("publish_time"),
        F.col("value").cast("string").alias("payload"),
        F.map_from_arrays(keys, F.transform(keys, get_last_header_value)).alias(
            "attributes"
        ),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink records, unkeyed to avoid partition skew from busy teams."""
    headers = F.map_entries("attributes").cast("array<struct<key:string,value:binary>>")
    return messages.select(
        F.col("payload").cast("binary").alias("value"), headers.alias("headers")
    )


def _write_split_by_payload(messages: DataFrame, folder: str) -> list[str]:
    """Write rows with and without a payload to two partitions in one pass; return both paths."""
    spark = messages.sparkSession
    flagged = messages.withColumn("sent", F.isnotnull("payload"))
    with session_settings(spark, _CONCURRENT_WRITER_SETTINGS):
        flagged.write.mode("append").parquet(folder, partitionBy="sent")
    subfolders = [f"{folder}/sent=true", f"{folder}/sent=false"]
    for subfolder in subfolders:
        files.make_folder(spark, subfolder)
    return subfolders


def _stream_parquet(
    spark: SparkSession, path: str, schema: StructType, options: Mapping[str, str]
) -> DataFrame:
    if files.is_file(spark, path):
        # The file stream source requires a folder or a glob, so build a glob for this one file.
        folder, slash, name = path.rpartition("/")
        path = f"{folder}{slash}{{{name}}}"
    options = {"recursiveFileLookup": "true", "maxFileAge": "36500d", **options}
    return spark.readStream.schema(schema).options(**options).parquet(path)
