"""Copy-on-write Parquet tables with atomic commits.

Overwriting Parquet in place can lose data on a crash, and it cannot record which input has been
applied. Instead, an update writes its files to a new folder and then publishes a small commit
file. That file maps each partition to its current folder and stores the job's progress metadata.
Readers use the latest commit. A table supports one writer at a time.
"""

import json
import time
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace
from datetime import timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from scoremill.schemas import SchemaError, conform_to_schema
from scoremill.storage import files
from scoremill.storage.tables import (
    SNAPSHOT_LOG,
    TableInUseError,
    empty_dataframe,
    table_folder,
)

# How long a snapshot remains readable after it has been superseded.
RETENTION = timedelta(hours=6)

_ATTACHMENTS = "_attachments"
_UNPARTITIONED_LABEL = "all"


@dataclass(frozen=True)
class Partitioning:
    """A partition spec: the partition column's name and the expression that computes its value."""

    name: str
    label: Column


@dataclass(frozen=True)
class Commit:
    """A table version: the folder of each partition and the writer's metadata (``notes``)."""

    version: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    notes: dict[str, str | int] = field(default_factory=dict)

    def noting(self, **notes: str | int) -> Self:
        """Return a copy with additional metadata, to be recorded by the commit based on it."""
        return replace(self, notes=self.notes | notes)

    def top_folders(self) -> set[str]:
        """Return the top-level data folders, one per update, that this commit references."""
        return {folder.partition("/")[0] for folder in self.folders.values()}


def is_snapshot_table(spark: SparkSession, dataset: str, name: str) -> bool:
    """Return whether the named table exists as a snapshot table."""
    return "/" in dataset and files.exists(
        spark, _layout_file(table_folder(dataset, name))
    )


def _layout_file(table_path: str) -> str:
    return f"{table_path}/{SNAPSHOT_LOG}/_layout.json"


class SnapshotTable:
    """A table with snapshot isolation: readers never see a partial update.

    A writer deletes only its own data folders, once they have been superseded for ``retention``.
    """

    def __init__(
        self,
        spark: SparkSession,
        dataset: str,
        name: str,
        schema: StructType,
        partitioning: Partitioning | None = None,
        retention: timedelta = RETENTION,
    ):
        self.spark = spark
        self.dataset = dataset
        self.name = name
        self.path = table_folder(dataset, name)
        self.schema = schema
        self.partitioning = partitioning
        self.retention = retention
        self._known_version = self._listed_version()
        self._written: list[files.ManagedFolder] = []
        self._superseded_at: dict[str, float] = {}

    @classmethod
    def for_reading(cls, spark: SparkSession, dataset: str, name: str) -> Self:
        """Open an existing table using its stored schema."""
        if not is_snapshot_table(spark, dataset, name):
            raise FileNotFoundError(f"there is no snapshot table {name} in {dataset}")
        layout = json.loads(
            files.read_text(spark, _layout_file(table_folder(dataset, name)))
        )
        return cls(spark, dataset, name, StructType.fromJson(layout["schema"]))

    def current(self) -> Commit:
        """The newest commit; version 0 for a table that does not exist yet."""
        version = self._known_version
        while files.exists(self.spark, self._commit_file(version + 1)):
            version += 1
        self._known_version = version
        if version == 0:
            return Commit()
        return Commit(
            **json.loads(files.read_text(self.spark, self._commit_file(version)))
        )

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        return self.rows_of(self.current())

    def rows_of(
        self, commit: Commit, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the table as of ``commit``, optionally limited to the given partitions."""
        folders = commit.folders
        partition_values = (
            folders.keys() if partitions is None else folders.keys() & set(partitions)
        )
        if not partition_values:
            return empty_dataframe(self.spark, self.schema)
        paths = [f"{self.path}/{folders[value]}" for value in sorted(partition_values)]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def commit(
        self,
        rows: DataFrame,
        after: Commit | None = None,
        replacing: Iterable[str] | None = None,
        label: str = _UNPARTITIONED_LABEL,
    ) -> None:
        """Atomically overwrite the partitions in ``replacing``, or the whole table, with ``rows``.

        ``after`` is the base commit from which the rows were derived. If another writer has
        committed since, this raises ``FileExistsError`` and leaves that writer's commit in place.
        For an unpartitioned table, ``label`` is used as the partition value for all rows.
        """
        base_commit = after or self.current()
        if not self._written:
            self._claim_folder()
        folder = files.ManagedFolder(
            self.spark, self.path, f"v{base_commit.version + 1}"
        )
        self._written.append(folder)
        new_folders = self._write(conform_to_schema(rows, self.schema), folder, label)

        replaced_partitions = set(
            base_commit.folders | new_folders if replacing is None else replacing
        )
        if not new_folders.keys() <= replaced_partitions:
            raise ValueError(
                f"rows lie outside the replaced partitions {sorted(replaced_partitions)}"
            )
        unchanged_folders = {
            value: path
            for value, path in base_commit.folders.items()
            if value not in replaced_partitions
        }
        commit = Commit(
            base_commit.version + 1, unchanged_folders | new_folders, base_commit.notes
        )
        files.create_text(
            self.spark, self._commit_file(commit.version), json.dumps(asdict(commit))
        )
        self._clear_superseded(commit)

    def superseded(self) -> list[str]:
        """List data folders of earlier commits that are no longer referenced and can be expired."""
        current_commit = self.current()
        return [
            f"{self.path}/{name}"
            for name in files.children(self.spark, self.path)
            if int(name.removeprefix("v").partition("-")[0]) < current_commit.version
            and name not in current_commit.top_folders()
        ]

    def attach(self, rows: DataFrame) -> str:
        """Store data too large for commit metadata, and return a name to reference it by."""
        folder = files.ManagedFolder(self.spark, f"{self.path}/{_ATTACHMENTS}", "rows")
        rows.write.mode("append").parquet(folder.path)
        return folder.name

    def read_attachment(self, name: str | None, schema: StructType) -> DataFrame:
        """Read data stored by ``attach``, or return an empty DataFrame if ``name`` is None."""
        if name is None:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            f"{self.path}/{_ATTACHMENTS}/{name}"
        )

    def _write(
        self, rows: DataFrame, folder: files.ManagedFolder, label: str
    ) -> dict[str, str]:
        """Write the rows and return each partition's path relative to the table root."""
        if self.partitioning is None:
            rows.write.mode("append").parquet(folder.path)
            return {label: folder.name}
        partition_col = self.partitioning.name
        partitioned_df = rows.withColumn(partition_col, self.partitioning.label).hint(
            "rebalance", partition_col
        )
        partitioned_df.write.mode("append").partitionBy(partition_col).parquet(
            folder.path
        )
        partition_folders = files.children(self.spark, folder.path)
        return {
            name.removeprefix(f"{partition_col}="): f"{folder.name}/{name}"
            for name in partition_folders
        }

    def _claim_folder(self) -> None:
        """Record the layout of a new table, or raise if the folder holds an incompatible table."""
        is_snapshot = is_snapshot_table(self.spark, self.dataset, self.name)
        if not is_snapshot and files.children(self.spark, self.path):
            raise TableInUseError(
                f"{self.path} holds a plain table; choose a new table name"
            )
        partition_col = self.partitioning.name if self.partitioning else None
        layout = json.dumps(
            {"schema": self.schema.jsonValue(), "partitioning": partition_col}
        )
        if (
            files.get_or_create_text_file(self.spark, _layout_file(self.path), layout)
            != layout
        ):
            raise SchemaError(
                f"table {self.name} has other columns or partitions than this job's"
            )

    def _clear_superseded(self, commit: Commit) -> None:
        """Delete this writer's superseded data folders once their retention period has passed."""
        now = time.monotonic()
        active_folders = commit.top_folders()
        for folder in [
            folder for folder in self._written if folder.name not in active_folders
        ]:
            age_seconds = now - self._superseded_at.setdefault(folder.name, now)
            if age_seconds >= self.retention.total_seconds():
                folder.remove()
                self._written.remove(folder)
                del self._superseded_at[folder.name]

    def _listed_version(self) -> int:
        commit_files = files.children(self.spark, f"{self.path}/{SNAPSHOT_LOG}")
        return int(commit_files[-1].removesuffix(".json")) if commit_files else 0

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/{SNAPSHOT_LOG}/{version:012d}.json"
