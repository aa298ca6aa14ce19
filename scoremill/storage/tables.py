"""Output tables with a declared schema, backed by a Parquet folder or the Spark catalog."""

import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from scoremill.schemas import SchemaError, conform_to_schema
from scoremill.session import session_settings
from scoremill.storage import files
from scoremill.storage.scratch import materialize

SNAPSHOT_LOG = "_commits"
_STREAM_LOG = "_spark_metadata"
_COMPLETE = "_COMPLETE"
_REPLACED = "_replaced"
_INCOMING = "_incoming"
_STAGING = "_staging"

# The v1 committer publishes files only after the whole job succeeds, so a failed run adds no rows.
_V1_COMMITTER_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "1"}


class TableInUseError(RuntimeError):
    """Raised when a write would hide or duplicate rows in a table owned by another job."""


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).filter(F.lit(False))


def table_folder(dataset: str, name: str) -> str:
    """Return a table's path, validating the name to prevent path traversal."""
    if "/" not in dataset:
        raise ValueError(f"this job needs a folder as its dataset, such as ./{dataset}")
    return f"{dataset.rstrip('/')}/{_validate_name(name)}"


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9]\w*", name, re.ASCII):
        raise ValueError(
            f"a table name is made of letters, digits and underscores, not {name!r}"
        )
    return name


def _quote_identifier(identifier: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in identifier.split("."))


@dataclass
class Table(ABC):
    """A table that is created on first use and enforces its schema on write."""

    spark: SparkSession
    dataset: str
    name: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        self._columns_checked = False

    @abstractmethod
    def location(self) -> str | None:
        """The folder that holds the table, or None while the table does not exist."""

    def read(self) -> DataFrame:
        """The table's rows; none if it does not exist yet."""
        if self.location() is None:
            return empty_dataframe(self.spark, self.schema)
        return self._load(self.schema).select(*self.schema.names)

    def read_as_stored(self) -> DataFrame:
        """Read an existing table using its stored schema."""
        if self.location() is None:
            raise FileNotFoundError(f"there is no table {self.name} in {self.dataset}")
        return self._load(None) if self._has_data() else self.read()

    def read_partitions(self, values: Iterable[int | str]) -> DataFrame:
        """Read the rows whose first partition column is in ``values``."""
        return self.read().filter(F.col(self.partition_by[0]).isin(list(values)))

    def conformed(self, df: DataFrame) -> DataFrame:
        """Conform a DataFrame to the table's schema, raising if it is incompatible."""
        return conform_to_schema(df, self.schema)

    def write(self, df: DataFrame, *, replace: bool = False) -> None:
        """Append rows, creating the table if needed. With ``replace``, overwrite the table.

        An overwrite is staged and swapped in once complete, so a failed run leaves the old table
        intact. The old table is archived rather than deleted; ``retired`` lists its location.
        """
        self._finish_swap()
        writer = self._writer(df).partitionBy(*self.partition_by).mode("append")
        self._fill(lambda table: table._save(writer), replace)

    def insert(self, df: DataFrame) -> DataFrame:
        """Append rows and return them as written, even if they were derived from this table.

        The result remains readable until the table is overwritten.
        """
        inserted_df = materialize(self.conformed(df))
        self.write(inserted_df)
        return inserted_df

    @contextmanager
    def staging_folder(self) -> Iterator[str]:
        """Yield a temporary staging path on the table's file system, for use with ``take_files``."""
        folder = files.ManagedFolder(self.spark, self._home(), _STAGING)
        try:
            # Use a subfolder because Spark treats underscore-prefixed folders as hidden.
            yield f"{folder.path}/rows"
        finally:
            folder.remove()

    def take_files(self, staging_path: str, *, replace: bool = False) -> None:
        """Move staged Parquet files into an unpartitioned table. See ``write`` for ``replace``."""
        self._finish_swap()
        empty_writer = self._writer(empty_dataframe(self.spark, self.schema)).mode(
            "append"
        )
        file_names = files.children(self.spark, staging_path)

        def move_staged_files(table: Table) -> None:
            if not file_names or table.location() is None:
                table._save(empty_writer)
            location = table.location()
            for name in file_names:
                files.rename(self.spark, f"{staging_path}/{name}", f"{location}/{name}")
            table._refresh()

        self._fill(move_staged_files, replace)

    @abstractmethod
    def retired(self) -> list[str]:
        """List the folders or tables archived by overwrites. Cleanup is left to their owner."""

    @abstractmethod
    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""

    def require_unused(self) -> None:
        """Raise if the table has already been written to and so cannot be a new stream's sink.

        Spark's file sink keeps a metadata log in the table, and readers see only the logged files.
        A stream therefore cannot share a table with batch jobs or take over from another checkpoint.
        """
        if self._has_data() or self._has_streamed_batches():
            raise TableInUseError(
                f"table {self.name} was written by another job; "
                "resume from that job's checkpoint or choose a new table"
            )

    def start_stream(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming append with exactly-once semantics."""
        return self._start(writer.format("parquet").partitionBy(*self.partition_by))

    @abstractmethod
    def _load(self, schema: StructType | None) -> DataFrame: ...

    @abstractmethod
    def _save(self, writer: DataFrameWriter) -> None: ...

    @abstractmethod
    def _home(self) -> str: ...

    @abstractmethod
    def _refresh(self) -> None: ...

    @abstractmethod
    def _replace(self, write_fn: Callable[["Table"], None]) -> None: ...

    @abstractmethod
    def _finish_swap(self) -> None:
        """Swap in any fully staged replacement, including one left by an interrupted run."""

    @abstractmethod
    def _start(self, writer: DataStreamWriter) -> StreamingQuery: ...

    def _fill(self, write_fn: Callable[["Table"], None], overwrite: bool) -> None:
        if overwrite and self.location() is not None:
            self._replace(write_fn)
        elif self._has_streamed_batches():
            raise TableInUseError(
                f"table {self.name} belongs to a stream; choose a new table"
            )
        else:
            write_fn(self)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = self.conformed(df)
        self._check_stored_columns()
        if self.partition_by:
            # Rebalance to avoid small files and to split partitions too large for a single task.
            df = df.hint("rebalance", *self.partition_by)
        return df.write.options(**_V1_COMMITTER_OPTIONS)

    def _has_data(self) -> bool:
        location = self.location()
        return location is not None and bool(files.children(self.spark, location))

    def _has_streamed_batches(self) -> bool:
        location = self.location()
        if location is None:
            return False
        return bool(files.children(self.spark, f"{location}/{_STREAM_LOG}"))

    def _check_stored_columns(self) -> None:
        """Validate the stored table type and schema once, to avoid writing to an unrelated table."""
        if not self._columns_checked and self._has_data():
            if files.exists(self.spark, f"{self.location()}/{SNAPSHOT_LOG}"):
                raise TableInUseError(
                    f"{self.name} is a snapshot table; choose a new table"
                )
            stored_schema = (
                self._load(None).drop(*self.partition_by).schema.simpleString()
            )
            fields = [
                field for field in self.schema if field.name not in self.partition_by
            ]
            declared_schema = StructType(fields).simpleString()
            if stored_schema != declared_schema:
                raise SchemaError(
                    f"table {self.name} holds {stored_schema}, not {declared_schema}"
                )
        self._columns_checked = True


class FolderTable(Table):
    """A table stored as plain Parquet files under ``<dataset>/<name>``."""

    @property
    def path(self) -> str:
        """The table's path, whether or not it exists yet."""
        return table_folder(self.dataset, self.name)

    def location(self) -> str | None:
        return self.path if files.exists(self.spark, self.path) else None

    def partition_values(self) -> list[str]:
        """List the first partition column's values from folder names, without reading data."""
        return [
            name.partition("=")[2] for name in files.children(self.spark, self.path)
        ]

    def read_partitions(self, values: Iterable[int | str]) -> DataFrame:
        """Read the given partitions without listing the files of other partitions."""
        requested_paths = (
            f"{self.path}/{self.partition_by[0]}={value}" for value in values
        )
        existing_paths = [
            path for path in requested_paths if files.exists(self.spark, path)
        ]
        if not existing_paths:
            return empty_dataframe(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*existing_paths)
        )

    def insert(self, df: DataFrame) -> DataFrame:
        """Append and return rows. Unpartitioned tables move the staged files to avoid a rewrite."""
        if self.partition_by:
            return super().insert(df)
        with self.staging_folder() as staging_path:
            materialize(self.conformed(df), staging_path)
            (materialized_path,) = (
                f"{staging_path}/{name}"
                for name in files.children(self.spark, staging_path)
            )
            target_paths = [
                f"{self.path}/{name}"
                for name in files.children(self.spark, materialized_path)
            ]
            self.take_files(materialized_path)
        return self.spark.read.schema(self.schema).parquet(*target_paths)

    def replace_partitions(self, df: DataFrame) -> None:
        writer = self._writer(df).partitionBy(*self.partition_by)
        self._save(writer.mode("overwrite").option("partitionOverwriteMode", "dynamic"))

    def swap_partitions(self, df: DataFrame, values: Collection[str]) -> None:
        """Replace the given partitions with ``df`` one at a time, archiving the old ones."""
        partition_col = self.partition_by[0]
        archive_path = self._retirement()
        with self.staging_folder() as staging_path:
            self._writer(df).partitionBy(*self.partition_by).mode("append").parquet(
                staging_path
            )
            for partition in (f"{partition_col}={value}" for value in values):
                for source, target in (
                    (self.path, archive_path),
                    (staging_path, self.path),
                ):
                    if files.exists(self.spark, f"{source}/{partition}"):
                        files.make_folder(self.spark, target)
                        files.rename(
                            self.spark, f"{source}/{partition}", f"{target}/{partition}"
                        )
        self._refresh()

    def retired(self) -> list[str]:
        archive_root = f"{self._home()}/{_REPLACED}"
        names = files.children(self.spark, archive_root)
        archive_paths = [
            f"{archive_root}/{name}"
            for name in names
            if name.partition("-")[0] == self.name
        ]
        return [path for path in archive_paths if files.children(self.spark, path)]

    def is_complete(self) -> bool:
        """Return whether the table has a completion marker."""
        return files.exists(self.spark, f"{self.path}/{_COMPLETE}")

    def write_complete(self, df: DataFrame) -> None:
        """Overwrite the table and add a completion marker so that a restarted job can skip it."""
        self.write(df, replace=True)
        files.create_text(self.spark, f"{self.path}/{_COMPLETE}", "")

    def _load(self, schema: StructType | None) -> DataFrame:
        return self.spark.read.load(self.path, format="parquet", schema=schema)

    def _save(self, writer: DataFrameWriter) -> None:
        writer.parquet(self.path)

    def _home(self) -> str:
        return self.dataset.rstrip("/")

    def _refresh(self) -> None:
        self.spark.catalog.refreshByPath(self.path)

    def _replace(self, write_fn: Callable[[Table], None]) -> None:
        with self.staging_folder() as staging_path:
            staging_table = replace(self, dataset=staging_path)
            write_fn(staging_table)
            files.rename(self.spark, staging_table.path, self._incoming())
        self._finish_swap()

    def _finish_swap(self) -> None:
        if not files.exists(self.spark, self._incoming()):
            return
        if self.location() is not None:
            archive_path = self._retirement()
            files.make_folder(self.spark, archive_path.rpartition("/")[0])
            files.rename(self.spark, self.path, archive_path)
        files.rename(self.spark, self._incoming(), self.path)
        self._refresh()

    def _incoming(self) -> str:
        return f"{self._home()}/{_INCOMING}-{self.name}"

    def _retirement(self) -> str:
        return f"{self._home()}/{_REPLACED}/{self.name}-{uuid.uuid4().hex}/old"

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        return writer.start(self.path)


class CatalogTable(Table):
    """The table ``<dataset>.<name>`` in an existing database of the session's catalog."""

    @property
    def identifier(self) -> str:
        """The table's qualified SQL name."""
        return f"{self.dataset}.{self.name}"

    def location(self) -> str | None:
        if not self.spark.catalog.tableExists(self.identifier):
            return None
        details_df = self.spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name)", {"name": self.identifier}
        )
        return details_df.filter(F.col("col_name") == "Location").first()["data_type"]

    def retired(self) -> list[str]:
        tables = self.spark.catalog.listTables(
            self.dataset, f"{self.name}_{_REPLACED}_*"
        )
        return [f"{self.dataset}.{table.name}" for table in tables]

    def replace_partitions(self, df: DataFrame) -> None:
        if self.location() is None:
            self.write(df)
            return
        dynamic_overwrite_conf = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
        with session_settings(df.sparkSession, dynamic_overwrite_conf):
            self._writer(df).insertInto(self.identifier, overwrite=True)

    def _load(self, schema: StructType | None) -> DataFrame:
        self._refresh()
        return self.spark.table(self.identifier)

    def _save(self, writer: DataFrameWriter) -> None:
        writer.saveAsTable(self.identifier, format="parquet")

    def _home(self) -> str:
        return self.spark.catalog.getDatabase(self.dataset).locationUri

    def _refresh(self) -> None:
        self.spark.catalog.refreshTable(self.identifier)

    def _replace(self, write_fn: Callable[[Table], None]) -> None:
        staging_table = self._beside(f"{_STAGING}_{uuid.uuid4().hex}")
        write_fn(staging_table)
        staging_table._rename_to(self._beside(_INCOMING))
        self._finish_swap()

    def _finish_swap(self) -> None:
        incoming_table = self._beside(_INCOMING)
        if incoming_table.location() is None:
            return
        if self.location() is not None:
            self._rename_to(self._beside(f"{_REPLACED}_{uuid.uuid4().hex}"))
        incoming_table._rename_to(self)

    def _beside(self, suffix: str) -> "CatalogTable":
        return replace(self, name=f"{self.name}_{suffix}")

    def _rename_to(self, target: "CatalogTable") -> None:
        old_name, new_name = (
            _quote_identifier(table.identifier) for table in (self, target)
        )
        self.spark.sql(f"ALTER TABLE {old_name} RENAME TO {new_name}")
        if self.partition_by:
            # After a rename, the catalog's partition locations may still point to the old path.
            self.spark.sql(f"REPAIR TABLE {new_name} SYNC PARTITIONS")

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        return writer.toTable(self.identifier)


def open_table(
    spark: SparkSession,
    dataset: str,
    name: str,
    schema: StructType,
    partition_by: tuple[str, ...] = (),
) -> Table:
    """Open a table. ``dataset`` is a path if it contains a slash, otherwise a database name."""
    if not dataset:
        raise ValueError("an output dataset is required")
    table_cls = FolderTable if "/" in dataset else CatalogTable
    return table_cls(spark, dataset, _validate_name(name), schema, partition_by)
