"""Read job output tables of any type, by name or with SQL."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scoremill.schemas import require_columns
from scoremill.storage import files
from scoremill.storage.snapshots import SnapshotTable, is_snapshot_table
from scoremill.storage.tables import open_table
from scoremill.storage.upserted import UPSERT_KEY_PROPERTY, UpsertedTable


def read_table(
    spark: SparkSession,
    dataset: str,
    name: str,
    required_schema: StructType | None = None,
) -> DataFrame:
    """Read an existing table's current rows, checking it has the columns in ``required_schema``."""
    required_schema = required_schema or StructType()
    if is_snapshot_table(spark, dataset, name):
        table = SnapshotTable.for_reading(spark, dataset, name)
        if UPSERT_KEY_PROPERTY in table.current().notes:
            table = UpsertedTable.for_reading(spark, dataset, name)
        df = table.read()
    else:
        df = open_table(spark, dataset, name, required_schema).read_as_stored()
    require_columns(df, *required_schema.names)
    return df


def register_views(
    spark: SparkSession, dataset: str, names: list[str] | None = None
) -> None:
    """Register a dataset folder's tables (all by default) as temporary views for ``spark.sql``.

    Each view is a point-in-time snapshot unaffected by later merges. Register it again to refresh.
    """
    for name in files.children(spark, dataset) if names is None else names:
        read_table(spark, dataset, name).createOrReplaceTempView(name)


def run_sql(
    spark: SparkSession, dataset: str, statement: str, args: dict | None = None
) -> DataFrame:
    """Run a SQL statement against the current rows of a dataset's tables, referenced by name.

    It runs in an isolated session with the caller's settings, leaving the caller's views and
    current database unchanged. ``args`` binds the statement's named parameters.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    if "/" in dataset:
        tokens = set(re.findall(r"\w+", statement.lower()))
        table_names = [
            name for name in files.children(spark, dataset) if name.lower() in tokens
        ]
        register_views(session, dataset, table_names)
    else:
        session.catalog.setCurrentDatabase(dataset)
    return session.sql(statement, args)
