"""Running totals stored as one row per key and updated incrementally."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scoremill.functions.sums import total
from scoremill.functions.time import format_day_partition, format_hour_partition
from scoremill.schemas import TEAM_SCORES, conform_to_schema
from scoremill.storage.scratch import cached
from scoremill.storage.snapshots import Commit, Partitioning, SnapshotTable


def by_day(time: str) -> Partitioning:
    """Partition by the UTC day of the ``time`` column."""
    return Partitioning("day", format_day_partition(time))


def by_hour(time: str) -> Partitioning:
    """Partition by the UTC hour of the ``time`` column, for tables updated by a stream."""
    return Partitioning("hour", format_hour_partition(time))


class RunningTotals(SnapshotTable):
    """A snapshot table whose non-key columns are additive measures."""

    def __init__(
        self,
        spark: SparkSession,
        dataset: str,
        name: str,
        schema: StructType,
        *,
        keys: Sequence[str],
        partitioning: Partitioning | None = None,
    ):
        super().__init__(spark, dataset, name, schema, partitioning)
        self.keys = list(keys)

    def combined(self, df: DataFrame) -> DataFrame:
        """Group by the key columns and sum each measure."""
        measures = [
            total(name).alias(name)
            for name in self.schema.names
            if name not in self.keys
        ]
        return df.groupBy(*self.keys).agg(*measures)

    def add(self, df: DataFrame, after: Commit | None = None) -> None:
        """Add rows to the stored totals, reading and rewriting only the affected partitions."""
        base_commit = after or self.current()
        if self.partitioning is None:
            self.commit(
                self.combined(
                    self.read().unionByName(conform_to_schema(df, self.schema))
                ),
                base_commit,
            )
            return
        with cached(self.combined(df)) as totals_df:
            partitions_df = totals_df.select(self.partitioning.label).distinct()
            affected_partitions = {
                partition for (partition,) in partitions_df.collect()
            }
            existing_partitions = base_commit.folders.keys() & affected_partitions
            if existing_partitions:
                totals_df = self.combined(
                    self.rows_of(base_commit, existing_partitions).unionByName(
                        totals_df
                    )
                )
            self.commit(totals_df, base_commit, replacing=affected_partitions)


def team_window_totals(
    spark: SparkSession,
    dataset: str,
    name: str,
    schema: StructType = TEAM_SCORES,
    period: Callable[[str], Partitioning] = by_day,
) -> RunningTotals:
    """Open a totals table keyed by ``team`` and ``window_start``, partitioned by ``period``."""
    keys = ["team", "window_start"]
    partitioning = period("window_start")
    return RunningTotals(
        spark, dataset, name, schema, keys=keys, partitioning=partitioning
    )
