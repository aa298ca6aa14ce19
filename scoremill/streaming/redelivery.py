"""Look up the originals of redelivered messages without streaming state.

A redelivered message keeps its original publish time, which can be arbitrarily old. For a table
partitioned by ``publish_hour`` with a ``publish_minute`` column, partition pruning and data skipping
limit the lookup to the partitions and recent files that could contain duplicates of a batch.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoremill.functions.time import MINUTE, format_hour_partition, window_index
from scoremill.storage.tables import Table


def with_publish_period(messages: DataFrame) -> DataFrame:
    """Add ``publish_minute`` (minutes since the epoch) and the ``publish_hour`` partition column."""
    return messages.withColumns(
        {
            "publish_minute": window_index("publish_time", MINUTE),
            "publish_hour": format_hour_partition("publish_time"),
        }
    )


@dataclass(frozen=True)
class PublishSpan:
    """The publish hour partitions and earliest publish minute of a batch."""

    hours: list[str]
    first_minute: int

    @classmethod
    def of(cls, batch: DataFrame) -> Self:
        """Compute a batch's publish span: typically one or two hours, or more for a backlog."""
        first_minute_by_hour = dict(
            batch.groupBy("publish_hour").min("publish_minute").collect()
        )
        return cls(
            list(first_minute_by_hour), min(first_minute_by_hour.values(), default=0)
        )

    def rows_in(self, table: Table) -> DataFrame:
        """Read the stored rows that messages in the batch could duplicate."""
        return table.read_partitions(self.hours).filter(
            F.col("publish_minute") >= self.first_minute
        )
