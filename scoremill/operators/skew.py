"""Per-group calculations that stay parallel on skewed data.

A window function processes each group in a single task. ``join_group_summary`` and
``with_rows_before`` replace it wherever group size is unbounded.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A block holds at most 2**20 distinct values.
BLOCK_BITS = 20


def join_group_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's single summary row.

    Adaptive query execution (AQE) splits a skewed key only if both sides of the join come directly
    from a shuffle, which an aggregate already partitioned by the join keys does not. A null-safe
    comparison partitions on different expressions, so both sides are shuffled and can be split.
    """
    key_aliases = {key: f"summary_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(summary.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def with_rows_before(
    histogram: DataFrame,
    keys: Sequence[str],
    value: Column,
    *,
    descending: bool = False,
    block_bits: int = BLOCK_BITS,
    group_sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add exclusive cumulative counts and group totals to a histogram.

    ``histogram`` has one row for each group and non-null integer ``value``, with its count in
    ``rows``. The result adds ``rows_before``, the count of all preceding values; ``group_rows``,
    the count of the whole group; and each of ``group_sums``, summed over the group.

    Values are bucketed into contiguous blocks. One window runs within each block and another over
    the block subtotals, so no single task has to process all of a group's values.
    """
    sums = {"group_rows": F.col("rows"), **(group_sums or {})}
    # A nullable join key would add a null filter to one side, causing a second scan of the input.
    bucketed = histogram.withColumn(
        "block", F.shiftright(F.coalesce(value, F.lit(0)), block_bits)
    )

    def sum_preceding(
        count_col: str, partition_cols: Sequence[str], order: Column
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(
            order.desc() if descending else order
        )
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(count_col).over(preceding_frame), F.lit(0))

    block_offsets = (
        bucketed.groupBy(*keys, "block")
        .agg(*[F.sum(column).alias(f"block_{name}") for name, column in sums.items()])
        .select(
            *keys,
            "block",
            sum_preceding("block_group_rows", keys, F.col("block")).alias(
                "before_block"
            ),
            *[
                F.sum(f"block_{name}").over(Window.partitionBy(*keys)).alias(name)
                for name in sums
            ],
        )
    )
    offset_in_block = sum_preceding("rows", [*keys, "block"], value)
    return (
        bucketed.join(block_offsets, [*keys, "block"])
        .withColumn("rows_before", F.col("before_block") + offset_in_block)
        .drop("block", "before_block")
    )


def histogram_median(value_col: str) -> Column:
    """Return an aggregate expression for the exact median over ``with_rows_before`` output."""

    def value_at(position: Column) -> Column:
        offset = position - F.col("rows_before")
        contains_position = (offset >= 0) & (offset < F.col("rows"))
        return F.max(F.when(contains_position, F.col(value_col))).cast("decimal(20,0)")

    lower = value_at(F.shiftright(F.col("group_rows") - 1, 1))
    upper = value_at(F.shiftright("group_rows", 1))
    return (lower + upper).cast("double") / 2
