"""Helpers for inspecting Spark's executed plans and task record counts."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


@contextmanager
def metered(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of records ``read``, ``shuffled`` and ``written``, populated on block exit."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def get_next_stage_id() -> int:
        return context.dagScheduler().nextStageId()

    record_counts = Counter()
    first_stage_id = get_next_stage_id()
    yield record_counts
    context.listenerBus().waitUntilEmpty()
    for stage_id in filter(
        tracker.getStageInfo, range(first_stage_id, get_next_stage_id())
    ):
        stage = context.statusStore().lastStageAttempt(stage_id)
        record_counts["read"] += stage.inputRecords()
        record_counts["shuffled"] += stage.shuffleWriteRecords()
        record_counts["written"] += stage.outputRecords()
