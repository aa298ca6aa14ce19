"""Tests for the physical plans of operators built from native Spark expressions."""

import re

import pytest

from scoremill.llm import queries
from tests.metering import get_executed_plan


@pytest.mark.parametrize(
    ("query", "shuffles", "text_scans"),
    [
        (queries.url_verdicts, 0, 0),
        (queries.chat_perspectives, 1, 1),
        (queries.benchmark_contamination, 4, 1),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_plan_scans_text_at_most_once_and_runs_in_jvm(
    spark, sample_capture, query, shuffles, text_scans
):
    plan = get_executed_plan(query(spark, sample_capture))
    assert not re.search("Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", plan)
    assert len(re.findall(r"FileScan parquet \[[^]]*(text|html)#", plan)) == text_scans
    assert plan.count("- Exchange ") <= shuffles
    assert plan.count("regexp_extract_all(") <= 1
