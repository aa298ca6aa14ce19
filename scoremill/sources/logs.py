"""Score log readers. A path may be a file, a folder tree or a glob; files may be compressed.

A log may also be split into parts, stored as ``file_name=<name>/first_line=<number>/<file>``. Its
lines are then reported under that name, with line numbers relative to the whole log.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoremill.functions.text import strip_carriage_return
from scoremill.operators.skew import join_group_summary
from scoremill.storage import files
from scoremill.storage.scratch import materialize

Paths = str | Sequence[str]

# Without an explicit lineSep, the reader also treats a lone carriage return as a line break.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}

_LOG_PART_PATTERN = r"/file_name=([^/]*)/first_line=(-?\d+)/[^/]+$"
# Spark's partition folder name for a null or empty value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read every line as ``file_name, raw_line``. Header lines are not skipped."""
    return _scan(spark, paths).select(*_line_columns())


def list_logs(spark: SparkSession, paths: Paths) -> DataFrame:
    """List the ``file_name`` of each file ``read_lines`` would read, without reading contents."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(_as_list(paths)).select(_line_columns()[0])


def read_listed_logs(spark: SparkSession, file_names: Sequence[str]) -> DataFrame:
    """Call ``read_lines`` on a subset of the files returned by ``list_logs``."""
    return read_lines(spark, [files.literal_path(name) for name in file_names])


def log_name() -> Column:
    """Return the original log name for a part file, or ``file_name`` for an unsplit log."""
    name = F.regexp_extract("file_name", _LOG_PART_PATTERN, 1)
    # Decode twice: the name is escaped once as a partition value and again in the file URI.
    for _ in range(2):
        name = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    is_unsplit = ~F.col("file_name").rlike(_LOG_PART_PATTERN)
    return (
        F.when(is_unsplit, F.col("file_name"))
        .when(name == _HIVE_DEFAULT_PARTITION, "")
        .otherwise(name)
    )


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from files as they land in a folder, reading each file once."""
    # By default Spark skips a file whose modification time is a week behind the newest one.
    reader = spark.readStream.options(**_TEXT_OPTIONS, maxFileAge="36500d")
    return reader.text(folder).select(*_line_columns())


def read_lines_with_position(spark: SparkSession, paths: Paths) -> DataFrame:
    """Like ``read_lines``, but add a ``place`` sort key that gives the line order within a file."""
    position = F.struct(
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
    )
    return _scan(spark, paths).select(*_line_columns(), position.alias("place"))


def number_lines(
    lines: DataFrame, condition: Column, scratch_dir: str | None = None
) -> DataFrame:
    """Return ``file_name, line_no, raw_line`` for the lines matching ``condition``.

    Line numbers are 1-based and count all lines in the file. Large files are read in splits by
    multiple tasks, so a single pass retains the matching lines and only counts the rest. A line's
    number is its position within its split plus the line count of the preceding splits.
    """
    aggregated = materialize(
        lines.groupBy(
            "file_name",
            F.col("place.split").alias("split"),
            F.when(condition, F.col("place.row")).alias("row"),
            F.when(condition, F.col("raw_line")).alias("raw_line"),
        ).agg(F.count("*").alias("lines"), F.min("place.row").alias("first_row")),
        scratch_dir,
    )
    file_window = Window.partitionBy("file_name").orderBy("split")
    lines_before = F.sum("lines").over(file_window) - F.col("lines")
    first_line = F.regexp_extract("file_name", _LOG_PART_PATTERN, 2).try_cast("long")
    offset = F.coalesce(first_line, F.lit(1)) + lines_before - F.col("first_row")
    split_offsets = (
        aggregated.groupBy("file_name", "split")
        .agg(F.sum("lines").alias("lines"), F.min("first_row").alias("first_row"))
        .select("file_name", "split", offset.alias("offset"))
    )
    matching_lines = aggregated.filter(F.col("row").isNotNull())
    return join_group_summary(
        matching_lines, split_offsets, ["file_name", "split"]
    ).select(
        log_name().alias("file_name"),
        (F.col("row") + F.col("offset")).alias("line_no"),
        "raw_line",
    )


def _scan(spark: SparkSession, paths: Paths) -> DataFrame:
    return spark.read.text(_as_list(paths), **_TEXT_OPTIONS)


def _as_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _line_columns() -> list[Column]:
    """Return the ``file_name`` (full path) and ``raw_line`` column expressions."""
    line = strip_carriage_return(F.col("value")).alias("raw_line")
    return [F.col("_metadata.file_path").alias("file_name"), line]
