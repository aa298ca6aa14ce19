"""Spark session creation and temporary configuration overrides."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Not required for correctness; these make output readable and enable data skipping.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has the statistics needed to push down time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Capturing the Python call site costs several JVM calls per column expression.
_STARTUP_DEFAULTS = {"spark.python.sql.dataFrameDebugging.enabled": "false"}

# Prevents concurrent threads from restoring each other's temporary values.
_SETTINGS_LOCK = threading.RLock()


def build_session(
    app_name: str = "scoremill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying library defaults unless set by the caller or cluster."""
    startup_conf = _STARTUP_DEFAULTS | dict(settings or {})
    spark = (
        SparkSession.builder.appName(app_name).config(map=startup_conf).getOrCreate()
    )
    for key, value in get_unset_defaults(spark, SQL_DEFAULTS).items():
        spark.conf.set(key, value)
    return spark


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the defaults whose keys are not explicitly set in the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit."""
    with _SETTINGS_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            _apply_settings(spark, settings)
            yield
        finally:
            _apply_settings(spark, previous_settings)


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
