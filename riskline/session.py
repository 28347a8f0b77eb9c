"""Helpers for creating and configuring Spark sessions."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Applied only if not already set in the cluster config. Results don't depend on any of these settings.
_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the library's jobs. `master` defaults to the one set by `spark-submit`."""
    builder = SparkSession.builder.appName(app_name).config(map=dict(settings or {}))
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _get_missing_settings(spark, _DEFAULT_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` not already set on the session, and unset them on exit."""
    missing_settings = _get_missing_settings(spark, settings)
    for key, value in missing_settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_settings:
            spark.conf.unset(key)


@contextmanager
def forced_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, and restore its previous value on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def _get_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
