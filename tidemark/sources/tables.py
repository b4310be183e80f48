"""Named Parquet tables in one folder: ``<folder>/<name>.parquet``.

The raw feed arrives as headerless CSV drops (see :mod:`tidemark.sources.drops`);
once landed as Parquet, the drops are three tables:

* ``price_paid_history`` - every line of the yearly files, plus ``drop_file``;
* ``price_paid_monthly`` - the monthly change drops, plus ``drop_month`` and ``landed_at``;
* ``area_document`` - the one-row community-area document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

HISTORY = "price_paid_history"
MONTHLY = "price_paid_monthly"
AREA_DOCUMENT = "area_document"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table of a folder."""
    return spark.read.parquet(table_path(folder, name))


def history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, HISTORY)


def monthly(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MONTHLY)


def area_document(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, AREA_DOCUMENT)
