"""Reading the raw feed: headerless CSV drops and their landed Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.schemas import FEED_COLUMNS, FEED_SCHEMA, MONTHLY_SCHEMA

# Yearly files are named pp-YYYY.csv; monthly drops sit in monthly/YYYY-MM/ folders.
YEARLY_FILE_PATTERN = r"pp-(\d{4})\.csv"
MONTHLY_FOLDER_PATTERN = r"/(\d{4}-\d{2})/[^/]*$"


def yearly_file_name(year: int) -> str:
    return f"pp-{int(year):04d}.csv"


# How feed CSV is read, whether as a batch or as a stream.
FEED_CSV_OPTIONS = {
    "header": False,
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "multiLine": False,
}


def read_bronze_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Parse headerless feed CSV into the 16-column feed schema.

    ``"`` is both the quote and the escape character. Parsing is permissive: a field
    that does not fit its type (a price that is not a 32-bit integer), an empty field
    or a missing trailing field reads as null, extra fields are ignored, and no line
    is rejected.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.schema(FEED_SCHEMA).options(**FEED_CSV_OPTIONS).csv(paths)


def read_yearly_drop_files(
    spark: SparkSession, root: str, years: Iterable[int] | None = None
) -> DataFrame:
    """Read chosen ``pp-YYYY.csv`` files under ``root`` as one table, all by default.

    Adds ``drop_file``, the name of the file each line came from. Only the chosen
    files are listed and read.
    """
    root = root.rstrip("/")
    paths = [f"{root}/pp-*.csv"] if years is None else [f"{root}/{yearly_file_name(y)}" for y in years]
    if not paths:
        return spark.createDataFrame([], FEED_SCHEMA).withColumn("drop_file", F.lit(None).cast("string"))
    return read_bronze_csv(spark, paths).withColumn("drop_file", F.col("_metadata.file_name"))


def with_drop(lines: DataFrame) -> DataFrame:
    """Lines of monthly CSV files as rows of the change table: the feed columns, the
    ``drop_month`` that the file's folder names and ``landed_at``, when the file landed.

    ``drop_month`` is the month of the download, not that of the sale."""
    return lines.select(
        *FEED_COLUMNS,
        F.regexp_extract(F.col("_metadata.file_path"), MONTHLY_FOLDER_PATTERN, 1).alias("drop_month"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def read_monthly_drop_files(spark: SparkSession, root: str, months: Iterable[str] | None = None) -> DataFrame:
    """Read the ``YYYY-MM/*.csv`` drops of the chosen months under ``root``, all by default.

    Only the chosen months' folders are listed and read. See :func:`with_drop`."""
    root = root.rstrip("/")
    paths = [f"{root}/*/*.csv"] if months is None else [f"{root}/{m}/*.csv" for m in months]
    if not paths:
        return spark.createDataFrame([], MONTHLY_SCHEMA)
    return with_drop(read_bronze_csv(spark, paths))


def stream_monthly_drop_files(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """The same rows as a stream that takes each file once, as it lands."""
    reader = spark.readStream.schema(FEED_SCHEMA).options(**FEED_CSV_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return with_drop(reader.csv(f"{root.rstrip('/')}/*/*.csv"))


def yearly_drops(history: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """Rows of the yearly table from the chosen files, with ``drop_year`` from the file name.

    ``years=None`` keeps every file; an empty list keeps none. The file filter is an
    ``IN`` list on ``drop_file``, which reaches the Parquet scan.
    """
    df = history
    if years is not None:
        df = df.filter(F.col("drop_file").isin([yearly_file_name(y) for y in years]))
    year = F.regexp_extract(F.col("drop_file"), YEARLY_FILE_PATTERN, 1)
    return df.select(*FEED_COLUMNS, F.when(year != "", year.cast("int")).alias("drop_year"))


def monthly_drops(monthly: DataFrame, months: Iterable[str] | None = None) -> DataFrame:
    """Rows of the chosen monthly drops (``yyyy-MM``), all by default, with ``drop_month``."""
    df = monthly
    if months is not None:
        df = df.filter(F.col("drop_month").isin(list(months)))
    return df.select(*FEED_COLUMNS, "drop_month")


def union_parts(parts: Sequence[DataFrame]) -> DataFrame:
    """Append frames by column name, keeping duplicates; a column missing from a
    frame is null on its rows."""
    parts = list(parts)
    if not parts:
        raise ValueError("union_parts needs at least one frame")
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part, allowMissingColumns=True)
    return combined


def union_drops(history: DataFrame, monthly: DataFrame) -> DataFrame:
    """Yearly and monthly rows appended by column name; every row kept.

    Columns only one side has (``drop_file``; ``drop_month``, ``landed_at``) are
    null on the other side's rows.
    """
    return union_parts([history, monthly])
