"""Structured Streaming over landed drop files.

Drops land as files in a folder (one or more files per drop); a file stream source
picks up each new file once. The checkpoint folder of a query records which files
were taken and, for stateful queries, the state; a stopped or failed run resumes
from it without losing or repeating a drop. Runs use ``trigger(availableNow=True)``:
each run takes everything that has landed, in one or more micro-batches, and stops.

No watermark is used. Sales are registered months late and a later drop may change
or delete a sale from any earlier year, so no row is ever too late to count.

The current sales are kept as a table, not in a state store: that would load and save every
sale's record with each run, while a drop touches few of them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.types import StructType

from tidemark.functions.gather import per_id
from tidemark.operators import updates
from tidemark.schemas import FEED_COLUMNS, MONTHLY_SCHEMA, YEARLY_SCHEMA
from tidemark.sources.drops import stream_monthly_drop_files
from tidemark.sources.sinks import write_counted


def _drop_stream(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(query) -> None:
    """Wait for an available-now query to take all that has landed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_new_drops(
    spark: SparkSession,
    landing: str,
    change_table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> int:
    """Append every row of each monthly drop not yet ingested to the change table.

    Rows are appended unchanged: no filtering, parsing or removal of repeats. The
    Parquet sink commits each micro-batch with its own log, so a batch replayed
    after a failure is not written twice. Returns the rows appended by this run
    (0 when nothing new has landed).
    """
    return _append(_drop_stream(spark, landing, MONTHLY_SCHEMA, files_per_batch), change_table, checkpoint)


def ingest_csv_drops(
    spark: SparkSession,
    landing: str,
    change_table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> int:
    """Append every record of each newly landed ``YYYY-MM/*.csv`` file to the change table.

    A drop may come in several files, also at different times; each file is taken once.
    Fields read as in :func:`tidemark.sources.drops.read_bronze_csv`, and no record is
    rejected. Files must appear whole: write them elsewhere, then move them in. Returns
    the records appended by this run.
    """
    return _append(stream_monthly_drop_files(spark, landing, files_per_batch), change_table, checkpoint)


def _append(stream: DataFrame, change_table: str, checkpoint: str) -> int:
    """Append what a stream of changes holds by now to the change table; returns the rows."""
    spark = stream.sparkSession
    before = _read_or_empty(spark, change_table, MONTHLY_SCHEMA).count()
    query = (
        stream.writeStream.format("parquet")
        .option("path", change_table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return _read_or_empty(spark, change_table, MONTHLY_SCHEMA).count() - before


def read_change_table(spark: SparkSession, change_table: str) -> DataFrame:
    """The bronze change table as committed by the stream (its log decides the files)."""
    return spark.read.schema(MONTHLY_SCHEMA).parquet(change_table)


def _overwrite_batch(out: str):
    """A foreachBatch writer that puts batch ``n`` in ``out/batch=n``, replacing any
    earlier attempt of the same batch, so a replayed batch leaves one copy."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch={batch_id}")

    return write


def stream_drop_volumes(
    spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Keep running row counts per (drop month, record status) as drops land.

    A streaming aggregate holds the counts and the earliest ``landed_at`` per group
    in checkpointed state; in update mode each micro-batch emits only the groups
    its drop touched, and those rows are written under the batch number. A null
    status is its own group.
    """
    stream = _drop_stream(spark, landing, MONTHLY_SCHEMA, files_per_batch)
    counts = stream.groupBy("drop_month", "record_status").agg(
        F.count(F.lit(1)).alias("rows"), F.min("landed_at").alias("landed_at")
    )
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_overwrite_batch(out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


VOLUME_BATCH_SCHEMA = "drop_month string, record_status string, rows bigint, landed_at timestamp, batch long"


def _read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one with ``schema`` before any write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_drop_volumes(spark: SparkSession, out: str) -> DataFrame:
    """Current counts: for each group, the row from the latest batch that updated it."""
    written = _read_or_empty(spark, out, VOLUME_BATCH_SCHEMA)
    latest = written.groupBy("drop_month", "record_status").agg(
        F.max_by(F.struct("rows", "landed_at"), "batch").alias("_now")
    )
    return latest.select("drop_month", "record_status", "_now.rows", "_now.landed_at")


def stream_current_transactions(
    spark: SparkSession,
    yearly_landing: str,
    monthly_landing: str,
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Maintain the live set of sales as yearly and monthly drops land.

    State is a table of records per transaction id: each micro-batch writes, under its
    batch number, the greatest row in merge order (see :mod:`tidemark.operators.updates`)
    of every id that it has. The greatest of an id's records is its current one. A ``max``
    is order-free, so a drop that lands late still loses to a later drop month. Rows
    without an id need no state and are appended as they come by a second query.
    """
    yearly = _drop_stream(spark, yearly_landing, YEARLY_SCHEMA, files_per_batch)
    monthly = _drop_stream(spark, monthly_landing, MONTHLY_SCHEMA, files_per_batch)
    rows = updates.merge_rows(yearly, monthly)
    write = _overwrite_batch(f"{out.rstrip('/')}/keyed")
    known = rows.filter(F.col("transaction_id").isNotNull()).select("transaction_id", F.col(updates.ORDER).alias("_win"))
    keyed = (
        known.writeStream.foreachBatch(lambda batch, batch_id: write(_latest_records(batch), batch_id))
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/keyed")
        .trigger(availableNow=True)
        .start()
    )
    _run(keyed)
    loose = (
        rows.filter(F.col("transaction_id").isNull())
        .select(*updates.MERGED_COLUMNS)
        .writeStream.format("parquet")
        .option("path", f"{out.rstrip('/')}/loose")
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/loose")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _run(loose)


def _latest_records(records: DataFrame) -> DataFrame:
    """The greatest ``_win`` of each ``transaction_id``."""
    return per_id(
        records,
        ["transaction_id"],
        lambda some: some.groupBy("transaction_id").agg(F.max("_win").alias("_win")),
        alone=lambda some: some.select("transaction_id", "_win"),
    )


def _keyed_schema() -> StructType:
    """Schema of the per-batch state updates: the id and its record in merge order."""
    fields = [T.StructField(c, T.IntegerType() if c == "price" else T.StringType()) for c in updates.MERGED_COLUMNS]
    drop = T.StructType([T.StructField("source", T.IntegerType(), False), T.StructField("drop", T.StringType())])
    record = T.StructType([T.StructField("_drop", drop, False), *fields])
    return T.StructType(
        [T.StructField("transaction_id", T.StringType()), T.StructField("_win", record), T.StructField("batch", T.LongType())]
    )


def read_current_transactions(spark: SparkSession, out: str) -> DataFrame:
    """The live sales kept by :func:`stream_current_transactions`.

    For each id the greatest record of all batches wins; it is live when its status is
    ``A`` or ``C``. Rows without an id are added as they landed, when live.
    """
    out = out.rstrip("/")
    keyed = _read_or_empty(spark, f"{out}/keyed", _keyed_schema())
    current = _latest_records(keyed).select(*[F.col(f"_win.{c}").alias(c) for c in updates.MERGED_COLUMNS])
    merged_schema = ", ".join(
        f"{c} {'int' if c == 'price' else 'string'}" for c in FEED_COLUMNS + ["drop_month"]
    )
    loose = _read_or_empty(spark, f"{out}/loose", merged_schema)
    return current.unionByName(loose).filter(
        F.coalesce(F.col("record_status").isin(list(updates.LIVE_STATUSES)), F.lit(False))
    )


def compact_current_transactions(spark: SparkSession, out: str, table: str) -> int:
    """Write the live sales kept by the stream as one Parquet table; returns its rows.

    Readers of the stream's output re-aggregate every batch it wrote; a compacted
    table, rewritten after each run, lets reports read the current sales directly.
    The table at ``table`` is replaced.
    """
    current = read_current_transactions(spark, out)
    return write_counted(current, lambda df: df.write.mode("overwrite").parquet(table), "current")
