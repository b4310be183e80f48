"""End-to-end batch jobs: feed to silver, silver to gold, and the refresh that chains them.

Each job writes its tables and returns row counts gathered during the writes.
Later stages read what earlier stages committed, never their lineage: gold reads
the silver folder after the silver write finishes, which also cuts the plan so a
lost executor only recomputes from committed files.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.calendar import DEFAULT_CALENDAR, PolicyCalendar
from tidemark.operators import cleaning, cohorts, metrics, updates
from tidemark.schemas import FEED_COLUMNS
from tidemark.session import shared_dir
from tidemark.sources import drops, sinks

COUNT_SCHEMA = "stage string, row_count bigint"
TABLE_COUNT_SCHEMA = "table_name string, row_count bigint"


def bronze_to_silver(
    bronze: DataFrame,
    silver_path: str,
    calendar: PolicyCalendar = DEFAULT_CALENDAR,
    cap_p: float = cleaning.CAP_P,
    cap_rel_error: float = cleaning.CAP_REL_ERROR,
    cap_by: list[str] | None = None,
    dedupe: bool = False,
) -> int:
    """Clean raw feed rows and replace silver with them; returns the silver row count.

    With ``dedupe`` one row per transaction id is kept (the latest ``drop_file``,
    then the greatest raw columns) among the rows that pass the pre-cap rules,
    before the cap is computed.
    """
    return sinks.write_silver(
        clean_bronze(bronze, calendar, cap_p, cap_rel_error, cap_by, dedupe), silver_path
    )


def clean_bronze(
    bronze: DataFrame,
    calendar: PolicyCalendar = DEFAULT_CALENDAR,
    cap_p: float = cleaning.CAP_P,
    cap_rel_error: float = cleaning.CAP_REL_ERROR,
    cap_by: list[str] | None = None,
    dedupe: bool = False,
    live_statuses: tuple[str, ...] = ("A",),
) -> DataFrame:
    """The silver rows of raw feed rows, lazily (see :mod:`tidemark.operators.cleaning`)."""
    precap = cleaning.pre_cap_rows(bronze, calendar, live_statuses)
    if dedupe:
        raw_cols = [c for c in bronze.columns if c != "drop_file"]
        precap = cleaning.dedupe_latest(precap, "transaction_id", ["drop_file"], raw_cols)
    silver = cleaning.shape_silver(precap, calendar)
    return cleaning.apply_price_cap(silver, cap_p, cap_rel_error, cap_by)


def clean_with_quarantine(
    bronze: DataFrame,
    silver_path: str,
    quarantine_path: str,
    calendar: PolicyCalendar = DEFAULT_CALENDAR,
) -> tuple[int, int]:
    """Write silver from the rows that pass, and every row that fails a pre-cap rule,
    unchanged with its ``reason``, to a quarantine table. Rows removed only by the
    price cap are not quarantined. Returns (silver rows, quarantined rows)."""
    silver_rows = bronze_to_silver(bronze, silver_path, calendar)
    flagged = cleaning.with_reject_reason(bronze, calendar, include_cap=False)
    rejected = flagged.filter(F.col("reason").isNotNull())
    quarantined = sinks.write_counted(
        rejected, lambda df: df.write.mode("overwrite").parquet(quarantine_path), "quarantine"
    )
    return silver_rows, quarantined


def set_aside_outliers(
    bronze: DataFrame, silver_path: str, by: list[str], p: float = cleaning.CAP_P, calendar: PolicyCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Write silver without the sales above their own group's exact ``p`` quantile of price;
    return those sales, with the ``price_cap`` they exceed, for review.

    The caps, one row per group, are stored once and serve both sides. The smallest of them
    is a plain price filter for the outliers, so that their scan skips most of the feed."""
    shared_dir(bronze.sparkSession)
    silver = cleaning.shape_silver(cleaning.pre_cap_rows(bronze, calendar), calendar)
    caps = cleaning.group_caps(silver, by, p).checkpoint()
    capped = cleaning.with_group_cap(silver, caps, by)
    sinks.write_silver(capped.filter("price <= price_cap").drop("price_cap"), silver_path)
    lowest = caps.agg(F.min("price_cap")).first()[0]
    dear = silver.filter(F.col("price") > F.lit(lowest))
    return cleaning.with_group_cap(dear, caps, by).filter("price > price_cap")


def historical_backfill(
    history: DataFrame,
    years: Iterable[int],
    silver_path: str,
    calendar: PolicyCalendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Clean only the chosen yearly files and replace only the year partitions they fill.

    The cap is computed over the chosen files' rows alone; dates are not checked
    against the file year. Other years of silver stay as they are. Returns the
    cleaned rows, read back from the partitions just written.
    """
    years = list(years)
    cleaned = clean_bronze(drops.yearly_drops(history, years).drop("drop_year"), calendar)
    # The write observes which years it filled; reading back only those partitions
    # returns exactly the rows written, with the scan pruned to them.
    filled = Observation("backfill-years")
    observed = cleaned.observe(filled, F.collect_set("year").alias("years"))
    sinks.write_silver(observed, silver_path, years_only=True)
    written = sinks.read_silver(history.sparkSession, silver_path)
    return written.filter(F.col("year").isin(list(filled.get["years"] or [])))


def upsert_silver_rows(
    history: DataFrame, changes: DataFrame, calendar: PolicyCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Silver over the current sales: the yearly rows merged with the monthly drops
    (latest row per id wins, deletions removed), then cleaned with ``C`` passing the
    status rule like ``A``; the cap is computed over the merged rows."""
    current = updates.apply_monthly_updates(history, changes)
    return clean_bronze(current.select(*FEED_COLUMNS), calendar, live_statuses=updates.LIVE_STATUSES)


def upsert_silver_with_updates(
    history: DataFrame, changes: DataFrame, silver_path: str, calendar: PolicyCalendar = DEFAULT_CALENDAR
) -> int:
    """Rewrite silver from the yearly drops plus the monthly changes; returns its rows.

    The cap is global and moves with every drop, so every year partition is
    affected and the table is replaced; a sale whose date changed moves to its new
    year. Bronze is only read, so rerunning with the same drops writes the same silver.
    """
    return sinks.write_silver(upsert_silver_rows(history, changes, calendar), silver_path)


def silver_to_gold(
    spark: SparkSession,
    silver_path: str,
    document: DataFrame,
    gold_root: str,
    calendar: PolicyCalendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Build and replace the four gold tables from committed silver; returns
    ``table_name``, ``row_count`` per table written."""
    tagged = cohorts.tag(sinks.read_silver(spark, silver_path), document, calendar)
    # Silver is read once: the sales counted per (district, county, month, tier,
    # period, price) are checkpointed to the shared folder, and every gold table
    # rolls up from them.
    shared_dir(spark)
    sale_counts = metrics.sale_counts(tagged).checkpoint(eager=True)
    tables = metrics.gold_tables_from(sale_counts)
    # The four writes are independent jobs over the checkpointed counts; submitting
    # them together lets the scheduler fill idle cores with another table's tasks.
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        written = {
            name: pool.submit(sinks.write_gold, table, f"{gold_root.rstrip('/')}/{name}")
            for name, table in tables.items()
        }
        counts = [(name, future.result()) for name, future in written.items()]
    return spark.createDataFrame(counts, TABLE_COUNT_SCHEMA)


def monthly_refresh(
    spark: SparkSession,
    bronze: DataFrame,
    document: DataFrame,
    silver_path: str,
    gold_root: str,
    calendar: PolicyCalendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Feed to silver, then (after silver commits) silver to gold; counts per stage.

    Stages: ``bronze`` (raw rows read), ``silver`` and the four gold tables. The raw
    count is its own light scan, run alongside the silver write: observing it on the
    cleaning plan would stop the cleaning filters from reaching the scan.
    """
    with ThreadPoolExecutor(max_workers=2) as pool:
        counting = pool.submit(bronze.count)
        silver_rows = bronze_to_silver(bronze, silver_path, calendar)
        bronze_rows = counting.result()
    gold = silver_to_gold(spark, silver_path, document, gold_root, calendar).collect()
    rows = [("bronze", int(bronze_rows)), ("silver", silver_rows)]
    rows += [(r["table_name"], r["row_count"]) for r in gold]
    return spark.createDataFrame(rows, COUNT_SCHEMA)


def refresh_with_changes(
    spark: SparkSession,
    history: DataFrame,
    changes: DataFrame,
    document: DataFrame,
    silver_path: str,
    gold_root: str,
    ingested_rows: int | None = None,
    calendar: PolicyCalendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Rebuild silver from the yearly rows plus the ingested change table, then the
    gold tables; counts per stage, starting with the rows ingested by this run, if given."""
    silver_rows = upsert_silver_with_updates(history, changes, silver_path, calendar)
    gold = silver_to_gold(spark, silver_path, document, gold_root, calendar).collect()
    rows = [] if ingested_rows is None else [("ingested", int(ingested_rows))]
    rows.append(("silver", silver_rows))
    rows += [(r["table_name"], r["row_count"]) for r in gold]
    return spark.createDataFrame(rows, COUNT_SCHEMA)


__all__ = [
    "bronze_to_silver",
    "clean_bronze",
    "clean_with_quarantine",
    "historical_backfill",
    "monthly_refresh",
    "refresh_with_changes",
    "set_aside_outliers",
    "silver_to_gold",
    "upsert_silver_rows",
    "upsert_silver_with_updates",
]
