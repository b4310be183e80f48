"""Gold tables that follow the monthly drops without going back to the yearly history.

Each drop is one step (see :mod:`tidemark.sources.commits`); drops that landed together are
worked out together, each as if it had come alone. Every table tells by ``drop_month`` which
drop its rows belong to:

* ``sales``: the drop's record of every id it has. An id's current record is that of its
  latest step, so a drop never rewrites the sales it does not touch;
* ``counts``: sales counted per district, month, tier, period and price. A drop adds changed
  sales and subtracts the records they replace; all steps up to a drop add up to its state;
* the four gold tables after the drop, where only the groups with a changed count are built again;
* ``changes``: the district figures that the drop added, removed or changed.

A run reads the stored sales and counts once for all of its drops, and of the sales only the ids
that the drops have go any further.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.calendar import BASELINE, BNO_ONLY
from tidemark.functions.columns import status_is
from tidemark.functions.gather import of_ids
from tidemark.functions.medians import IDS, N, counts_after
from tidemark.operators import cleaning, cohorts, metrics, updates, versions
from tidemark.schemas import FEED_COLUMNS, FEED_SCHEMA, GOLD_SCHEMAS, MONTHLY_SCHEMA
from tidemark.sources.commits import commit, committed, new_folder

#: The step of the yearly drops; it sorts before every month.
FIRST_LOAD = "0000-00"
DROP = "drop_month"
COUNT_KEYS = [*metrics.MONTH_KEYS, "price"]
MEASURES = ["median_price", "txn_volume", "avg_price"]

# For each gold table: the groups that are built anew together, the groups of its medians, their
# counts from all counts and the drop, and its rows from those.
_TABLES = {
    "price_by_postcode_period": (metrics.PERIOD_KEYS, metrics.PERIOD_KEYS, lambda counts: counts, metrics.price_by_postcode_period_from),
    "price_monthly_timeseries": (metrics.MONTH_KEYS, metrics.MONTH_KEYS, lambda counts: counts, metrics.price_monthly_timeseries_from),
    "uplift_summary": (
        metrics.DISTRICT_KEYS,
        [*metrics.DISTRICT_KEYS, "period"],
        lambda counts: counts.filter(F.col("period").isin(BASELINE, BNO_ONLY)),
        lambda counts, _: metrics.uplift_from(counts, BASELINE, BNO_ONLY, [DROP, *metrics.DISTRICT_KEYS], "baseline", "bno", metrics.DISTRICT_KEYS),
    ),
    "hk_vs_national_comparison": (
        ["period"],
        ["period", "hk_concentration"],
        lambda counts: metrics.cohort_counts(counts, [DROP, "period"]),
        lambda counts, _: metrics.premiums_from(counts, [DROP, "period"]),
    ),
}

_COUNTS = ", ".join(f"{c} {'boolean' if c.startswith('is_') else 'int' if c == 'price' else 'string'}" for c in COUNT_KEYS) + f", {N} long, {IDS} long"
_PRICES = GOLD_SCHEMAS["price_by_postcode_period"]
_CHANGES = ", ".join(f"{c} {_PRICES[c].dataType.simpleString()}" for c in metrics.PERIOD_KEYS + MEASURES) + ", change string"
_SCHEMAS = {**GOLD_SCHEMAS, "sales": FEED_SCHEMA, "counts": _COUNTS, "changes": _CHANGES}


def _signed_counts(records: DataFrame, document: DataFrame) -> DataFrame:
    """Live, clean records counted like silver per drop, each as often as its ``_sign`` says."""
    clean = cleaning.pre_cap_rows(records, live_statuses=updates.LIVE_STATUSES)
    tagged = metrics.with_year_month(cohorts.tag(cleaning.shape_silver(clean, extra=["_sign", DROP]), document))
    ids = F.when(F.col("transaction_id").isNotNull(), F.col("_sign")).otherwise(0)
    return tagged.groupBy(DROP, *COUNT_KEYS).agg(F.sum("_sign").alias(N), F.sum(ids).alias(IDS)).filter(f"{N} <> 0 or {IDS} <> 0")


def _write_all(folder: str, tables: dict[str, Callable[[], DataFrame]]) -> None:
    """Plan and write independent tables together, so that one's last tasks don't hold up the others."""
    with ThreadPoolExecutor(len(tables)) as pool:
        list(pool.map(lambda name: tables[name]().write.parquet(f"{folder}/{name}"), tables))


def _read(spark: SparkSession, steps: dict[str, str], name: str) -> DataFrame:
    """A table's rows of the given steps; its schema is known, so no file is opened to plan with it."""
    schema = spark.createDataFrame([], _SCHEMAS[name]).schema.add(DROP, "string")
    months: dict[str, list[str]] = {}
    for month, folder in steps.items():
        months.setdefault(folder, []).append(month)
    parts = [spark.read.schema(schema).parquet(f"{folder}/{name}").filter(F.col(DROP).isin(own)) for folder, own in months.items()]
    return reduce(DataFrame.unionByName, parts)


def start_gold(history: DataFrame, document: DataFrame, root: str) -> None:
    """The first step: live sales, counts and gold tables of the yearly drops. Done once;
    later calls change nothing."""
    spark = history.sparkSession
    if committed(spark, root):
        return
    folder, drop = new_folder(root), F.lit(FIRST_LOAD).alias(DROP)
    step = {FIRST_LOAD: folder}
    live = updates.apply_monthly_updates(history, spark.createDataFrame([], MONTHLY_SCHEMA))
    live.select(*FEED_COLUMNS, drop).write.parquet(f"{folder}/sales")
    _signed_counts(_read(spark, step, "sales").withColumn("_sign", F.lit(1)), document).write.parquet(f"{folder}/counts")
    counts = _read(spark, step, "counts")

    def built(name: str) -> DataFrame:
        _, keys, view, build = _TABLES[name]
        return build(view(counts), [DROP, *keys])

    _write_all(folder, {name: partial(built, name) for name in _TABLES})
    commit(spark, folder, [FIRST_LOAD])


def apply_drop(drop: DataFrame, month: str, document: DataFrame, root: str) -> None:
    """:func:`apply_drops` with the rows of one drop."""
    apply_drops(drop.withColumn(DROP, F.lit(month)), [month], document, root)


def apply_drops(drops: DataFrame, months: list[str], document: DataFrame, root: str) -> None:
    """Bring sales, counts and gold tables up to date with whole monthly drops, ``months`` naming all of them.

    Drops are applied in order of their months; one already applied changes nothing, and one
    older than the last is refused. Rows without an id are new sales each time."""
    spark = drops.sparkSession
    steps = committed(spark, root)
    months = sorted(set(months) - set(steps))
    if not months:
        return
    if not steps or months[0] < max(steps):
        raise ValueError(f"drop {months[0]} comes before {max(steps)}" if steps else "start_gold comes first")
    last, folder = max(steps), new_folder(root)
    new = dict.fromkeys(months, folder)

    drops = drops.filter(F.col(DROP).isin(months))
    records = drops.groupBy(DROP, "transaction_id", updates.own_key()).agg(F.max(F.struct(*FEED_COLUMNS)).alias("r"))

    def changed_counts() -> DataFrame:
        """Each record counts from its drop until the next one that has its id."""
        stored = _latest(spark, steps, records.select("transaction_id").distinct())
        stored = stored.select(F.lit("").alias(DROP), "transaction_id", F.lit(None).cast("long").alias("_own"), F.struct(*FEED_COLUMNS).alias("r"))
        replaced = F.lead(DROP).over(Window.partitionBy("transaction_id", "_own").orderBy(DROP))
        ends = F.array(F.struct(F.col(DROP), F.lit(1).alias("_sign")), F.struct(replaced.alias(DROP), F.lit(-1).alias("_sign")))
        signed = records.unionByName(stored).select("r", ends.alias("_ends")).select("r.*", F.inline("_ends"))
        return _signed_counts(signed.filter(F.col(DROP) > ""), document)

    _write_all(folder, {"sales": lambda: records.select("r.*", DROP), "counts": changed_counts})
    delta = _read(spark, new, "counts")
    counts = _read(spark, steps, "counts").withColumn(DROP, F.lit("")).unionByName(delta)

    def updated(name: str) -> DataFrame:
        """The table after each drop: a group's row holds from its drop until the next that touches it."""
        rows, keys, view, build = _TABLES[name]
        touched = delta.groupBy(F.struct(*rows).alias("_row")).agg(F.collect_set(DROP).alias("_steps"))
        fresh = build(counts_after(view(counts), touched, rows, keys, DROP), [DROP, *keys])
        known = _read(spark, {last: steps[last]}, name).withColumn(DROP, F.lit("")).unionByName(fresh)
        known = known.join(F.broadcast(touched), F.struct(*rows) == F.col("_row"), "left")
        until = F.array_min(F.filter("_steps", lambda s: s > F.col(DROP)))
        held = F.filter(F.array(*map(F.lit, months)), lambda m: (m >= F.col(DROP)) & F.coalesce(m < until, F.lit(True)))
        return known.select(*GOLD_SCHEMAS[name].fieldNames(), F.explode(held).alias(DROP))

    _write_all(folder, {name: partial(updated, name) for name in _TABLES})

    name = "price_by_postcode_period"
    following = F.create_map(*[F.lit(m) for pair in zip([last, *months], months) for m in pair])
    before = _read(spark, {last: steps[last]} | new, name).withColumn(DROP, following[F.col(DROP)]).filter(F.col(DROP).isNotNull())
    changes = versions.table_changes(before, _read(spark, new, name), [DROP, *metrics.PERIOD_KEYS], MEASURES)
    changes.select(DROP, *metrics.PERIOD_KEYS, "change", "after.*").write.parquet(f"{folder}/changes")
    commit(spark, folder, months)


def _latest(spark: SparkSession, steps: dict[str, str], ids: DataFrame | None = None) -> DataFrame:
    """The current record of each id, or of the given ids only; rows without an id are
    included when none are given."""
    rows = _read(spark, steps, "sales")
    if ids is not None:
        rows = of_ids(rows, ids, "transaction_id")
    latest = rows.groupBy("transaction_id", updates.own_key()).agg(F.max_by(F.struct(*FEED_COLUMNS), DROP).alias("r"))
    return latest.select("r.*")


def follow_drops(spark: SparkSession, landing: str, document: DataFrame, root: str, checkpoint: str) -> None:
    """Apply every monthly drop that has landed since the last run.

    ``landing`` holds Parquet files with the rows of the change table; a drop's files must
    land together. A stopped run goes on with the first drop that is not committed."""

    def take(batch: DataFrame, _: int) -> None:
        months = [month for (month,) in batch.select(DROP).distinct().collect() if month is not None]
        apply_drops(batch, months, document, root)

    query = (
        spark.readStream.schema(MONTHLY_SCHEMA).parquet(landing).writeStream.foreachBatch(take)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def read_current_sales(spark: SparkSession, root: str) -> DataFrame:
    """The live sales after the last applied drop, with the feed columns."""
    return _latest(spark, committed(spark, root)).filter(status_is(updates.LIVE_STATUSES))


def read_gold_after(spark: SparkSession, root: str, name: str, month: str | None = None) -> DataFrame:
    """A gold table as it was after the given drop, the last one by default."""
    steps = committed(spark, root)
    month = month or max(steps)
    return _read(spark, {month: steps[month]}, name).drop(DROP)


def read_gold_changes(spark: SparkSession, root: str) -> DataFrame:
    """The district figures that each drop added, removed or changed, with their new values."""
    steps = {month: folder for month, folder in committed(spark, root).items() if month != FIRST_LOAD}
    columns = [DROP, *metrics.PERIOD_KEYS, "change", *MEASURES]
    return _read(spark, steps, "changes").select(*columns) if steps else spark.createDataFrame([], _SCHEMAS["changes"] + f", {DROP} string").select(*columns)
