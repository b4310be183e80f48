from __future__ import annotations

import random
from collections import Counter
from statistics import median

import pytest
from pyspark.sql import functions as F

from tests.conftest import area, feed_row
from tidemark.functions import medians
from tidemark.operators import cleaning, cohorts, metrics, updates, versions
from tidemark.schemas import FEED_COLUMNS, GOLD_TABLES, MONTHLY_SCHEMA
from tidemark.sources.commits import committed
from tidemark.streaming import gold

FIRST, SECOND = "2018-03-01 00:00", "2022-03-01 00:00"

#: A change of price, a deletion, a move to another district and period, a sale without id,
#: a group that vanishes, a deleted sale that comes back, and a copy that changes nothing.
DROPS = {
    "2024-01": [feed_row("{A}", 150, FIRST, "Z1 1A", status="C"), feed_row("{B}", date=FIRST, postcode="Z1 1A", status="D"), feed_row(None, 70, SECOND, "Z1 1A")],
    "2024-02": [feed_row("{C}", 300, SECOND, "Z2 1A", None, "C"), feed_row("{A}", 150, FIRST, "Z1 1A", status="C"), feed_row(None, 70, SECOND, "Z1 1A")],
    "2024-03": [feed_row("{B}", 90, SECOND, "Z1 1A"), feed_row("{C}", 300, SECOND, "Z2 1A", None, "D"), feed_row("{C}", 300, "soon", "Z2 1A", None, "D")],
}


@pytest.fixture
def history(feed):
    rows = [feed_row("{A}", 100, FIRST, "Z1 1A"), feed_row("{B}", 200, FIRST, "Z1 1A"), feed_row("{C}", 300, FIRST, "Z3 1A"), feed_row(None, 50, FIRST, "Z1 1A")]
    return feed(rows + [feed_row("{E}", 80, SECOND, "Z1 1A")], "pp-2020.csv")


def _land(spark, folder, month):
    spark.createDataFrame([r + (month, None) for r in DROPS[month]], MONTHLY_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _rebuilt(spark, history, document, months):
    """All tables from scratch over the yearly rows and the given drops."""
    monthly = spark.createDataFrame([r + (m, None) for m in months for r in DROPS[m]], MONTHLY_SCHEMA)
    current = updates.apply_monthly_updates(history, monthly).select(*FEED_COLUMNS)
    silver = cleaning.shape_silver(cleaning.pre_cap_rows(current, live_statuses=updates.LIVE_STATUSES))
    return current, metrics.gold_tables(cohorts.tag(silver, document))


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_gold_follows_the_drops(spark, scratch, history, document, monkeypatch):
    areas = document([area(["Z1"], "high"), area(["Z2"], "medium")])
    root, args = f"{scratch}/gold", (f"{scratch}/monthly", areas, f"{scratch}/gold", f"{scratch}/checkpoint")
    gold.start_gold(history, areas, root)
    gold.start_gold(history.limit(0), areas, root)
    assert gold.read_gold_changes(spark, root).count() == 0

    _land(spark, args[0], "2024-01")
    with monkeypatch.context() as broken:
        broken.setattr(versions, "table_changes", lambda *a: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivisionError"):
            gold.follow_drops(spark, *args)
    # a drop that failed at its last table has left no trace
    assert _rows(gold.read_current_sales(spark, root)) == _rows(_rebuilt(spark, history, areas, [])[0])
    gold.follow_drops(spark, *args)
    _land(spark, args[0], "2024-02")
    _land(spark, args[0], "2024-03")
    gold.follow_drops(spark, *args)
    gold.follow_drops(spark, *args)
    steps = committed(spark, root)
    # drops that landed together were worked out in one go
    assert steps["2024-01"] != steps["2024-02"] == steps["2024-03"]

    before = None
    for n in range(4):
        month = list(DROPS)[n - 1] if n else gold.FIRST_LOAD
        current, tables = _rebuilt(spark, history, areas, list(DROPS)[:n])
        for name in GOLD_TABLES:
            assert _rows(gold.read_gold_after(spark, root, name, month)) == _rows(tables[name]), (month, name)
        prices = {tuple(r)[:5]: tuple(r)[5:] for r in tables["price_by_postcode_period"].collect()}
        if before is not None:
            got = {tuple(r)[1:6]: tuple(r)[6:] for r in gold.read_gold_changes(spark, root).filter(f"drop_month = '{month}'").collect()}
            kinds = {g: "added" if g not in before else "removed" if g not in prices else "changed" for g in set(before) | set(prices) if before.get(g) != prices.get(g)}
            assert got == {g: (kind, *prices.get(g, (None,) * 3)) for g, kind in kinds.items()}
        before = prices
    assert _rows(gold.read_current_sales(spark, root)) == _rows(current)
    with pytest.raises(ValueError, match="comes before"):
        gold.apply_drop(spark.createDataFrame([], MONTHLY_SCHEMA), "2023-12", areas, root)


def test_medians_after_each_step(spark):
    """Made-up prices over many buckets, added and taken away in three steps."""
    rng = random.Random(5)
    held, rows, expected, touched = {g: [] for g in ("a", "b", None)}, [], {}, {}
    for step in ("", "1", "2", "3"):
        for group, prices in held.items():
            if step and (group, step) in (("a", "2"), (None, "1"), (None, "3")):
                continue
            gone = rng.sample(prices, len(prices) if (group, step) == ("b", "2") else len(prices) // 3)
            new = [rng.randrange(1, 2**31 - 1 if group is None else 60_000) for _ in range(0 if (group, step) == ("b", "2") else 40)]
            for p in gone:
                prices.remove(p)
            prices += new
            rows += [(group, step, p, n, n) for some, n in ((gone, -1), (new, 1)) for p in some]
            if step:
                touched.setdefault(group, []).append(step)
                if prices:
                    expected[group, step] = (median(prices), len(prices), sum(prices))
    counts = spark.createDataFrame(rows, f"g string, step string, price int, {medians.N} long, {medians.IDS} long")
    steps = spark.createDataFrame(list(touched.items()), "g string, _steps array<string>").select(F.struct("g").alias("_row"), "_steps")
    after = medians.counts_after(counts, steps, ["g"], ["g"], "step")
    got = {(r["g"], r["step"]): (r["median"], r["rows"], r["total"]) for r in medians.stats_from_counts(after, ["g", "step"]).collect()}
    assert got == expected
    assert after.count() < sum(size for _, size, _ in expected.values())
