from __future__ import annotations

from tests.conftest import feed_row
from tidemark.operators import updates, versions
from tidemark.schemas import FEED_COLUMNS, MONTHLY_SCHEMA


def _monthly(spark, rows):
    """Monthly rows from (drop month, feed row) pairs."""
    return spark.createDataFrame([r + (month, None) for month, r in rows], MONTHLY_SCHEMA)


def test_versions_of_a_sale(spark, feed):
    history = feed([feed_row("{A}", 100), feed_row("{A}", 90), feed_row("{B}", 5), feed_row(None, 7), feed_row(None, 7)], "pp-2020.csv")
    history = history.unionByName(feed([feed_row("{A}", 100)], "pp-2021.csv"))
    monthly = _monthly(spark, [
        ("2024-02", feed_row("{A}", 120, status="C")), ("2024-03", feed_row("{A}", 120, status="D")),
        ("2024-05", feed_row("{A}", 120, status="C")), ("2024-02", feed_row("{B}", 5, status=None)), ("2024-03", feed_row("{B}", 5, status=None)),
    ])
    got = versions.sale_version_history(history, monthly)
    assert got.columns == versions.VERSION_COLUMNS
    short = sorted(((r.transaction_id or "", r.version, r.price, r.from_drop, r.to_drop, r.is_live) for r in got.collect()), key=str)
    assert short == [
        ("", 1, 7, "pp-2020.csv", None, True),
        ("", 1, 7, "pp-2020.csv", None, True),
        ("{A}", 1, 100, "pp-2020.csv", "2024-02", True),
        ("{A}", 2, 120, "2024-02", "2024-03", True),
        ("{A}", 3, 120, "2024-03", "2024-05", False),
        ("{A}", 4, 120, "2024-05", None, True),
        ("{B}", 1, 5, "pp-2020.csv", "2024-02", True),
        ("{B}", 2, 5, "2024-02", None, False),
    ]

    def prices(drop):
        return sorted((r.transaction_id or "", r.price) for r in versions.sales_as_of(got, drop).collect())

    assert prices("pp-2019.csv") == []
    assert prices("pp-2021.csv") == [("", 7), ("", 7), ("{A}", 100), ("{B}", 5)]
    assert prices("2024-02") == [("", 7), ("", 7), ("{A}", 120)]
    assert prices("2024-04") == [("", 7), ("", 7)]


def test_last_live_versions_are_the_merged_sales(spark, data_root):
    history, monthly = (spark.read.parquet(f"{data_root}/odd/price_paid_{t}.parquet") for t in ("history", "monthly"))
    last = versions.sale_version_history(history, monthly).filter("is_live and to_drop is null").select(*FEED_COLUMNS)
    merged = updates.apply_monthly_updates(history, monthly).select(*FEED_COLUMNS)
    assert last.exceptAll(merged).count() == merged.exceptAll(last).count() == 0


def test_revisions_between_two_tables(spark):
    schema = "district string, county string, median_price double, txn_volume long, avg_price double"
    old = [("A", "X", 100.0, 2, 100.0), ("A", None, 1.0, 1, 1.0), ("B", "X", 5.0, 1, 5.0), ("C", "X", 0.0, 0, None), ("D", "X", 8.0, 1, 8.0)]
    new = [("A", "X", 112.5, 2, 100.0), ("A", None, 1.0, 1, 1.0), ("E", None, 5.0, 1, 5.0), ("C", "X", 0.0, 1, None), ("D", "X", 8.0, 1, 8.5)]
    found = versions.gold_revisions(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), ["district", "county"])
    assert found.columns == ["district", "county", "revision", "published_median_price", "current_median_price", "median_change_pct",
                             "published_txn_volume", "current_txn_volume", "published_avg_price", "current_avg_price"]
    assert sorted(tuple(r) for r in found.collect()) == [
        ("A", "X", "changed", 100.0, 112.5, 12.5, 2, 2, 100.0, 100.0),
        ("B", "X", "removed", 5.0, None, None, 1, None, 5.0, None),
        ("C", "X", "changed", 0.0, 0.0, None, 0, 1, None, None),
        ("D", "X", "changed", 8.0, 8.0, 0.0, 1, 1, 8.0, 8.5),
        ("E", None, "added", None, 5.0, None, None, 1, None, 5.0),
    ]
