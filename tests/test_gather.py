from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import feed_row
from tidemark.functions import gather
from tidemark.operators import updates, versions


@pytest.fixture
def drops(spark, feed):
    """Made-up yearly and monthly rows: one id on 40 rows, others on one to three, some without."""
    yearly = [feed_row(tid="{HOT}", price=1000 + i) for i in range(40)]
    yearly += [feed_row(tid=None if i % 9 == 0 else f"{{{i % 50}}}", price=100 + i) for i in range(120)]
    monthly = [feed_row(tid=t, price=7, status=s) + ("2024-01", None) for t, s in (("{HOT}", "C"), ("{3}", "C"), ("{4}", "D"), (None, "A"))]
    return feed(yearly, "pp-2020.csv"), spark.createDataFrame(monthly, updates.MONTHLY_SCHEMA)


def test_crowded_ids_give_the_same_rows(drops, monkeypatch):
    history, monthly = drops

    def results():
        found = [work(history, monthly) for work in (updates.apply_monthly_updates, updates.changed_prices, updates.deleted_transactions, versions.sale_version_history)]
        found += [updates.dedupe_transactions(history), updates.duplicate_transaction_report(history)]
        return [sorted(map(str, df.collect())) for df in found]

    usual = results()
    monkeypatch.setattr(gather, "CROWDED", 10)
    assert results() == usual and all(usual)


def test_only_rows_of_repeated_ids_are_dealt_out(drops):
    history, _ = drops
    tag = lambda way: lambda some: some.select("transaction_id", F.lit(way).alias("way"))
    found = gather.per_id(history, ["transaction_id"], tag("dealt"), alone=tag("stayed")).collect()
    rows = Counter(r["transaction_id"] for r in history.collect())
    assert Counter(r["transaction_id"] for r in found) == rows
    assert all((r["way"] == "dealt") == (r["transaction_id"] is not None and rows[r["transaction_id"]] > 1) for r in found)


def test_ids_that_share_a_mark_give_the_same_rows(drops, monkeypatch):
    results = lambda: sorted(map(str, updates.apply_monthly_updates(*drops).collect() + updates.dedupe_transactions(drops[0]).collect()))
    usual = results()
    monkeypatch.setattr(gather, "WORDS", 1)
    assert results() == usual


def test_full_rows_are_not_sorted_before_the_shuffle(drops):
    current = updates.apply_monthly_updates(*drops)
    current.collect()
    plan = current._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    before_shuffle = plan[plan.index("REPARTITION_BY_COL") :]
    assert "Sort" not in before_shuffle.split("Union")[0]
