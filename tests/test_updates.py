from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import feed_row
from tidemark.operators import updates
from tidemark.plans import jobs
from tidemark.schemas import MONTHLY_SCHEMA

LANDED = dt.datetime(2024, 3, 1, 6, 0)


@pytest.fixture
def drops(spark, feed):
    def make(yearly: dict[str, list], monthly: dict[str, list]):
        history = None
        for name, rows in yearly.items():
            part = feed(rows, name)
            history = part if history is None else history.unionByName(part)
        changes = spark.createDataFrame(
            [r + (m, LANDED) for m, rows in monthly.items() for r in rows], MONTHLY_SCHEMA
        )
        return history, changes

    return make


def test_latest_row_wins_and_deletion_removes(drops):
    history, changes = drops(
        {"pp-2020.csv": [feed_row("{A}", 100), feed_row("{B}", 200), feed_row("{C}", 300), feed_row(None, 1)]},
        {
            "2024-01": [feed_row("{A}", 110, status="C"), feed_row("{B}", 200, status="D"), feed_row(None, 2, status="D")],
            "2024-02": [feed_row("{A}", 120, status="C"), feed_row("{E}", 500)],
        },
    )
    current = {(r["transaction_id"], r["price"], r["drop_month"]) for r in updates.apply_monthly_updates(history, changes).collect()}
    assert current == {("{A}", 120, "2024-02"), ("{C}", 300, None), ("{E}", 500, "2024-02"), (None, 1, None)}

    deleted = updates.deleted_transactions(history, changes).collect()
    assert [(r["transaction_id"], r["drop_month"], r["in_yearly"], r["was_live"]) for r in deleted] == [
        ("{B}", "2024-01", True, True)
    ]
    changed = updates.changed_prices(history, changes).collect()
    assert [(r["transaction_id"], r["drop_month"], r["new_price"], r["prior_prices"]) for r in changed] == [
        ("{A}", "2024-02", 120, [100, 110])
    ]


def test_ties_in_one_drop_go_to_the_greatest_row(drops):
    history, changes = drops(
        {"pp-2020.csv": [feed_row("{A}", 100), feed_row("{A}", 90, status="D")],
         "pp-2019.csv": [feed_row("{A}", 999)]},
        {},
    )
    # In pp-2020 the rows differ first in price; 100 > 90, so the live row wins.
    assert [r["price"] for r in updates.apply_monthly_updates(history, changes).collect()] == [100]
    deduped = updates.dedupe_transactions(history).collect()
    assert [(r["price"], r["drop_file"]) for r in deduped] == [(100, "pp-2020.csv")]


def test_exact_copies_collapse_and_null_ids_pass(drops):
    history, changes = drops({"pp-2021.csv": [feed_row("{A}", 5), feed_row("{A}", 5), feed_row(None, 7), feed_row(None, 7)]}, {})
    rows = updates.dedupe_transactions(history).collect()
    assert sorted((r["transaction_id"] or "", r["price"]) for r in rows) == [("", 7), ("", 7), ("{A}", 5)]


def test_upsert_moves_a_sale_to_its_new_year(drops):
    history, changes = drops(
        {"pp-2019.csv": [feed_row("{A}", 100, "2019-03-01 00:00"), feed_row("{B}", 100, "2019-03-01 00:00")]},
        {"2024-05": [feed_row("{A}", 150, "2020-03-01 00:00", status="C"), feed_row("{B}", status="D")]},
    )
    silver = jobs.upsert_silver_rows(history, changes).collect()
    assert [(r["transaction_id"], r["price"], r["year"]) for r in silver] == [("{A}", 150, 2020)]


def test_duplicate_report(drops):
    history, _ = drops(
        {"pp-2020.csv": [feed_row("{A}", 5), feed_row("{A}", 5), feed_row("{A}", 6, status="D"), feed_row("{B}", 1),
                         feed_row("{C}", None), feed_row("{C}", None)]},
        {},
    )
    rows = {r["transaction_id"]: r for r in updates.duplicate_transaction_report(history).collect()}
    assert set(rows) == {"{A}", "{C}"}
    assert (rows["{A}"]["copies"], rows["{A}"]["versions"], rows["{A}"]["has_deletion"], rows["{A}"]["prices"]) == (3, 2, True, [5, 6])
    assert (rows["{C}"]["copies"], rows["{C}"]["versions"], rows["{C}"]["prices"]) == (2, 1, [])


def test_drop_validation_and_lag(drops):
    _, changes = drops(
        {"pp-2020.csv": [feed_row("{X}")]},
        {"2024-03": [feed_row("{A}", 0, "2023-12-05 00:00"), feed_row("{A}", 0, "2023-12-05 00:00"),
                     feed_row(None, 5, "bad", postcode=None, status="x"), feed_row("{B}", 5, "2024-03-09 00:00")]},
    )
    v = updates.monthly_drop_validation(changes).first()
    assert (v["rows"], v["null_id"], v["bad_date"], v["bad_price"], v["null_postcode"], v["bad_status"], v["copies"]) == (4, 1, 1, 2, 1, 1, 1)
    lag = sorted((r["lag_months"], r["rows"]) for r in updates.registration_lag_profile(changes).collect())
    assert lag == [(0, 1), (3, 2)]
    late = sorted((r["record_status"], r["period"], r["rows"]) for r in updates.late_rows_by_period(changes).collect())
    assert late == [("A", "P3_post_wave", 3)]
