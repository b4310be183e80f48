from __future__ import annotations

import pytest

from tests.conftest import d, feed_row
from tidemark.operators.registrations import completed_monthly_volumes
from tidemark.schemas import MONTHLY_SCHEMA


def test_recent_months_are_completed(spark):
    """Of the sales of each month from 2024-01 on, two register at once, one a month later, one two months later."""
    rows = []
    for sold in range(1, 9):
        for delay, n in [(0, 2), (1, 1), (2, 1)]:
            if sold + delay <= 8:
                rows += [(f"2024-0{sold + delay}", feed_row(f"{{{sold}-{delay}-{i}}}", date=f"2024-0{sold}-10 00:00")) for i in range(n)]
    # none of these counts: sold before the first drop, a later copy, a change, no id, no date
    rows += [("2024-02", feed_row("{old}", date="2020-01-01 00:00")), ("2024-08", feed_row("{1-0-0}", date="2024-07-10 00:00")),
             ("2024-04", feed_row("{c}", date="2024-01-10 00:00", status="C")), ("2024-04", feed_row(None, date="2024-01-10 00:00")), ("2024-04", feed_row("{x}", date="soon"))]
    monthly = spark.createDataFrame([r + (m, None) for m, r in rows], MONTHLY_SCHEMA)
    months = ["2024-09-01", "2024-08-01", "2024-07-01", "2024-06-01", "2024-02-01", "2019-01-01"]
    silver = spark.createDataFrame([(d(m),) for m in months for _ in range(6)], "transfer_date date")
    got = {r.year_month: (r.reported_sales, r.completion, r.estimated_sales) for r in completed_monthly_volumes(silver, monthly).collect()}
    # factors: 3 / 2 after no month, 4 / 3 after one, then 1
    want = {"2024-09": (6, None, None), "2024-08": (6, 0.5, 12.0), "2024-07": (6, 0.75, 8.0), "2024-06": (6, 1.0, 6.0), "2024-02": (6, 1.0, 6.0), "2019-01": (6, 1.0, 6.0)}
    assert got == {m: (n, c and pytest.approx(c), e and pytest.approx(e)) for m, (n, c, e) in want.items()}


def test_no_factor_without_registrations(spark):
    monthly = spark.createDataFrame([feed_row("{1}", status="D") + ("2024-08", None)], MONTHLY_SCHEMA)
    silver = spark.createDataFrame([(d("2024-08-01"),), (d("2024-02-01"),)], "transfer_date date")
    got = {r.year_month: (r.reported_sales, r.completion, r.estimated_sales) for r in completed_monthly_volumes(silver, monthly).collect()}
    assert got == {"2024-08": (1, None, None), "2024-02": (1, 1.0, 1.0)}
