"""Each query of ``tidemark.plans.queries`` against its reference SQL in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from tidemark.plans import queries, reference_sql

TABLES = ["price_paid_history", "price_paid_monthly", "area_document"]
HELPERS = {"silver", "tagged", "current_silver", "current_tagged", "areas", "monthly_series"}
NAMES = sorted(n for n in dir(reference_sql) if n.isupper() and hasattr(queries, n.lower()) and n.lower() not in HELPERS)
CORE = ["TAG_SILVER", "PRICE_BY_POSTCODE_PERIOD", "PRICE_MONTHLY_TIMESERIES", "UPLIFT_SUMMARY",
        "HK_VS_NATIONAL_COMPARISON", "APPLY_MONTHLY_UPDATES", "CHANGED_PRICES", "DELETED_TRANSACTIONS",
        "CLEANING_REJECTS_REPORT", "DUPLICATE_TRANSACTION_REPORT", "UPLIFT_SUMMARY_CURRENT", "TOP_UPLIFT"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.10g}") + 0.0
    if isinstance(v, Decimal):
        return norm(float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return norm(tuple(v))
    return v


def check(spark, folder: str, name: str) -> None:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(getattr(reference_sql, name))
    cols = [c[0] for c in cur.description]
    want = Counter(tuple(norm(x) for x in r) for r in cur.fetchall())
    df = getattr(queries, name.lower())(spark, folder)
    got = Counter(tuple(norm(x) for x in r) for r in df.collect())
    assert df.columns == cols
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


# These are compared with direct solutions of their own.
NO_SQL = {"approx_price_by_district_period", "tier_period_effect", "repeat_sales_index", "sale_version_history", "completed_monthly_volumes", "matched_area_uplift"}


def test_every_query_has_reference_sql_or_a_direct_solution():
    funcs = {n for n in dir(queries) if callable(getattr(queries, n)) and getattr(getattr(queries, n), "__module__", "") == queries.__name__}
    assert funcs - HELPERS - {n.lower() for n in NAMES} == NO_SQL


@pytest.mark.parametrize("name", NAMES)
def test_small_tables(spark, data_root, name):
    check(spark, f"{data_root}/sf0.001", name)


@pytest.mark.parametrize("name", CORE)
def test_odd_tables(spark, data_root, name):
    check(spark, f"{data_root}/odd", name)


def test_approximate_median_rank(spark, data_root):
    folder = f"{data_root}/sf0.01"
    approx = queries.approx_price_by_district_period(spark, folder)
    keys = ["postcode_district", "county", "period", "hk_concentration", "is_hk_community"]
    tagged = queries.tagged(spark, folder)
    prices = {}
    for r in tagged.select(*keys, "price").collect():
        prices.setdefault(tuple(r[k] for k in keys), []).append(r["price"])
    exact = {tuple(r[k] for k in keys): r["txn_volume"] for r in queries.price_by_postcode_period(spark, folder).collect()}
    for r in approx.collect():
        key = tuple(r[k] for k in keys)
        values = sorted(prices[key])
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["approx_median_price"]]
        assert ranks and any(abs(k - 0.5 * n) <= max(0.5, 0.01 * n) for k in ranks), key
        assert r["txn_volume"] == exact[key]
