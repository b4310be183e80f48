from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tidemark.schemas import FEED_COLUMNS, FEED_SCHEMA, YEARLY_SCHEMA
from tidemark.session import run_dir


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tidemark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-test-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch(spark) -> str:
    """A new folder for one test, under the session's checkpoint folder."""
    return run_dir(spark, "test")


def feed_row(
    tid: str | None = "{T1}",
    price: int | None = 100000,
    date: str | None = "2018-06-01 00:00",
    postcode: str | None = "Z0 1AB",
    county: str | None = "C1",
    status: str | None = "A",
    **other: str | None,
) -> tuple:
    """One made-up feed line with the columns that affect results; the rest are fillers."""
    values = {c: other.get(c, f"x-{c}") for c in FEED_COLUMNS}
    values.update(
        transaction_id=tid, price=price, transfer_date=date, postcode=postcode, county=county, record_status=status
    )
    return tuple(values[c] for c in FEED_COLUMNS)


@pytest.fixture
def feed(spark):
    """Build a feed DataFrame from ``feed_row`` tuples."""

    def make(rows, drop_file: str | None = None):
        if drop_file is None:
            return spark.createDataFrame(rows, FEED_SCHEMA)
        return spark.createDataFrame([r + (drop_file,) for r in rows], YEARLY_SCHEMA)

    return make


def area(postcodes, tier, town="T", lat=51.0, lon=-1.0, notes="n") -> dict:
    return {
        "region": "R",
        "county": "C",
        "district": "D",
        "postcodes": list(postcodes),
        "town": town,
        "hk_concentration": tier,
        "notes": notes,
        "latitude": lat,
        "longitude": lon,
    }


@pytest.fixture
def document(spark):
    """Build a one-row area document from ``area`` dicts."""
    from tidemark.schemas import AREA_DOCUMENT_SCHEMA

    def make(areas):
        return spark.createDataFrame([("1", "test areas", areas)], AREA_DOCUMENT_SCHEMA)

    return make


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)
