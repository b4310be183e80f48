from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import area, feed_row
from tidemark.schemas import YEARLY_SCHEMA
from tidemark.sources import areas as area_io
from tidemark.sources import drops


def _write_text(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_bronze_csv_parsing_is_permissive(spark, scratch):
    # Made-up feed lines: quoting, an embedded quote and comma, a Welsh letter,
    # a tab, a fractional and an over-wide price, an empty field, a short and a long line.
    lines = [
        '"{A}","100","2021-03-04 00:00"," Z1 1AB ","D","N","F","1","","p ""q"", r","","TŴN","D","C","A","A"',
        '"{B}","1.5","2021-03-04 00:00","\tZ1","D","N","F","1","","S","","T","D","C","A","A"',
        '"{C}","3000000000","2021-03-04 00:00","Z1","D","N","F","1","","S","","T","D","C","A","A"',
        '"{D}","7","2021-03-04 00:00"',
        '"{E}","8","2021-03-04 00:00","Z1","D","N","F","1","","S","","T","D","C","A","A","extra"',
        '"{F}",,"2021-03-04 00:00",,"D","N","F","1","","S","","T","D","C","A","A"',
    ]
    path = f"{scratch}/yearly/pp-2021.csv"
    _write_text(path, "\n".join(lines) + "\n")
    rows = {r["transaction_id"]: r for r in drops.read_bronze_csv(spark, path).collect()}
    assert len(rows) == 6
    assert rows["{A}"]["price"] == 100 and rows["{A}"]["postcode"] == " Z1 1AB "
    assert rows["{A}"]["street"] == 'p "q", r' and rows["{A}"]["town_city"] == "TŴN"
    assert rows["{B}"]["price"] is None and rows["{B}"]["postcode"] == "\tZ1"
    assert rows["{C}"]["price"] is None
    assert rows["{D}"]["postcode"] is None and rows["{D}"]["record_status"] is None
    assert rows["{E}"]["record_status"] == "A"
    assert rows["{F}"]["price"] is None and rows["{F}"]["postcode"] is None

    yearly = drops.read_yearly_drop_files(spark, f"{scratch}/yearly", [2021])
    assert {r["drop_file"] for r in yearly.collect()} == {"pp-2021.csv"}
    assert drops.read_yearly_drop_files(spark, f"{scratch}/yearly", []).count() == 0


def test_monthly_drop_folders_give_drop_month(spark, scratch):
    line = '"{A}","100","2021-03-04 00:00","Z1 1AB","D","N","F","1","","S","","T","D","C","A","A"\n'
    _write_text(f"{scratch}/monthly/2024-01/pp-2024-01.csv", line)
    _write_text(f"{scratch}/monthly/2024-02/pp-2024-02.csv", line + line)
    got = sorted(r["drop_month"] for r in drops.read_monthly_drop_files(spark, f"{scratch}/monthly").collect())
    assert got == ["2024-01", "2024-02", "2024-02"]


def test_area_document_json_round_trip(spark, scratch):
    doc = {"version": "1", "description": "d", "areas": [area(["Z1", "Z2"], "high"), area(["Z3"], "low")]}
    _write_text(f"{scratch}/areas.json", json.dumps(doc, indent=2))
    rows = area_io.read_areas(area_io.read_area_document_json(spark, f"{scratch}/areas.json")).collect()
    assert [r["postcodes"] for r in rows] == [["Z1", "Z2"], ["Z3"]]
    assert rows[0]["latitude"] == 51.0


def test_yearly_drops_filter_and_union(spark, feed):
    history = feed([feed_row("{A}")], "pp-2019.csv").unionByName(feed([feed_row("{B}")], "pp-2020.csv"))
    assert [r["drop_year"] for r in drops.yearly_drops(history, [2020]).collect()] == [2020]
    assert drops.yearly_drops(history, []).count() == 0
    monthly = spark.createDataFrame([], "transaction_id string, drop_month string, landed_at timestamp")
    union = drops.union_drops(history, monthly)
    assert union.count() == 2 and "landed_at" in union.columns and union.filter(F.col("drop_month").isNotNull()).count() == 0


def test_yearly_schema_has_drop_file():
    assert YEARLY_SCHEMA.fieldNames()[-1] == "drop_file"


def test_union_parts_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([("y", 2), ("y", 2)], "s string, n int")
    c = spark.createDataFrame([(3,)], "n int")
    rows = sorted(drops.union_parts([a, b, c]).collect(), key=lambda r: r["n"])
    assert [(r["n"], r["s"]) for r in rows] == [(1, "x"), (2, "y"), (2, "y"), (3, None)]
