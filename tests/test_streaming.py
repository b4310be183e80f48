from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from tests.conftest import feed_row
from tidemark.operators import updates
from tidemark.schemas import MONTHLY_SCHEMA
from tidemark.sources.drops import read_monthly_drop_files
from tidemark.streaming import drops as streams


def _land(spark, folder: str, month: str, rows, hour: int = 6):
    landed = dt.datetime(int(month[:4]), int(month[5:]), 1, hour, 0)
    df = spark.createDataFrame([r + (month, landed) for r in rows], MONTHLY_SCHEMA)
    df.coalesce(1).write.mode("append").parquet(folder)
    return df


def test_ingest_appends_each_drop_once_across_restarts(spark, scratch):
    a = _land(spark, f"{scratch}/landing", "2024-01", [feed_row("{A}"), feed_row("{A}"), feed_row(None)])
    args = (f"{scratch}/landing", f"{scratch}/changes", f"{scratch}/ckpt")
    assert streams.ingest_new_drops(spark, *args) == 3
    assert streams.ingest_new_drops(spark, *args) == 0
    b = _land(spark, f"{scratch}/landing", "2024-02", [feed_row("{B}", status="D")])
    assert streams.ingest_new_drops(spark, *args) == 1
    got = Counter(map(tuple, streams.read_change_table(spark, f"{scratch}/changes").collect()))
    assert got == Counter(map(tuple, a.unionByName(b).collect()))


def test_drop_volumes_keep_counts_across_restarts(spark, scratch):
    _land(spark, f"{scratch}/landing", "2024-01", [feed_row("{A}"), feed_row("{B}", status=None), feed_row("{C}")], hour=7)
    args = (f"{scratch}/landing", f"{scratch}/volumes", f"{scratch}/ckpt")
    streams.stream_drop_volumes(spark, *args)
    _land(spark, f"{scratch}/landing", "2024-02", [feed_row("{D}", status="D")])
    streams.stream_drop_volumes(spark, *args)
    streams.stream_drop_volumes(spark, *args)
    got = sorted((r["drop_month"], r["record_status"] or "", r["rows"], r["landed_at"].hour) for r in
                 streams.read_drop_volumes(spark, f"{scratch}/volumes").collect())
    assert got == [("2024-01", "", 1, 7), ("2024-01", "A", 2, 7), ("2024-02", "D", 1, 6)]


def test_current_transactions_stream_equals_batch_merge(spark, scratch, feed):
    history = feed([feed_row("{A}", 100), feed_row("{B}", 200), feed_row(None, 1)], "pp-2020.csv")
    history.write.parquet(f"{scratch}/yearly")
    first = _land(spark, f"{scratch}/monthly", "2024-01", [feed_row("{A}", 150, status="C"), feed_row("{C}", 300)])
    args = (f"{scratch}/yearly", f"{scratch}/monthly", f"{scratch}/state", f"{scratch}/ckpt")
    streams.stream_current_transactions(spark, *args)
    second = _land(spark, f"{scratch}/monthly", "2024-02", [feed_row("{B}", status="D"), feed_row(None, 9)])
    streams.stream_current_transactions(spark, *args)
    streams.stream_current_transactions(spark, *args)
    got = streams.read_current_transactions(spark, f"{scratch}/state").collect()
    want = updates.apply_monthly_updates(history, first.unionByName(second)).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, want))
    assert sorted((r["transaction_id"] or "", r["price"]) for r in got) == [("", 1), ("", 9), ("{A}", 150), ("{C}", 300)]
    assert streams.compact_current_transactions(spark, f"{scratch}/state", f"{scratch}/current") == 4
    assert Counter(map(tuple, spark.read.parquet(f"{scratch}/current").collect())) == Counter(map(tuple, want))


def test_current_transactions_keep_each_record_once(spark, scratch, feed):
    """A drop adds its own records; those of other sales are neither loaded nor saved again."""
    feed([feed_row("{A}", 100), feed_row("{A}", 120), feed_row("{B}", 200)], "pp-2020.csv").write.parquet(f"{scratch}/yearly")
    _land(spark, f"{scratch}/monthly", "2024-01", [feed_row("{A}", 150, status="C")])
    streams.stream_current_transactions(spark, f"{scratch}/yearly", f"{scratch}/monthly", f"{scratch}/state", f"{scratch}/ckpt")
    _land(spark, f"{scratch}/monthly", "2024-02", [feed_row("{C}", 300)])
    streams.stream_current_transactions(spark, f"{scratch}/yearly", f"{scratch}/monthly", f"{scratch}/state", f"{scratch}/ckpt")
    kept = spark.read.parquet(f"{scratch}/state/keyed").select("batch", "transaction_id", "_win.price").collect()
    assert sorted(map(tuple, kept)) == [(0, "{A}", 150), (0, "{B}", 200), (1, "{C}", 300)]
    assert not os.path.exists(f"{scratch}/ckpt/keyed/state")


def test_reading_before_any_batch_gives_empty_tables(spark, scratch):
    assert streams.read_drop_volumes(spark, f"{scratch}/none").count() == 0
    current = streams.read_current_transactions(spark, f"{scratch}/none")
    assert current.count() == 0 and current.columns == updates.MERGED_COLUMNS


def _file(folder: str, name: str, lines: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_csv_drops_are_taken_once_with_their_month_and_landing_time(spark, tmp_path):
    """Made-up lines: whole, with an odd price, short, and with a quote and an empty field."""
    whole = ",".join(f'"{v}"' for v in ["{A}", 100, "2024-01-05 00:00", "Z0 1AB", "D", "N", "F", "1", "", 'THE ""OLD"" ROAD', "", "T", "D", "C", "A", "A"])
    args = (str(tmp_path / "monthly"), str(tmp_path / "changes"), str(tmp_path / "checkpoint"))
    _file(f"{args[0]}/2024-01", "part-1.csv", [whole, whole])
    os.utime(f"{args[0]}/2024-01/part-1.csv", (1_700_000_000, 1_700_000_000))
    assert streams.ingest_csv_drops(spark, *args) == 2
    _file(f"{args[0]}/2024-01", "part-2.csv", ['"{B}","a lot","soon"'])
    _file(f"{args[0]}/2024-02", "part-1.csv", [whole.replace("{A}", "{C}")])
    assert streams.ingest_csv_drops(spark, *args) == 2
    assert streams.ingest_csv_drops(spark, *args) == 0
    table = streams.read_change_table(spark, args[1])
    rows = sorted(table.collect(), key=lambda r: r.transaction_id)
    assert [(r.transaction_id, r.price, r.transfer_date, r.saon, r.street, r.drop_month) for r in rows] == [
        ("{A}", 100, "2024-01-05 00:00", None, 'THE "OLD" ROAD', "2024-01"),
        ("{A}", 100, "2024-01-05 00:00", None, 'THE "OLD" ROAD', "2024-01"),
        ("{B}", None, "soon", None, None, "2024-01"),
        ("{C}", 100, "2024-01-05 00:00", None, 'THE "OLD" ROAD', "2024-02"),
    ]
    assert rows[0].landed_at == dt.datetime.fromtimestamp(1_700_000_000)
    batch = read_monthly_drop_files(spark, args[0])
    assert batch.schema.names == table.schema.names and Counter(map(tuple, batch.collect())) == Counter(map(tuple, rows))
    assert [r.transaction_id for r in read_monthly_drop_files(spark, args[0], ["2024-02"]).collect()] == ["{C}"]
    assert read_monthly_drop_files(spark, args[0], []).count() == 0
