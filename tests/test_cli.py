from __future__ import annotations

import json

from tidemark.__main__ import main


def test_refresh_and_query_commands(spark, data_root, scratch, capsys):
    folder = f"{data_root}/sf0.001"
    main(["refresh", "--history", f"{folder}/price_paid_history.parquet", "--areas",
          f"{folder}/area_document.parquet", "--silver", f"{scratch}/silver", "--gold", f"{scratch}/gold"])
    counts = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert counts["bronze"] == spark.read.parquet(f"{folder}/price_paid_history.parquet").count()
    assert set(counts) == {"bronze", "silver", "price_by_postcode_period", "price_monthly_timeseries",
                           "uplift_summary", "hk_vs_national_comparison"}
    main(["query", "top_uplift", "--tables", folder, "--out", f"{scratch}/top"])
    assert spark.read.parquet(f"{scratch}/top").count() == 15
