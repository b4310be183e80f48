"""Column lists and schemas of the feed, silver and gold tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 positional columns of a price-paid feed line, in file order.
FEED_COLUMNS = [
    "transaction_id",
    "price",
    "transfer_date",
    "postcode",
    "property_type",
    "old_new",
    "duration",
    "paon",
    "saon",
    "street",
    "locality",
    "town_city",
    "district",
    "county",
    "ppd_type",
    "record_status",
]

FEED_SCHEMA = T.StructType(
    [
        T.StructField(name, T.IntegerType() if name == "price" else T.StringType(), True)
        for name in FEED_COLUMNS
    ]
)

# A yearly drop as stored: the feed columns plus the file the line came from.
YEARLY_SCHEMA = T.StructType(FEED_SCHEMA.fields + [T.StructField("drop_file", T.StringType(), True)])

# A monthly change drop: the feed columns, the download month and its landing time.
MONTHLY_SCHEMA = T.StructType(
    FEED_SCHEMA.fields
    + [
        T.StructField("drop_month", T.StringType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
    ]
)

PERIOD_FLAGS = ["is_baseline", "is_lotr_active", "is_bno_active", "is_post_wave"]

SILVER_COLUMNS = [
    "transaction_id",
    "price",
    "transfer_date",
    "postcode",
    "postcode_district",
    "property_type",
    "old_new",
    "duration",
    "street",
    "town_city",
    "district",
    "county",
    "ppd_type",
    *PERIOD_FLAGS,
    "year",
]

SILVER_SCHEMA = T.StructType(
    [
        T.StructField(
            name,
            {
                "price": T.IntegerType(),
                "transfer_date": T.DateType(),
                "year": T.IntegerType(),
            }.get(name, T.BooleanType() if name in PERIOD_FLAGS else T.StringType()),
            True,
        )
        for name in SILVER_COLUMNS
    ]
)

TAG_COLUMNS = ["hk_concentration", "is_hk_community", "period"]

AREA_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("postcodes", T.ArrayType(T.StringType())),
        T.StructField("town", T.StringType()),
        T.StructField("hk_concentration", T.StringType()),
        T.StructField("notes", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

AREA_DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("areas", T.ArrayType(AREA_SCHEMA)),
    ]
)


def _schema(spec: str) -> T.StructType:
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(
            T.StructField(
                name,
                {
                    "string": T.StringType(),
                    "double": T.DoubleType(),
                    "bigint": T.LongType(),
                    "boolean": T.BooleanType(),
                }[kind],
                True,
            )
        )
    return T.StructType(fields)


# The four gold tables, their schemas and key columns.
GOLD_SCHEMAS = {
    "price_by_postcode_period": _schema(
        "postcode_district string, county string, period string, hk_concentration string,"
        " is_hk_community boolean, median_price double, txn_volume bigint, avg_price double"
    ),
    "price_monthly_timeseries": _schema(
        "postcode_district string, county string, year_month string, hk_concentration string,"
        " is_hk_community boolean, period string, median_price double, txn_count bigint"
    ),
    "uplift_summary": _schema(
        "postcode_district string, county string, hk_concentration string,"
        " baseline_median_price double, baseline_txn_volume bigint, bno_median_price double,"
        " bno_txn_volume bigint, price_uplift_pct double, volume_change_pct double"
    ),
    "hk_vs_national_comparison": _schema(
        "period string, hk_concentration string, hk_median_price double,"
        " national_median_price double, premium_pct double"
    ),
}

GOLD_TABLES = list(GOLD_SCHEMAS)
