"""tidemark: property-sale analytics on Spark.

The library cleans a national price-paid transaction feed into a year-partitioned
silver table, tags every sale with a community tier (from an area document) and a
single policy-period label, and computes the comparisons built on top: medians and
volumes per postcode district and period, monthly series, before-and-after uplift,
cohort-versus-national premiums, and the report queries of a dashboard.

Every operator is a function from DataFrames to a DataFrame, built on Spark's
public DataFrame API, so Catalyst plans the whole chain.
"""

from tidemark.calendar import DEFAULT_CALENDAR, PolicyCalendar

__all__ = ["DEFAULT_CALENDAR", "PolicyCalendar"]
