"""The community-area document: one JSON object listing areas by postcode district."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.schemas import AREA_DOCUMENT_SCHEMA, AREA_SCHEMA


def read_area_document_json(spark: SparkSession, path: str) -> DataFrame:
    """Load a multi-line JSON area document with its declared schema (one row)."""
    return spark.read.schema(AREA_DOCUMENT_SCHEMA).option("multiLine", True).json(path)


def read_areas(document: DataFrame) -> DataFrame:
    """One row per element of ``areas``, with the element's nine fields as columns.

    Repeated or conflicting areas stay separate rows; postcodes keep their order.
    """
    return document.select(F.inline("areas")).select(*AREA_SCHEMA.fieldNames())
