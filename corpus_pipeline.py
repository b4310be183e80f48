"""From raw documents to packed training sequences, in five stages.

Run the stages one after another with run(), or one at a time; each takes the session, the
documents so far and the folder with the other tables, and returns the next documents (the
last: where each piece of a document goes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import line_dedup, mixing, packing, quality, similarity_join
from tidemark.session import run_dir
from tidemark.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, calibrated on the folder's labels."""
    return quality.keep_good(docs, read_table(spark, folder, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that repeat an earlier one; n_chars follows the text."""
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near copies.

    Near copies share 80 % of their runs of five words."""
    return similarity_join.first_of_each_group(docs, run_words=5, threshold=80)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as a mix takes them that weighs the sources."""
    return mixing.repeat_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents, packed into sequences of equal length."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each result stored in a new shared folder."""
    docs, out = read_table(spark, folder, "documents"), run_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{out}/stage{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
