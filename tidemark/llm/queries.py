"""The corpus operators applied to the whole tables of a folder, with production parameters.

Each function takes a session and the folder that holds documents.parquet, labels.parquet,
embeddings.parquet and pages.parquet, and returns one row for each document, piece,
neighbour or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import line_dedup, mixing, neighbours, packing, paragraph_dedup, quality, similarity_join, substring_dedup, token_files, url_filter
from tidemark.sources.tables import read_table

#: Hosts and paths whose pages a crawl takes or leaves; the longest that fits a url decides.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The byte ranges of passages that copy an earlier one, and the document that keeps its copy."""
    return paragraph_dedup.repeated_passages(read_table(spark, folder, "documents"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of 2,048 words, each with the pieces of documents packed into it."""
    return packing.pack(read_table(spark, folder, "documents"))


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without lines that repeat an earlier line, exactly or but for one word."""
    return line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that weighs the sources 5, 2, 1."""
    return mixing.mixed_words(read_table(spark, folder, "documents"))


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a 100-byte string covers that also starts earlier, and a hash of the rest."""
    return substring_dedup.removal_report(read_table(spark, folder, "documents"))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document is in."""
    return similarity_join.near_copies(read_table(spark, folder, "documents"))


def write_token_ids(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each document's token ids are in newly written token files, and their checksum.

    tokenizer_file defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names."""
    return token_files.token_report(read_table(spark, folder, "documents"), tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of each document and whether the quality rules keep it."""
    return quality.quality_report(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def find_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The rule that fits each page's url, and whether the page is allowed or blocked."""
    listed = [*URL_RULES.items(), *((word, "block") for word in url_filter.BLOCKED_WORDS)]
    return url_filter.judge_urls(read_table(spark, folder, "pages"), spark.createDataFrame(listed, "key string, verdict string"))
