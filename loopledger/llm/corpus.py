"""Corpus table reader and the document column expressions shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_TYPE = "struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>"


def read_corpus(
    spark: SparkSession, corpus_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{table}.parquet")


def document_id() -> Column:
    return F.col("doc_id").cast("bigint")


def document_text() -> Column:
    """Return the ``text`` column as a string, replacing nulls with empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> Column:
    """Build a document's join and sort key, which orders by id (nulls last) and then by text hash.

    The key is never null, so joins keep rows with a null id. Rows with the same id and text share a key. Its type
    is unchanged by a Parquet round trip, so joins on it need no cast and preserve partitioning.
    """
    return F.struct(
        document_id().isNull().alias("unnamed"),
        document_id().alias("doc_id"),
        F.xxhash64(document_text()).alias("text_hash"),
    ).cast(KEY_TYPE)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's internal columns."""
    return documents.select(
        document_id().alias("doc_id"), document_text().alias("text")
    )


def select_key_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``key`` (see ``document_key``) and ``text``."""
    return documents.select(document_key().alias("key"), document_text().alias("text"))


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions. Select ``row.*`` to unpack them."""
    return F.struct("*").alias("row")
