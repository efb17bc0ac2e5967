"""Streaming sources backed by Parquet files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from loopledger.sources.publishing import current_folder, is_published, replacing
from loopledger.sources.schemas import SCHEMAS
from loopledger.sources.tables import read_table, table_path

REPLAY_BATCHES = 3
# Caps the micro-batch size, which also limits how many rows of a hot key a single task can receive.
MAX_FILES_PER_BATCH = 1000


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    table: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that land in ``input_dir``, using the declared schema of ``table``."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


def replay_as_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    work_dir: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table as a stream of several micro-batches.

    A table with at least ``num_batches`` files is read in place. Otherwise it is split into files under
    ``work_dir``. These are staged only once, so that a restarted job sees the same files.
    """
    df = read_table(spark, data_dir, table)
    if len(df.inputFiles()) >= num_batches:
        input_dir = table_path(spark, data_dir, table)
    else:
        staging_dir = f"{work_dir}/arrivals/{table}"
        if not is_published(spark, staging_dir):
            with replacing(spark, staging_dir) as input_dir:
                df.write.option(
                    "maxRecordsPerFile", math.ceil(df.count() / num_batches)
                ).parquet(input_dir)
        input_dir = current_folder(spark, staging_dir)
    num_files = len(spark.read.schema(SCHEMAS[table]).parquet(input_dir).inputFiles())
    return read_file_stream(
        spark,
        input_dir,
        table,
        min(round(num_files / num_batches) or 1, MAX_FILES_PER_BATCH),
    )
