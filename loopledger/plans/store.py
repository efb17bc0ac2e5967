"""Jobs that read the document store export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopledger.operators import contents, puts, reconcile
from loopledger.sources.tables import read_table


def read_document_range(
    spark: SparkSession, data_dir: str, start: str = "0", end: str = "a"
) -> DataFrame:
    """Return the full documents in a key range, sorted by key. The default range covers keys starting with a digit."""
    documents = contents.filter_key_range(
        read_table(spark, data_dir, "stored_docs"), start, end
    )
    return documents.withColumn("doc_bytes", F.octet_length("doc").cast("bigint"))


def flatten_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stored records into a typed table."""
    return contents.flatten_records(_read_stored_documents(spark, data_dir))


def annotation_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the store's implicit schema: the members present in each year and their JSON types."""
    return contents.annotation_census(_read_stored_documents(spark, data_dir))


def imputation_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listed detectors that are checked, failed, imputed or pending, per district and year."""
    return contents.imputation_progress(
        read_table(spark, data_dir, "detector_versions"),
        read_table(spark, data_dir, "detector_districts"),
        _read_stored_documents(spark, data_dir),
    )


def parsed_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the data files that other jobs recorded as loaded, identifying duplicate loads."""
    return contents.parsed_files(_read_stored_documents(spark, data_dir))


def chain_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imputation chain length statistics per year."""
    return contents.chain_length_stats(_read_stored_documents(spark, data_dir))


def stale_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stale fields that a full sync would overwrite with current names, postmiles and positions."""
    return reconcile.count_stale_fields(
        _read_stored_documents(spark, data_dir),
        read_table(spark, data_dir, "detectors"),
    )


def recover_lost_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return release rows that exist only in the store, so they can be restored before a sync overwrites them."""
    return reconcile.find_missing_releases(
        _read_stored_documents(spark, data_dir),
        read_table(spark, data_dir, "detectors"),
        read_table(spark, data_dir, "detector_versions"),
    )


def put_data_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the properties and annotations that each pending full-document write would drop or add."""
    return puts.diff_put_members(
        read_table(spark, data_dir, "stored_docs"),
        read_table(spark, data_dir, "doc_puts"),
    )


def _read_stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_docs")
