"""Corpus pipeline: toxicity filtering, near-deduplication, decontamination, source mixing and tokenization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loopledger.llm import jobs
from loopledger.llm.corpus import read_corpus
from loopledger.llm.decontamination import decontaminate
from loopledger.llm.jaccard_join import JaccardJoin
from loopledger.llm.mixing import Mixture
from loopledger.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on the labels in ``sf_dir``. Keep all if none can be trained."""
    return jobs.toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate cluster. Texts without words are never duplicates."""
    return JaccardJoin().deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times so that every source, including null, meets its target weight."""
    return Mixture.plan(docs, jobs.SOURCE_WEIGHTS).apply(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates and empty texts, to token shards and return a listing read from them."""
    return jobs.write_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next.

    All stages but the last preserve row contents, including extra columns. Empty input produces empty output.
    """
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
