"""Jobs that run each operator on a directory of corpus tables and return a report with one row per document."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loopledger.llm.corpus import read_corpus
from loopledger.llm.decontamination import benchmark_overlap
from loopledger.llm.jaccard_join import JaccardJoin
from loopledger.llm.language_model import LanguageModel
from loopledger.llm.license_scan import scan_licenses
from loopledger.llm.line_dedup import deduplicate_text_units
from loopledger.llm.mixing import Mixture
from loopledger.llm.secret_scan import BASE_RULES, BlobLedger, scan_secrets
from loopledger.llm.token_shards import TokenShards
from loopledger.llm.tokenizing import Encoder
from loopledger.llm.toxicity import THRESHOLD, ToxicityModel
from loopledger.workspace import output_folder

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the holdout fold, one of ``n_folds``. Null ids are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == 0,
        F.lit(True),
    )


def secret_report(
    spark: SparkSession, corpus_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Report counts and a digest of the base-rule findings, plus all findings as ``kind:start:end``.

    Reuse the same ``ledger_dir`` across runs to scan incrementally.
    """
    ledger = BlobLedger(spark, output_folder(spark, ledger_dir, "secret-ledger"))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)),
            ",",
        )

    return scan_secrets(read_corpus(spark, corpus_dir), ledger).select(
        "doc_id",
        *[
            F.size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def license_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report licence phrase positions and the labels of matched phrases and accepted notices.

    ``score`` is the maximum coverage of any template; a phrase match counts as full coverage.
    """
    accepted_notices = F.filter("notices", lambda notice: notice.accepted)
    has_phrase = (F.size("phrases") > 0).cast("double")
    return scan_licenses(read_corpus(spark, corpus_dir)).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        _join_sorted_distinct(F.col("phrases.label")).alias("base_labels"),
        _join_sorted_distinct(F.concat("phrases.label", accepted_notices.label)).alias(
            "labels"
        ),
        F.greatest(has_phrase, F.array_max("notices.coverage")).alias("score"),
    )


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each text's log10 probability under a model trained on a 90% split, alongside a unigram baseline."""
    documents = read_corpus(spark, corpus_dir)
    in_holdout = held_out(10)
    model = LanguageModel.fit(documents.filter(~in_holdout))
    return model.score(documents).select(
        "doc_id",
        in_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def toxicity_model(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the corpus documents and an 80% split of the labels."""
    return ToxicityModel.fit(
        read_corpus(spark, corpus_dir),
        read_corpus(spark, corpus_dir, "labels").filter(~held_out(5)),
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each text's toxicity probability and predicted label."""
    scores = toxicity_model(spark, corpus_dir).score(read_corpus(spark, corpus_dir))
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out(5).alias("held_out"), "score", predicted.alias("predicted")
    )


def texts_without_repeats(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Deduplicate lines and passages, keeping first occurrences, and list the removed spans as ``start:end``."""
    spans = F.transform("removed", lambda span: F.concat_ws(":", span.start, span.end))
    return deduplicate_text_units(read_corpus(spark, corpus_dir)).withColumn(
        "removed", F.array_join(spans, ",")
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mixture of the same size as the corpus."""
    mixture = Mixture.plan(read_corpus(spark, corpus_dir), SOURCE_WEIGHTS)
    n_sampled = (F.col("size") * F.col("repetitions")).alias("taken")
    return mixture.repetitions().select(
        "doc_id", "size", "source_size", "target", n_sampled, "source", "repetitions"
    )


def token_index(
    spark: SparkSession,
    corpus_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token shards and return each document's offset, length and checksum."""
    return write_tokens(read_corpus(spark, corpus_dir), out_dir, tokenizer_dir)


def write_tokens(
    documents: DataFrame, out_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards and read back per-document metadata. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    out_dir = output_folder(documents.sparkSession, out_dir, "tokens")
    shards = TokenShards.write(
        documents, out_dir, Encoder.from_file(tokenizer_path, END_ID, by_word=True)
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def contamination_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, a digest of the matched item ids, and the longest match."""
    return benchmark_overlap(
        read_corpus(spark, corpus_dir), read_corpus(spark, corpus_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(_join_sorted_distinct(F.col("item_ids")), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
        "match_word",
        "match_item",
    )


def near_duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's near-duplicate class and link count."""
    return JaccardJoin().classes(read_corpus(spark, corpus_dir))


def _join_sorted_distinct(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")
