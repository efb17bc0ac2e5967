"""Incremental secret scanning across all file versions, deduplicated by content hash."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loopledger.filesystem import Location
from loopledger.llm.chunks import Columns, map_chunks
from loopledger.llm.corpus import document_text
from loopledger.operators.skew import salted_join
from loopledger.workspace import materialize, read_parquet

_LEDGER_SCHEMA = "blob binary, scanned array<string>, found array<struct<rule: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class Rule:
    """Detects leftmost, non-overlapping matches of ``pattern`` whose ``group`` is at least ``min_length`` long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    @property
    def version(self) -> str:
        """A fingerprint that changes whenever the rule does, so stale findings are never reused."""
        return f"{self.kind}@{hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[self.group] or "") >= self.min_length:
                yield match.span()


# Password or key assignments, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus the publicly documented formats of other common credentials.
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN (?:[A-Z0-9]+ ){0,3}PRIVATE KEY(?: BLOCK)?-----"),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]{1,64}:[^\s/@]{3,128}@"),
)


@dataclass(frozen=True)
class BlobLedger:
    """An append-only Parquet table of scan results by rule version and blob (a text keyed by its SHA-256).

    Only offsets are stored, never secrets. Each row records both the rules that ran and their findings, so
    an interrupted run leaves no partial entries and duplicate writes are idempotent.
    """

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Return one row per ``blob`` with the applied rule versions (``scanned``) and their findings (``found``)."""
        entries = read_parquet(
            self.spark,
            _LEDGER_SCHEMA,
            [self.path] if Location(self.spark, self.path).exists() else [],
        )
        return entries.groupBy("blob").agg(
            *[
                F.array_distinct(F.flatten(F.collect_set(name))).alias(name)
                for name in ("scanned", "found")
            ]
        )

    def append(self, entries: DataFrame) -> None:
        entries.write.mode("append").parquet(self.path)


def scan_secrets(
    versions: DataFrame,
    ledger: BlobLedger,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Scan ``versions`` incrementally, update the ledger and return the findings for each input row.

    ``keys`` identify the location of a ``text``, such as repository, commit and path. Only (blob, rule version)
    pairs missing from the ledger are scanned, using one representative row per blob.

    Returns the keys, ``blob`` (hexadecimal) and ``findings``: ``kind``, ``start`` and exclusive ``end`` in
    code points, sorted by start and then by rule order. Null texts are treated as empty and have no findings.
    Texts are never truncated. There is one output row per input row, even with null or duplicate keys, so empty
    input gives empty output. Other columns are ignored.
    """
    hashed = versions.select(
        F.struct(*keys).alias("place"),
        F.xxhash64(*keys).alias("carrier"),
        F.unhex(F.sha2(document_text(), 256)).alias("blob"),
        document_text().alias("text"),
    )
    locations = materialize(hashed.drop("text"))
    unscanned = materialize(_find_unscanned_blobs(locations, ledger, rules))
    if not unscanned.isEmpty():
        ledger.append(
            _scan(
                hashed.join(unscanned, ["blob", "carrier"]).select(
                    "blob", "due", "text"
                ),
                rules,
            )
        )
    findings = ledger.read().select("blob", _current_findings(rules).alias("findings"))
    return salted_join(locations, findings, "blob", ["carrier"]).select(
        "place.*", F.lower(F.hex("blob")).alias("blob"), "findings"
    )


def _find_unscanned_blobs(
    locations: DataFrame, ledger: BlobLedger, rules: Sequence[Rule]
) -> DataFrame:
    """Return the blobs with pending rule versions (``due``), each with one location to read it from."""
    rule_versions = F.lit([rule.version for rule in rules])
    return (
        locations.groupBy("blob")
        .agg(F.min("carrier").alias("carrier"))
        .join(ledger.read(), "blob", "left")
        .select(
            "blob",
            "carrier",
            F.coalesce(F.array_except(rule_versions, "scanned"), rule_versions).alias(
                "due"
            ),
        )
        .filter(F.size("due") > 0)
    )


def _scan(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    rules_by_version = {rule.version: rule for rule in rules}

    def scan_chunk(chunk: pa.RecordBatch) -> Columns:
        rows = {row["blob"]: row for row in chunk.to_pylist()}.values()
        findings = [
            [
                (version, *span)
                for version in row["due"]
                for span in rules_by_version[version].spans(row["text"])
            ]
            for row in rows
        ]
        return {
            "blob": [row["blob"] for row in rows],
            "scanned": [row["due"] for row in rows],
            "found": findings,
        }

    return map_chunks(blobs, scan_chunk, _LEDGER_SCHEMA)


def _current_findings(rules: Sequence[Rule]) -> Column:
    """Return a ledger entry's findings for ``rules``, excluding those from obsolete rule versions."""
    rule_versions = F.lit([rule.version for rule in rules])
    kinds = F.lit([rule.kind for rule in rules])
    ranked = F.transform(
        "found",
        lambda span: F.struct(
            span.start.alias("start"),
            F.array_position(rule_versions, span.rule).cast("int").alias("rank"),
            span.end.alias("end"),
        ),
    )
    return F.transform(
        F.sort_array(F.filter(ranked, lambda span: span.rank > 0)),
        lambda span: F.struct(
            kinds[span.rank - 1].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
