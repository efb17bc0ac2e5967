"""Small test corpora. All text, including credentials and toxic language, is synthetic."""

from __future__ import annotations

import random
import re
import string
import zlib
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "size",
    "score",
    "salt",
    "draw",
    "origin",
    "blob",
    "digest",
    "count",
    "start",
    "odd.name",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = ["ka", "lo", "mi", "ne", "su", "ré", "zü", "to", "pa", "chen", "or", "ñi"]


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic text of random pseudo-words, eight per sentence."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 5))) for _ in range(num_words)
    ]
    return " ".join(word + "." * (i % 8 == 7) for i, word in enumerate(words))


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def shingles(text: str | None, size: int = 5) -> set[tuple[str, ...]]:
    words = alphanumeric_words((text or "").lower())
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def is_held_out(doc_id: int | None, num_folds: int) -> bool:
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % num_folds == 0


EDGE_CASE_BENCHMARK = [
    (1, generate_text(100, 30)),
    (10, generate_text(101, 13)),
    (2, "Short item, whole."),
    (2, generate_text(102, 20)),
    (None, generate_text(103, 15)),
    (3, None),
    (4, " ... "),
    (5, "la " * 20),
]
EDGE_CASE_DOCUMENTS = [
    (0, None, "a"),
    (1, "", "a"),
    (2, " \t\r\n", None),
    (3, "?!", "empty"),
    (4, "one", "b"),
    (None, generate_text(1, 40), "b"),
    (None, generate_text(2, 40), None),
    (5, generate_text(3, 60), "Z"),
    (5, generate_text(3, 60), "Z"),
    (5, generate_text(4, 60), "é"),
    (6, generate_text(3, 60), "a"),
    (-7, generate_text(3, 60).upper() + " more", "b"),
    (
        2**62 + 1,
        "\n".join(generate_text(200 + line, 100) for line in range(300)),
        "long",
    ),
    (2**62, "x" * 5000 + " " + "la " * 3000, "a"),
    (
        8,
        "😀 Ünï\x00code gap  J̌ ` <|endoftext|> it's 12,5 TOKEN = 'made-up-value' \x1f",
        "b",
    ),
    (
        9,
        f"{generate_text(5, 10)} {generate_text(100, 30)} short ITEM whole {generate_text(101, 13)}",
        "a",
    ),
    (
        10,
        f"{generate_text(6, 400)} {generate_text(102, 14)}\nLicensed under CC BY-NC 4.0. All rights reserved",
        "c",
    ),
    (11, f"{generate_text(103, 15)} {generate_text(100, 12)} cc", "c"),
    (12, "by " + "deadbeef" * 4, "c"),
]
EDGE_CASE_LABELS = [
    (0, 0),
    (4, None),
    (None, 1),
    (5, 0),
    (5, 0),
    (6, 1),
    (9, 0),
    (10, 0),
    (99, 1),
]


def make_document_table(rows: Iterable[tuple]) -> pa.Table:
    """Build a corpus table from ``(doc_id, text[, source])`` rows, with extra columns to test name collisions."""
    rows = [(*row, "web")[:3] for row in rows]
    return pa.table(
        {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], pa.string()),
            "lang": pa.nulls(len(rows), pa.string()),
            "source": pa.array([row[2] for row in rows], pa.string()),
            "n_chars": pa.nulls(len(rows), pa.int64()),
            **{
                name: pa.array([name] * len(rows), pa.string())
                for name in CONFLICTING_COLUMNS
            },
        }
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_document_table(rows))


def write_corpus(
    folder: Path,
    documents: Iterable[tuple],
    labels: Iterable = (),
    benchmark: Iterable = (),
) -> str:
    def make_table(rows: Iterable[tuple], **column_types: pa.DataType) -> pa.Table:
        return pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
        )

    pq.write_table(make_document_table(documents), folder / "documents.parquet")
    pq.write_table(
        make_table(labels, doc_id=pa.int64(), toxic=pa.int32()),
        folder / "labels.parquet",
    )
    pq.write_table(
        make_table(benchmark, item_id=pa.int64(), text=pa.string()),
        folder / "benchmark.parquet",
    )
    return str(folder)
