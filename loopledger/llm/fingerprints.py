"""FracMinHash document sketches (Irber et al., 2022), implemented with native Spark expressions.

A sketch keeps every shingle hash in the lowest ``1 / scale`` of the hash range, regardless of which document
the shingle came from. As a result, sketch size grows with text length, the sketch of a union is the union of the
sketches, and, unlike with fixed-size sketches, a short text can be detected inside a much longer one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopledger.functions.common import evaluate_once
from loopledger.llm.corpus import document_id, document_text
from loopledger.operators.skew import salted_join

SCALE = 8
SHINGLE_WORDS = 5

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def fingerprint(
    text: Column, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return a struct with a ``digest`` of all words and the sorted, distinct sample of shingle ``hashes``.

    Words are lowercased alphanumeric runs, and a text shorter than ``shingle_words`` is a single shingle. Null text
    is treated as empty and has no hashes. The digest distinguishes texts too short to have any sampled hashes.
    """

    def build_sketch(word_hashes: Column) -> Column:
        shingle_hashes = F.transform(
            F.slice(
                word_hashes,
                1,
                F.greatest(F.size(word_hashes) - shingle_words + 1, F.lit(1)),
            ),
            lambda _, i: F.shiftrightunsigned(
                F.xxhash64(F.slice(word_hashes, i + 1, shingle_words)), 1
            ),
        )
        hashes = F.sort_array(F.array_distinct(_sample_hashes(shingle_hashes, scale)))
        return F.struct(F.xxhash64(word_hashes).alias("digest"), hashes.alias("hashes"))

    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD_PATTERN), 0
    )
    return evaluate_once(
        F.transform(words, lambda word: F.xxhash64(word)), build_sketch
    )


def downscale(sketch: Column, scale: int) -> Column:
    """Downsample a fingerprint to a larger ``scale``. Equivalent to fingerprinting the text at that scale."""
    return sketch.withField("hashes", _sample_hashes(sketch.hashes, scale))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two fingerprints.

    If neither has any hashes, returns 1 when the digests match and 0 otherwise.
    """
    return evaluate_once(
        _count_shared_hashes(left, right),
        lambda n_shared: _overlap_ratio(
            n_shared, F.size(left.hashes) + F.size(right.hashes) - n_shared, left, right
        ),
    )


def estimate_containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of ``query`` contained in ``reference``.

    If ``query`` has no hashes, returns 1 when the digests match and 0 otherwise.
    """
    return _overlap_ratio(
        _count_shared_hashes(query, reference), F.size(query.hashes), query, reference
    )


def format_fingerprint(sketch: Column) -> Column:
    """Format a fingerprint as ``digest:hash,hash,...`` in hexadecimal."""
    return F.concat_ws(
        ":",
        F.hex(sketch.digest),
        F.array_join(F.transform(sketch.hashes, lambda h: F.hex(h)), ","),
    )


def fingerprint_documents(
    documents: DataFrame, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``fingerprint`` of its full text, without a shuffle.

    Null and empty texts have no hashes, and there is no cap on hashes for long texts. Each input row produces one
    output row, even with a null or duplicate id, so empty input gives empty output. Other columns are ignored.
    """
    sketch = fingerprint(document_text(), scale, shingle_words)
    return documents.select(document_id().alias("doc_id"), sketch.alias("fingerprint"))


def merge(fingerprints: DataFrame) -> DataFrame:
    """Merge fingerprints into a corpus sketch, stored as one row per ``hash`` because it grows with the corpus."""
    return fingerprints.select(F.explode("fingerprint.hashes").alias("hash")).distinct()


def estimate_corpus_containment(
    fingerprints: DataFrame, corpus_sketch: DataFrame
) -> DataFrame:
    """Estimate ``containment`` per ``doc_id``: the fraction of its shingles that also occur in the sketched corpus.

    Rows with the same id, including null, are treated as one document. Documents with no hashes get null.
    """
    hashes_df = fingerprints.select(
        "doc_id", F.explode_outer("fingerprint.hashes").alias("hash")
    ).distinct()
    joined_df = salted_join(
        hashes_df,
        corpus_sketch.withColumn("known", F.lit(True)),
        "hash",
        ["doc_id"],
        "left",
    )
    return joined_df.groupBy("doc_id").agg(
        F.try_divide(F.count("known"), F.count("hash")).alias("containment")
    )


def _sample_hashes(hashes: Column, scale: int) -> Column:
    return F.filter(hashes, lambda value: value <= (2**63 - 1) // scale)


def _count_shared_hashes(left: Column, right: Column) -> Column:
    return F.size(F.array_intersect(left.hashes, right.hashes))


def _overlap_ratio(
    n_shared: Column, n_total: Column, left: Column, right: Column
) -> Column:
    return F.coalesce(
        F.try_divide(n_shared, n_total), (left.digest == right.digest).cast("double")
    )
