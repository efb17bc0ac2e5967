"""Find likely duplicate detectors using blocking and fuzzy name matching.

Detectors are grouped into *blocks* by freeway, direction, type and postmile bucket. Each detector is
compared with those in its own and the two adjacent blocks. To avoid an all-pairs comparison, large blocks
derive signatures from a *window*: the ten consecutive positions where the block's names differ most. If two
names are within edit distance two, their windows can be made equal by deleting two characters from each, so
only names that share a deletion variant are compared. A common prefix or suffix alone does not pair them.
"""

from __future__ import annotations

from decimal import Decimal
from itertools import combinations, pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loopledger.functions.common import ascii_upper
from loopledger.functions.postmiles import to_exact_postmile
from loopledger.operators.skew import salted_join
from loopledger.operators.stacking import union_by_name
from loopledger.operators.timeline import release_dates
from loopledger.sources.tables import SourceTables
from loopledger.workspace import materialize

MAX_MILES_APART = Decimal("0.050")
MAX_NAME_EDITS = 2
LARGE_BLOCK_THRESHOLD = 64
WINDOW = 10
# Maximum rounds of window selection. Names whose signature is still a hot key get a new window each round.
MAX_WINDOWS = 4


def duplicate_candidates(
    source: SourceTables, crowded_block: int = LARGE_BLOCK_THRESHOLD
) -> DataFrame:
    """Return detector pairs with the same type, freeway and direction and a similar postmile and name.

    ``listed_together`` is true if any release lists both, which distinguishes a duplicate registration
    from a replacement.
    """
    pairs = materialize(
        _find_similar_pairs(materialize(_build_block_entries(source)), crowded_block)
    )
    paired_ids = pairs.select(F.explode(F.array("id_a", "id_b")).alias("id")).distinct()
    dates = release_dates(source.detector_versions).join(paired_ids, "id", "left_semi")
    for side in ("a", "b"):
        pairs = pairs.join(
            dates.toDF(f"id_{side}", f"dates_{side}"), f"id_{side}", "left"
        )
    has_shared_release = F.coalesce(
        F.arrays_overlap("dates_a", "dates_b"), F.lit(False)
    )
    return pairs.select(
        "id_a",
        "id_b",
        "miles_apart",
        "name_edits",
        has_shared_release.alias("listed_together"),
    )


def _build_block_entries(source: SourceTables) -> DataFrame:
    """Return one row per comparable detector and block, with its exact postmile and uppercase alphanumeric name."""
    detectors = source.detectors.select(
        "id",
        ascii_upper(F.regexp_replace("name", "[^A-Za-z0-9]+", "")).alias("name"),
        to_exact_postmile(F.col("abs_pm")).alias("postmile"),
    ).filter((F.col("name") != "") & F.col("postmile").isNotNull())
    for lookup in (source.detector_types, source.detector_freeways):
        detectors = detectors.join(
            lookup.withColumnRenamed("vds_id", "id").dropna().distinct(), "id"
        )
    postmile_bucket = (
        F.floor(F.col("postmile") / MAX_MILES_APART).cast("bigint").alias("piece")
    )
    blocking_key = F.struct(
        "type_id", "freeway_id", "freeway_dir", postmile_bucket
    ).alias("block")
    return detectors.select(blocking_key, "id", "name", "postmile")


def _find_similar_pairs(entries: DataFrame, crowded_block: int) -> DataFrame:
    left, right = F.col("own"), F.col("other")
    return (
        meetings(entries, crowded_block)
        .select(
            left["id"].alias("id_a"),
            right["id"].alias("id_b"),
            F.abs(left["postmile"] - right["postmile"])
            .cast("decimal(18,3)")
            .alias("miles_apart"),
            F.levenshtein(left["name"], right["name"], MAX_NAME_EDITS).alias(
                "name_edits"
            ),
        )
        .filter((F.col("miles_apart") <= MAX_MILES_APART) & (F.col("name_edits") >= 0))
        .distinct()
    )


def meetings(
    entries: DataFrame, crowded_block: int = LARGE_BLOCK_THRESHOLD
) -> DataFrame:
    """Generate the candidate pairs (``own``, ``other``) to compare. Salting spreads large groups across tasks."""
    indexed = _with_windows(entries, crowded_block)
    nearby_blocks = F.array(
        *[
            F.col("block").withField("piece", F.col("block.piece") + offset)
            for offset in (-1, 0, 1)
        ]
    )
    windows = indexed.select("block", "start").distinct()
    probes = salted_join(
        entries.withColumn("block", F.explode(nearby_blocks)), windows, "block", ["id"]
    )
    pairs = salted_join(
        _explode_signatures(indexed, "own"),
        _explode_signatures(probes, "other"),
        "signature",
        ["own.id"],
    )
    return pairs.filter("own.id < other.id and own.block = other.block")


def _with_windows(entries: DataFrame, crowded_block: int) -> DataFrame:
    """Add the ``start`` of each entry's signature window; null unless its block size exceeds ``crowded_block``."""
    resolved_dfs = []
    for _ in range(MAX_WINDOWS):
        windowed = materialize(
            salted_join(
                entries,
                _select_best_windows(entries, crowded_block),
                "block",
                ["id"],
                "left",
            )
        )
        signatures = _explode_signatures(windowed.filter("start is not null"), "own")
        hot_keys = (
            signatures.groupBy("signature")
            .count()
            .filter(F.col("count") > crowded_block)
        )
        hot_key_rows = salted_join(
            signatures, hot_keys, "signature", ["own.id"], counted_in="count"
        )
        skewed_entries = materialize(hot_key_rows.select("own.*").distinct())
        resolved_dfs.append(windowed.join(skewed_entries, ["block", "id"], "left_anti"))
        if skewed_entries.isEmpty():
            break
        entries = skewed_entries.select(*entries.columns)
    return materialize(
        union_by_name([*resolved_dfs, skewed_entries]).select(*entries.columns, "start")
    )


def _select_best_windows(entries: DataFrame, crowded_block: int) -> DataFrame:
    """For each large block, return the ``start`` of the window where two names are least likely to match."""
    large_blocks = (
        entries.groupBy("block")
        .agg(F.count("*").alias("names"))
        .filter(F.col("names") > crowded_block)
    )
    frequency = F.col("count") / F.col("names")
    # The last term accounts for names that end before this position.
    match_probability = F.sum(frequency * frequency) + (1 - F.sum(frequency)) ** 2
    window_spec = (
        Window.partitionBy("block").orderBy("place").rowsBetween(0, WINDOW - 1)
    )
    return (
        salted_join(entries, large_blocks, "block", ["id"], counted_in="names")
        .select(
            "block", "names", F.posexplode(F.split("name", "")).alias("place", "letter")
        )
        .groupBy("block", "names", "place", "letter")
        .count()
        .groupBy("block", "place")
        .agg(F.log(match_probability).alias("agreement"))
        .withColumn("agreement", F.sum("agreement").over(window_spec))
        .groupBy("block")
        .agg(F.min_by(F.col("place") + 1, "agreement").alias("start"))
    )


def _explode_signatures(entries: DataFrame, name: str) -> DataFrame:
    """Emit one signature per deletion variant of an entry's window, or a block-only signature if it has no window."""
    window = F.rpad(F.substring("name", F.col("start"), WINDOW), WINDOW, "_")
    variants = [
        F.concat(
            *[
                F.substring("window", pos + 1, end - pos - 1)
                for pos, end in pairwise([0, *deletions, WINDOW + 1])
            ]
        )
        for deletions in combinations(range(1, WINDOW + 1), MAX_NAME_EDITS)
    ]
    return (
        entries.withColumn("window", window)
        .withColumn(
            "remainder",
            F.explode_outer(
                F.when(F.col("start") > 0, F.array_distinct(F.array(*variants)))
            ),
        )
        .select(
            F.xxhash64("block", "start", "remainder").alias("signature"),
            F.struct("block", "id", "name", "postmile", "start").alias(name),
        )
    )
