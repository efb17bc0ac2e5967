"""Weighted mixing of data sources, with an epoch cap to avoid overtraining on any one source.

A recipe has one row per source. A document is included in its source's final partial epoch by comparing its
seeded hash with the source's cutoff, so applying a recipe does not sort or collect any text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopledger.functions.common import coalesce_zero
from loopledger.llm.corpus import document_id, document_text, pack_row
from loopledger.operators.skew import OrderedGroups, RunningAggregate, salted_join
from loopledger.workspace import materialize

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class Mixture:
    """A mixing plan: per-document word counts (``measured``) and per-source sampling parameters (``recipe``)."""

    measured: DataFrame
    recipe: DataFrame
    seed: int

    @classmethod
    def plan(
        cls,
        documents: DataFrame,
        weights: Weights,
        budget: float = 1.0,
        max_epochs: float = 3,
        seed: int = 0,
    ) -> Mixture:
        """Allocate ``budget`` times the total word count across ``source`` values using capped water-filling.

        ``weights`` is either a mapping from source to weight (default 0) or a list cycled over the sources in
        code point order. Each target is capped at ``max_epochs`` times the source size. Any excess is redistributed
        by weight, or dropped once all sources are capped. Each source gets as many full epochs as fit its target.
        The remainder is sampled as whole documents in seeded order, to within half a document of the target.

        Words are delimited by ASCII whitespace; null and empty texts have none. Null is a separate source and
        sorts last. Every row is counted, and rows with the same id, text and source are sampled together.
        Empty input gives an empty recipe. Texts are never truncated. Other columns are ignored.
        """
        values = list(weights.values() if isinstance(weights, Mapping) else weights)
        if not values or min(*values, budget, max_epochs) < 0:
            raise ValueError("give at least one weight, and no negative number")
        word_count = F.regexp_count(document_text(), F.lit(r"[^\x20\x09-\x0D]+")).cast(
            "bigint"
        )
        doc_stats = materialize(
            documents.select(
                document_id().alias("doc_id"),
                word_count.alias("size"),
                *_sampling_columns(seed),
            )
        )
        sources = doc_stats.groupBy("origin").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("documents")
        )
        targets = _water_fill(
            materialize(_assign_weights(sources, weights)), budget, max_epochs
        )
        return cls(doc_stats, materialize(_with_cutoffs(targets, doc_stats)), seed)

    def repetitions(self) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``repetitions`` for each row."""
        return self._with_recipe(self.measured).select(
            "doc_id", "origin.source", "size", "source_size", "target", "repetitions"
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Replicate each row of the planned documents by its repetition count, leaving all columns unchanged."""
        df = self._with_recipe(
            documents.select(pack_row(), *_sampling_columns(self.seed))
        )
        return df.select(
            "row", F.explode(F.array_repeat(F.lit(0), F.col("repetitions")))
        ).select("row.*")

    def _with_recipe(self, df: DataFrame) -> DataFrame:
        in_partial_epoch = coalesce_zero((F.col("draw") <= F.col("cutoff")).cast("int"))
        joined = salted_join(
            df, self.recipe, "origin", ["draw"], counted_in="documents"
        )
        return joined.withColumn("repetitions", F.col("epochs") + in_partial_epoch)


def _sampling_columns(seed: int) -> list[Column]:
    """Return a non-null join key for the source and a seeded hash that orders the documents within it."""
    source = F.col("source").cast("string")
    source_key = F.struct(source.isNull().alias("unnamed"), source.alias("source"))
    return [
        source_key.alias("origin"),
        F.xxhash64(F.lit(seed), document_id(), document_text()).alias("draw"),
    ]


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("origin.source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    by_source = OrderedGroups([], ["origin"])
    ranked = by_source.scan(
        by_source.split(sources), before={"rank": RunningAggregate.total(F.lit(1))}
    )
    weight = F.lit([float(weight) for weight in weights])[
        coalesce_zero("rank") % len(weights)
    ]
    return ranked.select(*sources.columns, weight.alias("weight"))


def _water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Compute targets by raising the level (words per unit of weight) until no more sources reach their cap."""
    size = F.col("source_size")
    weight = F.col("weight")
    capacity = size * float(max_epochs)
    level = 0.0
    while True:
        is_capped = weight * level >= capacity
        remaining_budget = F.sum(size) * float(budget) - coalesce_zero(
            F.sum(F.when(is_capped, capacity))
        )
        (next_level,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level:
            break
        level = next_level
    target = F.least(weight * level, capacity)
    return sources.withColumns(
        {
            "target": target,
            "epochs": coalesce_zero(F.floor(F.try_divide(target, size))).cast("int"),
        }
    )


def _with_cutoffs(targets: DataFrame, doc_stats: DataFrame) -> DataFrame:
    """Add each source's ``cutoff``: the largest ``draw`` that brings it closer to its target, or null if none does."""
    draw_sizes = doc_stats.groupBy("origin", "draw").agg(F.sum("size").alias("size"))
    by_draw = OrderedGroups(["origin"], ["draw"])
    running_totals = by_draw.scan(
        by_draw.split(draw_sizes),
        before={"earlier": RunningAggregate.total(F.col("size"))},
    )
    remaining_words = F.col("target") - F.col("epochs") * F.col("source_size")
    cutoffs = (
        salted_join(running_totals, targets, "origin", ["draw"], counted_in="documents")
        .filter(coalesce_zero("earlier") + F.col("size") / 2 < remaining_words)
        .groupBy("origin")
        .agg(F.max("draw").alias("cutoff"))
    )
    return targets.join(cutoffs, "origin", "left")
