"""Joins and aggregations for skewed data, where one key may account for a large share of all rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loopledger.functions.common import coalesce_zero
from loopledger.session import fits_broadcast
from loopledger.workspace import materialize

NUM_SALTS = 1024
# Keys with more than ROWS_PER_SALT rows are worth salting; only the largest MAX_HOT_KEYS of them are salted.
ROWS_PER_SALT = 2000
MAX_HOT_KEYS = 10_000


def count_row_copies(rows: DataFrame, count_column: str = "copies") -> DataFrame:
    """Return each distinct row with its count. Duplicates are partially aggregated before the shuffle."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias(count_column))


def expand_row_copies(row_counts: DataFrame, count_column: str = "copies") -> DataFrame:
    """Invert ``count_row_copies``. Rows are exploded in batches to avoid large arrays for high counts."""
    copies = F.col(count_column)
    batches = row_counts.withColumn(
        "made", F.explode(F.sequence(F.lit(0), copies - 1, F.lit(ROWS_PER_SALT)))
    )
    batch_array = F.array_repeat(
        F.lit(0), F.least(copies - F.col("made"), F.lit(ROWS_PER_SALT)).cast("int")
    )
    return batches.withColumn("copy", F.explode(batch_array)).drop(
        count_column, "made", "copy"
    )


def with_group_totals(
    rows: DataFrame, group: Sequence[str], salt_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without shuffling a whole group to one task.

    Rows are salted on ``salt_by``, and each group's aggregates are replicated only for the salts it
    uses. A single-row group needs one aggregate row, while a large one is joined across ``NUM_SALTS`` buckets.
    Rows with a null in ``group`` get null aggregates.
    """
    salted_rows = rows.withColumn("salt", F.pmod(F.hash(*salt_by), F.lit(NUM_SALTS)))
    replicated_aggregates = (
        salted_rows.groupBy(*group)
        .agg(
            F.collect_set("salt").alias("salts"),
            *[agg.alias(name) for name, agg in aggregates.items()],
        )
        .select(*group, F.explode("salts").alias("salt"), *aggregates)
    )
    return salted_rows.join(replicated_aggregates, [*group, "salt"], "left").select(
        *rows.columns, *aggregates
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: Sequence[Column | str],
    how: str = "inner",
    counted_in: str | None = None,
) -> DataFrame:
    """Inner or left join ``rows`` to ``lookup``, salting hot keys to distribute them across tasks.

    Up to ``MAX_HOT_KEYS`` of the largest keys are broadcast. Their rows are salted on ``salt_by`` and their
    ``lookup`` rows replicated per salt. Keys beyond that limit hold at most 1 / ``MAX_HOT_KEYS`` of the rows
    each and are joined unsalted. ``counted_in`` names a lookup column with precomputed row counts per key.
    If the lookup is known to be under the session's broadcast threshold, a broadcast join is used instead.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), key, how)
    key_counts = (
        lookup.select(key, F.col(counted_in).alias("count"))
        if counted_in
        else rows.groupBy(key).count()
    )
    hot_keys = F.broadcast(
        key_counts.filter(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"), key)
        .limit(MAX_HOT_KEYS)
        .select(
            F.col(key).alias("hot_key"),
            F.least(F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(NUM_SALTS)).alias(
                "salts"
            ),
        )
    )
    salt_count = F.coalesce("salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(
            hot_keys, F.col(key).eqNullSafe(F.col("hot_key")), "left"
        ).select(*df.columns, salt.alias("salt"))

    salted_rows = add_salt(rows, F.pmod(F.xxhash64(*salt_by), salt_count))
    replicated_lookup = add_salt(
        lookup, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_rows.join(replicated_lookup, [key, "salt"], how).drop("salt")


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over ``value`` whose partial results can be merged with ``combine``."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def total(cls, value: Column) -> RunningAggregate:
        return cls(
            value, F.sum, lambda left, right: coalesce_zero(left) + coalesce_zero(right)
        )

    @classmethod
    def lowest(cls, value: Column) -> RunningAggregate:
        return cls(value, F.min, F.least)

    @classmethod
    def highest(cls, value: Column) -> RunningAggregate:
        return cls(value, F.max, F.greatest)


@dataclass(frozen=True)
class OrderedGroups:
    """Running aggregates over ordered groups of any size.

    A plain window sorts each group in one task. Instead, ``split`` range-partitions the rows into evenly
    sized blocks regardless of group boundaries, and ``scan`` applies the window within each block and
    merges in the partial aggregates from the group's other blocks. ``order`` must be unique within a
    group, and the ``group`` columns must be non-null.
    """

    group: Sequence[str]
    order: Sequence[str]

    def split(self, rows: DataFrame) -> DataFrame:
        """Range-partition rows and add a ``block`` id, materializing the result because boundaries are sampled."""
        partitioned = rows.repartitionByRange(*self.group, *self.order)
        return materialize(partitioned.withColumn("block", F.spark_partition_id()))

    def scan(
        self,
        blocks: DataFrame,
        before: Mapping[str, RunningAggregate] | None = None,
        after: Mapping[str, RunningAggregate] | None = None,
    ) -> DataFrame:
        """Add aggregates over the group's rows strictly ``before`` and ``after`` each row of ``split``'s output."""
        agg_specs = [(name, agg, F.asc) for name, agg in (before or {}).items()]
        agg_specs += [(name, agg, F.desc) for name, agg in (after or {}).items()]
        block_keys = [*self.group, "block"]

        partials = blocks.groupBy(*block_keys).agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg, _ in agg_specs]
        )
        group_window = Window.partitionBy(*self.group).orderBy("block")
        carryover = partials.select(
            *block_keys,
            F.coalesce(
                F.lag("block").over(group_window), F.lead("block").over(group_window)
            ).alias("adjoining"),
            *[
                agg.aggregate(F.col(name))
                .over(_preceding_rows_window(self.group, ["block"], sort_fn))
                .alias(f"carried_{name}")
                for name, agg, sort_fn in agg_specs
            ],
        )
        # Safe to broadcast: only a block's first and last groups can span blocks, so at most two rows per block.
        carryover = F.broadcast(carryover.filter("adjoining is not null"))
        return blocks.join(carryover, block_keys, "left").select(
            *blocks.columns,
            *[
                agg.combine(
                    F.col(f"carried_{name}"),
                    agg.aggregate(agg.value).over(
                        _preceding_rows_window(block_keys, self.order, sort_fn)
                    ),
                ).alias(name)
                for name, agg, sort_fn in agg_specs
            ],
        )


def _preceding_rows_window(
    partition_by: Sequence[str],
    order_by: Sequence[str],
    sort_fn: Callable[[str], Column],
) -> WindowSpec:
    """Return a window over all rows strictly before the current row in the given sort direction."""
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*map(sort_fn, order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
