"""A partitioned Parquet table where an upsert rewrites only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loopledger.filesystem import UniqueDirectory
from loopledger.session import estimate_partition_count
from loopledger.sources.publishing import Commit, CommitLog
from loopledger.workspace import read_parquet

COMMIT = "commit"
PENDING = "pending"
BUCKET_BYTES = 64 * 2**20
MAX_BUCKETS = 2**14
# Compressed input bytes that each task sorts when copying unchanged rows into a new commit.
CARRIED_BYTES_PER_TASK = 8 * 2**20

_PART = "part"


class KeyedTable:
    """A table partitioned by ``section``, a number derived from the key, and bucketed by key hash if ``hashed``.

    Each commit maps partitions to their directories, so writes are atomic and a read is a plain scan regardless
    of the number of writes. The ``commit`` column records the commit that last updated each row.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        section: Column | None = None,
        hashed: bool = True,
    ):
        self.spark = spark
        self.log = CommitLog(spark, path)
        self._schema = StructType.fromDDL(schema).add(COMMIT, "long")
        self._key = list(key)
        self._section = section
        self._hashed = hashed

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return self.log.latest().number == 0

    def read(
        self, commit: Commit | None = None, parts: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the table at ``commit`` (default: latest), optionally limited to the partitions in ``parts``."""
        return self.read_with_commits(commit, parts).drop(COMMIT)

    def read_with_commits(
        self, commit: Commit | None = None, parts: Iterable[str] | None = None
    ) -> DataFrame:
        """Like ``read``, but include the ``commit`` that last updated each row."""
        dirs = (commit or self.log.latest()).parts
        return self._scan(
            dirs
            if parts is None
            else {part: dirs[part] for part in parts if part in dirs}
        )

    def part(self, num_buckets: int | None = None) -> Column:
        """Return an expression that derives a row's partition name from its key."""
        bucket = F.pmod(
            F.hash(*self._key), F.lit(num_buckets or self.log.latest().buckets or 1)
        )
        return F.concat_ws(
            "_", F.lit(None) if self._section is None else self._section, bucket
        )

    def parts_of(self, keys_df: DataFrame) -> set[str]:
        """Return the partitions that the given keys map to."""
        return {part for (part,) in keys_df.select(self.part()).distinct().collect()}

    def parts_in(self, sections: Iterable[int]) -> set[str]:
        """Return all partitions in the given sections."""
        section_names = set(map(str, sections))
        return {
            part
            for part in self.log.latest().parts
            if part.rpartition("_")[0] in section_names
        }

    def upsert(
        self,
        df: DataFrame,
        after: Commit | None = None,
        marks: Mapping[str, list[int]] | None = None,
        reported: Sequence[str] = (),
        by_key: bool = False,
        whole_parts: bool = False,
        settle: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Upsert ``df`` (one row per key) and return its rows as read back. Empty input leaves the data unchanged.

        If ``df`` was derived from this table, pass the commit it was read at as ``after`` so that the write fails
        instead of overwriting concurrent changes. ``marks`` checkpoint the caller's progress in the same commit
        as the data. ``reported`` columns are returned but are not part of the table schema. Set ``by_key`` to
        skip the shuffle when ``df`` is already partitioned by key with a count from ``estimate_partition_count``.

        Set ``whole_parts`` when ``df`` also includes the unchanged rows of every affected partition, to avoid
        rereading those partitions. Only the unchanged rows may have a non-null ``commit``. If given, ``settle``
        is applied before the commit to just the rows whose ``pending`` column is true.
        """
        after = after or self.log.latest()
        commit_number = after.number + 1
        num_buckets = after.buckets or self._buckets_for(df)
        schema = StructType([*self._schema, *[df.schema[name] for name in reported]])
        commit_dir = self.log.new_folder(after)
        versioned_df = df.withColumn(
            COMMIT,
            (
                F.coalesce(COMMIT, F.lit(commit_number))
                if whole_parts
                else F.lit(commit_number)
            ),
        )
        if settle:
            written_parts = self._write_settled(
                versioned_df, schema, commit_dir, num_buckets, not by_key, settle
            )
        else:
            written_parts = self._write(
                versioned_df.to(schema),
                commit_dir,
                self.part(num_buckets),
                gather=not by_key,
            )
        if not written_parts and not marks:
            commit_dir.discard()
            return self._scan({}, schema).drop(COMMIT)

        if not whole_parts and written_parts.keys() & after.parts.keys():
            self._write(
                self._carried_over(after, written_parts),
                commit_dir,
                self.part(num_buckets),
                gather=False,
            )
        self.log.add(
            Commit(
                commit_number,
                None,
                after.parts | written_parts,
                num_buckets,
                {**after.marks, **(marks or {})},
            )
        )
        return (
            self._scan(written_parts, schema)
            .filter(F.col(COMMIT) == commit_number)
            .drop(COMMIT)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        base_commit = self.log.latest()
        self._rewrite(
            df.withColumn(COMMIT, F.lit(base_commit.number + 1)).to(self._schema),
            base_commit,
        )

    def compact(self) -> None:
        """Rewrite the table into one directory, with a bucket count based on its current size."""
        base_commit = self.log.latest()
        self._rewrite(self.read_with_commits(base_commit), base_commit)

    def _carried_over(
        self, base_commit: Commit, written_parts: Mapping[str, str]
    ) -> DataFrame:
        """Return the existing rows of ``written_parts`` that were not replaced, partitioned to match the buckets.

        Uses a window because a null-safe join would partition the rows differently and require a second shuffle.
        """
        keys_df = self._scan(written_parts).select(*self._key, COMMIT)
        combined_df = self.read_with_commits(base_commit, written_parts).unionByName(
            keys_df, allowMissingColumns=True
        )
        return (
            combined_df.repartition(
                estimate_partition_count(combined_df, CARRIED_BYTES_PER_TASK),
                *self._key,
            )
            .withColumn(
                "last_commit", F.max(COMMIT).over(Window.partitionBy(*self._key))
            )
            .filter(F.col("last_commit") <= base_commit.number)
            .drop("last_commit")
        )

    def _rewrite(self, df: DataFrame, after: Commit) -> None:
        commit_dir = self.log.new_folder(after)
        num_buckets = self._buckets_for(df)
        parts = self._write(df, commit_dir, self.part(num_buckets), gather=True)
        self.log.add(
            Commit(after.number + 1, commit_dir.name, parts, num_buckets, after.marks)
        )

    def _buckets_for(self, df: DataFrame) -> int:
        return (
            min(estimate_partition_count(df, BUCKET_BYTES), MAX_BUCKETS)
            if self._hashed
            else 1
        )

    def _write(
        self,
        df: DataFrame,
        commit_dir: UniqueDirectory,
        partition_col: Column,
        gather: bool,
    ) -> dict[str, str]:
        """Append ``df`` to ``commit_dir`` and list its partitions. ``gather`` rebalances first to avoid small files."""
        output_df = df.withColumn(_PART, partition_col)
        (output_df.hint("rebalance", _PART) if gather else output_df).write.parquet(
            commit_dir.path, "append", _PART, "zstd"
        )
        return {
            name.removeprefix(f"{_PART}="): commit_dir.name
            for name in commit_dir.names(f"{_PART}=*")
        }

    def _write_settled(
        self,
        df: DataFrame,
        schema: StructType,
        commit_dir: UniqueDirectory,
        num_buckets: int,
        gather: bool,
        settle: Callable[[DataFrame], DataFrame],
    ) -> dict[str, str]:
        """Like ``_write``, but stage pending rows in a temporary partition, then apply ``settle`` and write them."""
        partition_col = F.when(F.col(PENDING), PENDING).otherwise(
            self.part(num_buckets)
        )
        written_parts = self._write(
            df.to(StructType([*schema, df.schema[PENDING]])),
            commit_dir,
            partition_col,
            gather,
        )
        if PENDING in written_parts:
            resolved_df = settle(self._scan({PENDING: commit_dir.name}, schema))
            written_parts = self._write(
                resolved_df.to(schema), commit_dir, self.part(num_buckets), gather=True
            )
            commit_dir.discard_entry(f"{_PART}={PENDING}")
            del written_parts[PENDING]
        return written_parts

    def _scan(
        self, parts: Mapping[str, str], schema: StructType | None = None
    ) -> DataFrame:
        paths = [
            f"{self.log.folder(dir_name)}/{_PART}={part}"
            for part, dir_name in parts.items()
        ]
        return read_parquet(self.spark, schema or self._schema, paths)
