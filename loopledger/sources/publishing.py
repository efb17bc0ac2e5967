"""Atomic writes on plain files, using a commit log.

Spark's overwrite mode deletes the old files before it writes the new ones, so a failed run would
lose the data. Instead, every run writes a new data directory and then a small numbered commit file that
lists the active directories:

    <path>/data-00000002-<random>/...
    <path>/_commits/00000002.json

Readers use the latest commit. Superseded directories are retained, since a running job may still read them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from loopledger.filesystem import Location, UniqueDirectory


class ConcurrentWrite(RuntimeError):
    """Another job committed first, so this job's write was not committed."""


@dataclass(frozen=True)
class Commit:
    """One committed version: ``parts`` maps names to directories, and ``base`` is set if one holds all the data.

    ``buckets`` is the number of hash buckets of a keyed table, and ``marks`` tracks its writers' progress.
    """

    number: int = 0
    base: str | None = None
    parts: dict[str, str] = field(default_factory=dict)
    buckets: int = 0
    marks: dict[str, list[int]] = field(default_factory=dict)


class CommitLog:
    """The commit log of one output path."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path.rstrip("/")

    def latest(self) -> Commit:
        """Return the latest commit, or an empty one if nothing has been committed yet."""
        latest_file = Location(self._spark, f"{self._path}/_commits").last("*.json")
        return self._load(latest_file) if latest_file else Commit()

    def at(self, number: int) -> Commit:
        """Return the commit with the given number, or an empty one for 0."""
        return self._load(self._file(number)) if number else Commit()

    def new_folder(self, parent_commit: Commit) -> UniqueDirectory:
        """Return a unique data directory that no other write, successful or failed, has used."""
        return UniqueDirectory(
            self._spark, self._path, f"data-{parent_commit.number + 1:08d}"
        )

    def folder(self, name: str) -> str:
        """Return the full path of a data directory."""
        return f"{self._path}/{name}"

    def add(self, commit: Commit) -> None:
        """Append a commit to the log. Raises ConcurrentWrite if its number already exists."""
        try:
            Location(self._spark, self._file(commit.number)).create_text(
                json.dumps(asdict(commit))
            )
        except FileExistsError as error:
            raise ConcurrentWrite(
                f"{self._path} changed while this job ran; run it again"
            ) from error

    def superseded(self) -> list[str]:
        """List the data directories that are not in the latest commit and that no in-flight write can commit."""
        commit = self.latest()
        active = {commit.base, *commit.parts.values()}
        output = Location(self._spark, self._path)
        candidates = [
            name
            for name in output.names("data-*-*")
            if int(name.split("-")[1]) <= commit.number
        ]
        return [
            self.folder(name)
            for name in candidates + output.names("_superseded-*")
            if name not in active
        ]

    def _file(self, number: int) -> str:
        return f"{self._path}/_commits/{number:08d}.json"

    def _load(self, commit_file: str) -> Commit:
        return Commit(**json.loads(Location(self._spark, commit_file).read_text()))


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new directory to write to; it atomically replaces the data at ``path`` if the block succeeds."""
    log = CommitLog(spark, path)
    parent_commit = log.latest()
    data_dir = log.new_folder(parent_commit)
    yield data_dir.path
    log.add(Commit(parent_commit.number + 1, base=data_dir.name))


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether any write to ``path`` has been committed."""
    return CommitLog(spark, path).latest().number > 0


def current_folder(spark: SparkSession, path: str) -> str:
    """Return the current data directory of ``path``, or ``path`` itself if it is a plain directory.

    Raises ValueError if the data spans several directories, since any one of them would be incomplete.
    """
    log = CommitLog(spark, path)
    commit = log.latest()
    data_dirs = set(commit.parts.values()) or {commit.base}
    if len(data_dirs) > 1:
        raise ValueError(
            f"the content of {path} lies in {len(data_dirs)} folders; see its last commit"
        )
    (name,) = data_dirs
    return log.folder(name) if name else path.rstrip("/")


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Atomically overwrite the Parquet table at ``path`` and read it back."""
    with replacing(df.sparkSession, path) as data_dir:
        df.write.parquet(data_dir)
    return df.sparkSession.read.schema(df.schema).parquet(data_dir)
