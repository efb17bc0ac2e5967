"""Working directories on the cluster's shared storage, where data survives executor loss."""

from __future__ import annotations

import io
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loopledger.filesystem import Location, UniqueDirectory
from loopledger.session import is_local_mode

_scoped_scratch_folders: ContextVar[list[UniqueDirectory] | None] = ContextVar(
    "short_lived_scratch", default=None
)
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loopledger-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, path: str | None, prefix: str) -> str:
    """Return ``path`` if given, otherwise a unique output path on shared storage."""
    return path or f"{shared_folder(spark)}/loopledger/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> str:
    """Return a new shared directory for intermediate data, kept by default until the application exits."""
    folder = UniqueDirectory(spark, f"{shared_folder(spark)}/loopledger", "scratch")
    if (folders := _scoped_scratch_folders.get()) is None:
        folder.discard_on_exit()
    else:
        folders.append(folder)
    return folder.path


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete a block's scratch directories when it exits, so they do not accumulate in streaming jobs."""
    folders: list[UniqueDirectory] = []
    token = _scoped_scratch_folders.set(folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in folders:
            folder.discard()


def materialize(df: DataFrame, target_session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to Parquet on shared storage and read it back, in ``target_session`` if given.

    This truncates the lineage and gives the planner accurate size statistics: a join broadcasts the
    table only if it is below the session's threshold, and otherwise shuffles it with skew handling.
    """
    spark = target_session or df.sparkSession
    folder = scratch_folder(spark)
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def read_parquet(
    spark: SparkSession, schema: StructType | str, paths: Sequence[str]
) -> DataFrame:
    """Read Parquet data from ``paths``, or return an empty DataFrame if there are no paths."""
    if paths:
        return spark.read.schema(schema).parquet(*paths)
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).select().to(struct_type.toNullable()).filter(F.lit(False))


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the Python workers once per application, so they do not need it installed."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = UniqueDirectory(spark, f"{shared_folder(spark)}/loopledger", "library")
    folder.discard_on_exit()
    zip_path = Location(spark, f"{folder.path}/{folder.name}.zip")
    zip_path.create(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.uri())
    _contexts_with_package.add(spark.sparkContext)
