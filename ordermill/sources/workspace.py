"""Scratch space for a job's intermediate tables, on storage shared by all executors."""

from __future__ import annotations

import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from io import BytesIO
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ordermill.session import is_local_mode, overridden
from ordermill.sources.filesystem import Folder

SHARED_DIR_SETTING = "spark.checkpoint.dir"

# The default scratch subdirectory of the shared directory, and the config key that overrides it for a run.
_COMMON_ROOM = "ordermill"
_ROOM_SETTING = "spark.ordermill.room"

# Allowing a second concurrent writer lets a task skip the pre-write sort when all its rows go to one bucket.
_BUCKET_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "2"}

_PACKAGE_DIR = Path(__file__).parents[1]
_contexts_with_library: weakref.WeakSet = weakref.WeakSet()
_distribution_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary one in local mode only."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_DIR_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="ordermill-"))
    return context.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{spark.conf.get(_ROOM_SETTING, _COMMON_ROOM)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_room(spark: SparkSession) -> Iterator[None]:
    """Put the work directories of the ``with`` block under a new scratch directory that is deleted on exit.

    DataFrames created inside the block cannot be used after it.
    """
    shared_dir = Folder(spark, get_shared_dir(spark))
    scratch_name = f"{_COMMON_ROOM}-{uuid.uuid4().hex}"
    shared_dir.create(scratch_name)
    try:
        with overridden(spark, {_ROOM_SETTING: scratch_name}):
            yield
    finally:
        shared_dir.remove_own(scratch_name)


def materialize(
    df: DataFrame, prefix: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so that it is computed only once.

    Unlike a cache, the copy survives executor loss, and the planner sees its actual size when it decides
    whether to broadcast it.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, prefix)
    df.write.options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_in_buckets(
    df: DataFrame,
    prefix: str,
    bucket_col: str,
    num_buckets: int,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Like :func:`materialize`, but bucketed so that grouping or joining on ``bucket_col`` needs no shuffle.

    Spark reads bucketing metadata only from its catalog, so the copy is registered there until it has been
    resolved. It is an external table, so dropping it leaves the files in place.
    """
    spark = df.sparkSession
    table_name = f"ordermill_{uuid.uuid4().hex}"
    writer = df.write.options(**(options or {})).bucketBy(num_buckets, bucket_col)
    try:
        with overridden(spark, _BUCKET_SETTINGS):
            writer.saveAsTable(
                table_name, format="parquet", path=new_work_dir(spark, prefix)
            )
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def distribute_library(spark: SparkSession) -> None:
    """Ship this package to the executors, unless it was already supplied as an archive, as with ``--py-files``."""
    with _distribution_lock:
        if spark.sparkContext in _contexts_with_library or not _PACKAGE_DIR.is_dir():
            return
        with zipfile.ZipFile(buffer := BytesIO(), "w") as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        archive_dir = f"{get_shared_dir(spark)}/{_COMMON_ROOM}"
        archive_name = f"library-{uuid.uuid4().hex}.zip"
        Folder(spark, archive_dir).write_bytes(archive_name, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{archive_dir}/{archive_name}")
        _contexts_with_library.add(spark.sparkContext)
