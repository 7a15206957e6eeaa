"""Materialize intermediate results to storage that survives executor loss."""

import atexit
import logging
import posixpath
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from urllib.parse import urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import TillhouseError

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_checkpoint_dir_lock = threading.Lock()
_temp_parquet_paths: ContextVar[list[str]] = ContextVar("temporary_stashes")

log = logging.getLogger(__name__)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder that is removed when Python exits.
    A cluster must name one, because no single machine's disk is safe there.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        current_dir = sc.getCheckpointDir()
        if current_dir is None or (
            configured_dir and not _is_subdirectory(current_dir, configured_dir)
        ):
            sc.setCheckpointDir(configured_dir or _create_temp_dir(spark))
        if not is_local_mode(spark):
            _warn_if_local(sc.getCheckpointDir())
        return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Write a large DataFrame as Parquet under the checkpoint directory and read it back.

    Unlike a checkpoint, the result is compressed, gives the planner size statistics, and supports
    column pruning.
    """
    path = new_folder(df.sparkSession, prefix)
    _temp_parquet_paths.get([]).append(path)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_stashes(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the Parquet data materialized in this context. It must not be read afterwards."""
    temp_paths = []
    token = _temp_parquet_paths.set(temp_paths)
    try:
        yield
    finally:
        _temp_parquet_paths.reset(token)
        for path in temp_paths:
            fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)


def get_hadoop_fs_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each write in this context instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@cache
def _warn_if_local(path: str) -> None:
    if urlsplit(path).scheme == "file":
        log.warning(
            "%s is on a local file system, so every machine of the cluster must have it mounted",
            path,
        )


def _is_subdirectory(path: str, parent: str) -> bool:
    """Compare by suffix, since Spark fully qualifies ``path`` while ``parent`` may be relative or lack a scheme."""
    return posixpath.dirname(path).endswith(
        posixpath.normpath(urlsplit(parent).path).lstrip("./")
    )


def _create_temp_dir(spark: SparkSession) -> str:
    if not is_local_mode(spark):
        raise TillhouseError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tillhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
