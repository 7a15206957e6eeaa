"""Read and write CSV in the dialect of the shop's exports, on any Hadoop file system."""

import posixpath
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import BadHeaderError, TillhouseError
from tillhouse.scratch import get_hadoop_fs_and_path, new_folder
from tillhouse.sources.records import parse_records, read_text_lines

# Quotes in a quoted field are escaped by doubling, backslashes are literal, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A backlog of input files is processed in micro-batches of about this size.
BYTES_PER_BATCH = 256 * 2**30

# Per-file open cost used when packing files into partitions. Spark's 4 MB default allows only 32 files per task.
_MIN_BYTES_PER_FILE = 64 * 2**10

_SPARK_OUTPUT_PREFIXES = ("part-", "_SUCCESS", "_temporary", ".part-", "._SUCCESS")


def read_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a source CSV file or directory as string ``columns`` plus ``broken_record``.

    The input is parsed once, eagerly, by :mod:`~tillhouse.sources.records`. Raises ``BadHeaderError``
    listing any files that are empty or have an unexpected header.
    """
    lines = read_text_lines(spark.read, path)
    parsed = parse_records(lines, columns)
    valid_files = {
        _uri_to_path(file)
        for file, has_valid_header in parsed.headed.items()
        if has_valid_header
    }
    if (
        invalid_files := set(map(_uri_to_path, lines.inputFiles() or [path]))
        - valid_files
    ):
        raise BadHeaderError(invalid_files)
    return parsed.records


def read_csv_output(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read the output of :func:`write_csv`, in which quotes are balanced and each file fits in one task."""
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.schema(", ".join(f"`{name}` string" for name in columns)).csv(path)


def stream_lines(
    spark: SparkSession, path: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream raw lines from the CSV files in a directory, for ``parse_records`` to parse per micro-batch."""
    return read_text_lines(
        spark.readStream.options(maxBytesPerTrigger=bytes_per_batch), path
    )


def stream_parquet(
    spark: SparkSession, path: str, ddl: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files from a directory using an explicit schema."""
    return (
        spark.readStream.options(maxBytesPerTrigger=bytes_per_batch)
        .schema(ddl)
        .parquet(path)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a directory of CSV files with headers, overwriting any previous output at ``path``.

    Raises if ``path`` contains anything other than Spark CSV output, to prevent accidental data loss.
    """
    unexpected_entries = [
        name for name in list_dir(df.sparkSession, path) if not _is_csv_output(name)
    ]
    if unexpected_entries:
        raise TillhouseError(
            f"{path} is not an earlier CSV output: it holds {unexpected_entries[0]}"
        )
    df.write.options(**_CSV_OPTIONS).csv(path, mode="overwrite")


def check_no_path_overlap(spark: SparkSession, source: str, target: str) -> None:
    """Raise if overwriting ``target`` would delete ``source``."""
    if f"{qualify_path(spark, source)}/".startswith(f"{qualify_path(spark, target)}/"):
        raise TillhouseError(
            f"{target} cannot be overwritten by rows that are read from it"
        )


@contextmanager
def work_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a path inside a new temporary directory that is deleted on exit."""
    fs, temp_dir = get_hadoop_fs_and_path(spark, new_folder(spark, prefix))
    fs.mkdirs(temp_dir)
    try:
        yield f"{temp_dir.toString()}/files"
    finally:
        fs.delete(temp_dir, True)


@contextmanager
def packing_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily let each task list many directories and read many small files, unless configured otherwise."""
    small_file_defaults = {
        "spark.sql.files.openCostInBytes": _MIN_BYTES_PER_FILE,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": 4
        * spark.sparkContext.defaultParallelism,
    }
    unset_keys = [
        key for key in small_file_defaults if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, small_file_defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def is_dir(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """List a directory's entry names, fetched from the JVM as one string to avoid a slow Py4J call per entry."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return [posixpath.basename(entry) for entry in listing.split("\0") if entry]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its file system scheme."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _uri_to_path(uri: str) -> str:
    return unquote(urlsplit(uri).path)


def _is_csv_output(name: str) -> bool:
    return name.startswith(_SPARK_OUTPUT_PREFIXES) and (
        "part-" not in name or ".csv" in name
    )
