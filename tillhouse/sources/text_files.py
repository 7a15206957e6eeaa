"""Read and write lines across large numbers of small text files.

On a local or mounted disk, Hadoop writes a checksum file for every file and, without its native library, spawns a
``chmod`` process for both files and for each folder. That takes far longer than writing a small file, so on these
disks tasks write the files directly. Other file systems use Spark's writer. The output layout is the same.

Spark's text reader copies the Hadoop configuration for every file, under a lock shared by all tasks on an
executor. The ``binaryFile`` reader does not, so it is used for small files.
"""

import re
import sys
from collections.abc import Iterable, Sequence
from functools import partial
from itertools import groupby
from pathlib import Path

from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, regexp_replace, split

from tillhouse.scratch import get_hadoop_fs_and_path, new_folder
from tillhouse.sources.records import read_text_lines

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matches Spark's escaping of partition folder names, which prevents path traversal through partition values.
_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

MAX_WHOLE_FILE_BYTES = 2**18


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read ``root`` in the format of :func:`read_text_lines`, preserving line order within each block.

    Small uncompressed files are read whole. The rest use the text reader, which splits and decompresses them.
    """
    is_plain_text = col("_metadata.file_name").endswith(".csv") | col(
        "_metadata.file_name"
    ).endswith(".txt")
    is_small_text = is_plain_text & (col("_metadata.file_size") <= MAX_WHOLE_FILE_BYTES)
    files_df = spark.read.load(root, format="binaryFile", recursiveFileLookup=True)
    # Match the text reader: skip the byte order mark and emit no empty line after the final line feed.
    split_lines = split(
        regexp_replace(col("content").cast("string"), r"\A\uFEFF", ""), "\n"
    )
    small_files_df = files_df.where(is_small_text).select(
        col("_metadata.file_path").alias("file"), split_lines.alias("pieces")
    )
    lines = small_files_df.selectExpr(
        "file",
        "0L AS block",
        "explode(slice(pieces, 1, size(pieces) - int(element_at(pieces, -1) = ''))) AS line",
    )
    if files_df.where(~is_small_text).isEmpty():
        return lines
    return lines.union(
        read_text_lines(spark.read.option("recursiveFileLookup", True), root).where(
            ~is_small_text
        )
    )


def write_lines(lines: DataFrame, label: str, by: Sequence[str], order: str) -> str:
    """Write the ``line`` column to a new folder, partitioned on the ``by`` columns, and return its path.

    A large partition is split across tasks. Reading its part files in name order yields lines sorted by ``order``.
    """
    folder = new_folder(lines.sparkSession, label)
    file_system, hadoop_path = get_hadoop_fs_and_path(lines.sparkSession, folder)
    sorted_df = (
        lines.repartitionByRange(*by, order)
        .sortWithinPartitions(*by, order)
        .select(*by, "line")
    )
    if file_system.getUri().getScheme() == "file":
        file_system.mkdirs(hadoop_path)
        line_bytes = concat_ws("", "line", lit("\n")).cast("binary")
        output_df = sorted_df.select(
            *(col(name).cast("string") for name in by), line_bytes
        )
        output_df.foreachPartition(
            partial(_write_part_files, hadoop_path.toUri().getPath(), by)
        )
    else:
        sorted_df.write.partitionBy(*by).text(folder)
    return folder


def _write_part_files(root: str, by: Sequence[str], rows: Iterable[Row]) -> None:
    """Write part files atomically via hidden temp files. Task retries reuse the final name, avoiding duplicates."""
    task_context = TaskContext.get()
    for partition_values, partition_rows in groupby(rows, lambda row: row[:-1]):
        folder = Path(root, *map(_partition_dir_name, by, partition_values))
        folder.mkdir(parents=True, exist_ok=True)
        temp_path = folder / f".attempt-{task_context.taskAttemptId()}"
        with temp_path.open("wb") as file:
            file.writelines(row[-1] for row in partition_rows)
        temp_path.replace(folder / f"part-{task_context.partitionId():06d}.txt")


def _partition_dir_name(column: str, value: str | None) -> str:
    escaped = _ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", value or _NULL_PARTITION
    )
    return f"{column}={escaped}"
