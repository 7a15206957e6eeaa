"""Working on Arrow batches of texts as flat NumPy arrays, a few megabytes at a time."""

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 2 << 20


def to_utf8_bytes(column: str) -> Column:
    """A text column as bytes. Null counts as empty."""
    return coalesce(col(column).cast("binary"), lit(b""))


def sanitize_utf8(column: str) -> Column:
    """A text column with replacement characters for any bytes that are not UTF-8. Null counts as empty."""
    return coalesce(make_valid_utf8(column), lit(""))


def chunked_udf(
    function: Callable[..., pa.Array], return_type: str, chunk_size: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """An Arrow UDF that calls ``function`` on about ``chunk_size`` bytes or elements of its first column.

    A task's memory then follows the chunk size and the longest row, not the session's batch size. The UDF
    is declared nondeterministic only so that Spark does not evaluate it again for a filter on its result.
    """

    def apply(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in columns:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for rows in chunks(get_lengths(arrays[0]), chunk_size):
                yield function(*(array[rows] for array in arrays))

    apply.__name__ = function.__name__
    return arrow_udf(apply, return_type).asNondeterministic()


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of fixed size with its code. A Python worker keeps its copy, and its caches, across tasks."""

    class WithCode:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(WithCode())


def get_lengths(array: pa.Array) -> np.ndarray:
    """The bytes of each text, or the elements of each list. Null counts as empty."""
    measure = pc.list_value_length if pa.types.is_list(array.type) else pc.binary_length
    return measure(array).fill_null(0).to_numpy()


def chunks(sizes: np.ndarray, limit: int) -> list[slice]:
    """Consecutive rows in groups that exceed ``limit`` by less than their last row."""
    return [
        slice(low, high)
        for low, high in pairwise(
            [*find_run_starts(sizes_to_offsets(sizes)[:-1] // limit), len(sizes)]
        )
    ]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some rows starts when they are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """The positions at which any of the keys differs from the position before, and the first position."""
    changed = np.ones(len(keys[0]), bool)
    changed[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(changed)


def spread(values: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Give each of ``size`` positions the value of the run that it lies in."""
    return np.repeat(values, np.diff(starts, append=size), axis=0)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``arange(start, start + size)`` for each pair, concatenated."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts without nulls, laid end to end and not copied, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Cut bytes into texts at ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def extract_slices(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    """``data[start:end]`` for each pair. They may overlap."""
    whole = data.tobytes()
    return pa.array(
        [
            whole[start:end]
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ],
        pa.binary(),
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Cut values into lists at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The elements of lists of numbers, laid end to end, and their offsets. Null counts as empty."""
    return lists.flatten().to_numpy(), sizes_to_offsets(get_lengths(lists))
