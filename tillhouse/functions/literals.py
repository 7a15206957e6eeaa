"""Python literals, the notation in which the shop's exports write carts and click payloads.

Most cells are flat dicts, or lists of them, that differ from their JSON only in the kind of quote.
Those are recognised and converted in the JVM. Only the rest is handed to Python's own literal parser.
"""

import ast
import json
import sys
import warnings
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    json_array_length,
    json_object_keys,
    lit,
    nullif,
    replace,
    when,
)

# Ships this module's code with the tasks, so that executors need not have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Printable ASCII without quotes, backslashes or braces, and numbers that Python would print as written.
_SIMPLE_STRING_PATTERN = r"""'[ -~&&[^'"\\{}]]*+'"""
_SIMPLE_NUMBER_PATTERN = r"0|-?[1-9][0-9]{0,10}(?:\.(?:[0-9]{0,3}[1-9]|0))?"


def _build_simple_dict_pattern(group: str) -> str:
    """A dict of up to sixteen plain values in which no key occurs twice."""
    key = rf"(?<{group}>'\w++': )(?![^}}]*\k<{group}>)"
    return rf"\{{(?:{key}(?:{_SIMPLE_NUMBER_PATTERN}|{_SIMPLE_STRING_PATTERN})(?:, (?=')|(?=\}}))){{0,16}}+\}}"


_SIMPLE_LIST_PATTERN = (
    rf"\[(?:{_build_simple_dict_pattern('itemKey')}(?:, (?=\{{)|(?=\])))*+\]"
)
_SIMPLE_LITERAL_PATTERN = (
    rf"\A(?:{_build_simple_dict_pattern('key')}|{_SIMPLE_LIST_PATTERN})\z"
)

# Python answers with these where there is no result, since null means that it was not asked.
_INVALID_JSON_SENTINEL = ""
_INVALID_SIZE_SENTINEL = -1


def literal_to_json(text: Column) -> Column:
    """The JSON of the value that a literal denotes; null if it is no literal or JSON cannot express it.

    Keys keep their order, separators are followed by one space, and non-ASCII characters are escaped.
    """
    in_python = arrow_udf(_json_batch, "string")(_null_if_simple(text))
    in_jvm = replace(text, lit("'"), lit('"'))
    return nullif(coalesce(in_python, in_jvm), lit(_INVALID_JSON_SENTINEL))


def literal_size(text: Column) -> Column:
    """The number of top-level entries of a list, tuple or dict literal; null for anything else."""
    in_python = arrow_udf(_count_entries_batch, "int")(_null_if_simple(text))
    size = coalesce(
        in_python, json_array_length(text), array_size(json_object_keys(text))
    )
    return nullif(size, lit(_INVALID_SIZE_SENTINEL))


def _null_if_simple(text: Column) -> Column:
    """A UDF sees every row even under ``when``, so it is the input that must be blanked."""
    return when(~text.rlike(_SIMPLE_LITERAL_PATTERN), text)


def _json_batch(cells: pa.Array) -> pa.Array:
    return pa.array(
        _convert(
            cells, json.JSONEncoder(allow_nan=False).encode, _INVALID_JSON_SENTINEL
        ),
        pa.string(),
    )


def _count_entries_batch(cells: pa.Array) -> pa.Array:
    return pa.array(_convert(cells, _count_entries, _INVALID_SIZE_SENTINEL), pa.int32())


def _count_entries(value: object) -> int:
    return (
        len(value) if isinstance(value, list | tuple | dict) else _INVALID_SIZE_SENTINEL
    )


def _convert(
    cells: pa.Array, convert: Callable[[object], object], fallback: object
) -> list:
    def convert_one(cell: str) -> object:
        try:
            return convert(ast.literal_eval(cell))
        except (
            SyntaxError,
            ValueError,
            TypeError,
            OverflowError,
            MemoryError,
            RecursionError,
        ):
            return fallback

    with warnings.catch_warnings(action="ignore"):
        return [
            None if cell is None else convert_one(cell) for cell in cells.to_pylist()
        ]
