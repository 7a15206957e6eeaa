"""Null normalization and strict type casting for string columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, expr, from_json, lit, when

# Strings that spreadsheet and dataframe tools write in place of a missing value.
NULL_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_INTEGER_PATTERN = " *[+-]?[0-9]+ *"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
_TIMEZONE_PATTERN = "(?:Z|[+-][0-9]{2}:[0-9]{2})"

# The required format for each type. Spark's casts alone are too lenient, accepting values like 1e3 or 2022-6.
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "decimal": r" *[+-]?[0-9]+(?:\.[0-9]+)? *",
    "uuid": "[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    "date": _DATE_PATTERN,
    "timestamp_ntz": f"{_DATE_PATTERN}[T ]{_TIME_PATTERN}{_TIMEZONE_PATTERN}?",
}


def null_if_missing(column: str, null_markers: Iterable[str] = ()) -> Column:
    """Replace empty strings and exact matches of ``null_markers`` with null."""
    markers_sql = ", ".join(f"'{marker}'" for marker in ("", *null_markers))
    return expr(f"IF(`{column}` IN ({markers_sql}), NULL, `{column}`)")


def cast_or_null(column: str, data_type: str) -> Column:
    """Cast a string column to the warehouse type ``data_type``, returning null for invalid values.

    UUIDs are lowercased and decimals are rounded half away from zero. A timestamp's time zone suffix is
    dropped rather than applied, so that each row keeps its source date.
    """
    if data_type == "string":
        return col(column)
    if data_type == "json":
        return when(_is_json(col(column)), col(column))
    return expr(cast_or_null_sql(f"`{column}`", data_type))


def cast_or_null_sql(expression: str, data_type: str) -> str:
    """Return the SQL form of :func:`cast_or_null` for ``expression``, for use in view definitions."""
    if data_type == "uuid":
        cast_sql = f"lower({expression})"
    elif data_type == "timestamp_ntz":
        cast_sql = f"try_cast(regexp_extract({expression}, '^.{{19}}[.0-9]*', 0) AS timestamp_ntz)"
    else:
        cast_sql = f"try_cast({expression} AS {data_type})"
    pattern = _TYPE_PATTERNS[data_type.partition("(")[0]]
    return rf"IF({expression} RLIKE r'\A{pattern}\z', {cast_sql}, NULL)"


def _is_json(text: Column) -> Column:
    """Check for valid JSON. Spark stops parsing after one value, so append a sentinel to detect trailing text."""
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    values = from_json(
        concat(lit("["), text, lit(', "end"]')), "array<string>", strict_options
    )
    return F.slice(values, 2, 2) == array(lit("end"))
