"""Row-by-row Python reference implementations of cleaning, casting and loading, used to verify the Spark jobs."""

import ast
import json
import re
from collections import defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

from tests.support import Rows, nulls_last, read_rows
from tillhouse.periods import REPORTING_PERIOD
from tillhouse.sources.exports import (
    CLICK_EXPORT,
    CUSTOMER_EXPORT,
    PRODUCT_EXPORT,
    TRANSACTION_EXPORT,
    Export,
)

INVALID = object()


def parse_literal(cell: str | None) -> object:
    try:
        return ast.literal_eval(cell)
    except (SyntaxError, ValueError, TypeError):
        return INVALID


def parse_cell(cell: str | None, data_type: str) -> object:
    """Cast a cell to ``data_type``, returning ``INVALID`` on failure. Nulls pass through."""
    if cell is None or data_type == "string":
        return cell
    try:
        return _parse(cell, data_type)
    except (ValueError, TypeError, ArithmeticError):
        return INVALID


def _parse(cell: str, data_type: str) -> object:
    def extract(pattern: str) -> str:
        return re.fullmatch(pattern, cell, re.ASCII)[1]

    if data_type in ("int", "bigint"):
        number = int(extract(r" *([+-]?\d+) *"))
        number.to_bytes(4 if data_type == "int" else 8, signed=True)
        return number
    if data_type.startswith("decimal"):
        precision, scale = map(int, re.findall(r"\d+", data_type))
        number = Decimal(extract(r" *([+-]?\d+(\.\d+)?) *"))
        return number.quantize(
            Decimal(10) ** -scale, ROUND_HALF_UP, Context(prec=precision)
        )
    if data_type == "uuid":
        return extract(
            r"(?i)([\da-f]{8}-[\da-f]{4}-[\da-f]{4}-[\da-f]{4}-[\da-f]{12})"
        ).lower()
    if data_type == "date":
        return date.fromisoformat(extract(r"(\d{4}-\d\d-\d\d)"))
    if data_type == "timestamp_ntz":
        return datetime.fromisoformat(
            extract(
                r"(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?)(Z|[+-]\d\d:\d\d)?"
            )
        )
    return json.dumps(parse_literal(cell), allow_nan=False)


def cells(folder: str, export: Export) -> Rows:
    """Read an export's rows, replacing missing-value markers with null."""
    null_markers = {"", *export.missing_words}
    rows = read_rows(folder, export.name)
    return [
        {name: None if cell in null_markers else cell for name, cell in row.items()}
        for row in rows
    ]


def is_in_period(row: dict, export: Export) -> bool:
    timestamp = parse_cell(row[export.time], "timestamp_ntz")
    return isinstance(timestamp, datetime) and timestamp.date() in REPORTING_PERIOD


def cleaned(folder: str, export: Export) -> Rows:
    column, fallback = (
        ("event_metadata", "{}")
        if export is CLICK_EXPORT
        else ("product_metadata", "[]")
    )
    rows = [row for row in cells(folder, export) if is_in_period(row, export)]
    for row in rows:
        converted = parse_cell(row[column], "json")
        row[column] = converted if isinstance(converted, str) else fallback
        if export is TRANSACTION_EXPORT:
            row["promo_code"] = row["promo_code"] or "No_Promo"
    return rows


def get_valid_rows(rows: Rows, export: Export) -> Rows:
    """Cast rows and return those with a non-null key and no invalid cells. JSON cells are not validated."""
    column_types = {
        name: "string" if data_type == "json" else data_type
        for name, data_type in export.table.columns.items()
    }
    typed_rows = [
        {
            name: parse_cell(row[name], data_type)
            for name, data_type in column_types.items()
        }
        for row in rows
    ]
    return [
        row
        for row in typed_rows
        if row[export.key] is not None and INVALID not in row.values()
    ]


def accepted(rows: Rows, export: Export) -> dict[object, dict]:
    rows_by_key = defaultdict(list)
    for row in get_valid_rows(rows, export):
        rows_by_key[row[export.key]].append(row)
    return {
        key: versions[0]
        for key, versions in rows_by_key.items()
        if all(row == versions[0] for row in versions)
    }


def stored(folder: str, export: Export) -> dict[object, dict]:
    return {
        row[export.key]: row for row in read_rows(folder, f"raw_{export.table.name}")
    }


def loaded(folder: str) -> dict[str, Rows]:
    """Return the expected contents of the four raw tables after loading all four exports."""
    products = accepted(cells(folder, PRODUCT_EXPORT), PRODUCT_EXPORT)
    customers = stored(folder, CUSTOMER_EXPORT) | accepted(
        cells(folder, CUSTOMER_EXPORT), CUSTOMER_EXPORT
    )
    clicks = accepted(cleaned(folder, CLICK_EXPORT), CLICK_EXPORT) | stored(
        folder, CLICK_EXPORT
    )
    incoming_orders = accepted(cleaned(folder, TRANSACTION_EXPORT), TRANSACTION_EXPORT)
    orders = {
        key: row
        for key, row in incoming_orders.items()
        if row["customer_id"] in {None, *customers}
    }
    orders |= stored(folder, TRANSACTION_EXPORT)
    tables = {
        "raw_products": products,
        "raw_customers": customers,
        "raw_clicks": clicks,
        "raw_transactions": orders,
    }
    return {name: list(rows.values()) for name, rows in tables.items()}


def deduplicate_clicks(folder: str) -> Rows:
    """Deduplicate valid exported clicks by event ID, keeping the same record as the streaming job."""
    sort_columns = (
        "event_time",
        "session_id",
        "event_name",
        "traffic_source",
        "event_metadata",
    )
    rows = get_valid_rows(cleaned(folder, CLICK_EXPORT), CLICK_EXPORT)
    rows.sort(
        key=lambda row: nulls_last(row[name] for name in sort_columns), reverse=True
    )
    return list({row["event_id"]: row for row in rows}.values())


def find_connected_components(edges: list[tuple]) -> list[set]:
    """Return the connected components of an undirected graph."""
    component_by_node = {}
    for src, dst in edges:
        smaller, larger = sorted(
            (component_by_node.setdefault(node, {node}) for node in (src, dst)), key=len
        )
        larger |= smaller
        component_by_node.update(dict.fromkeys(smaller, larger))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )
