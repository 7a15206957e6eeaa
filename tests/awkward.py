"""Generate a small snapshot of mostly edge cases: nulls, ties, boundary values, hot keys and malformed values.

All names, addresses and corrupted text are synthetic test data.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import Rows, make_uuid
from tillhouse.sources.exports import (
    CLICK_EXPORT,
    CUSTOMER_EXPORT,
    PRODUCT_EXPORT,
    TRANSACTION_EXPORT,
    Export,
)

# Timestamps cluster around the reporting period boundaries, midnight, month end and a DST gap.
_BASE_TIMESTAMPS = [
    datetime(2022, 5, 31, 23),
    datetime(2022, 8, 20, 12),
    datetime(2022, 10, 2, 1, 30),
    datetime(2022, 10, 3, 1, 30),
    datetime(2022, 11, 30, 23),
    datetime(2022, 12, 12, 5),
    datetime(2022, 12, 24, 23),
    datetime(2022, 12, 31, 23),
]
_INVALID_CARTS_DATE = date(2022, 8, 20)
_INVALID_ITEMS_DATE = date(2022, 10, 3)
_GUEST_ORDERS_DATE = date(2022, 12, 1)

_EDGE_CASE_TEXTS = [
    None,
    "",
    "NA",
    " padded ",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "#hash",
    "Écru 🎁",
    "Plain",
]

_INVALID_CELLS = {
    "int": ["12.0", "1e3", "99999999999", "1,000", "12\n", "\t7", "٣"],
    "bigint": ["C7", "7.0", "9223372036854775808", "- 7"],
    "decimal": ["1000.5", ".5", "5.", "1e1", "NaN1"],
    "uuid": ["abcdef", f" {make_uuid(1)}", make_uuid(1).replace("-", "")],
    "date": [
        "2022-11-31",
        "2022-6-1",
        "01/06/2022",
        "0000-01-01",
        "2022-06-01 00:00:00",
    ],
    "timestamp_ntz": [
        "2022-11-31 10:00:00",
        "2022-07-01 24:00:00",
        "2022-07-01",
        "2022-07-01T10:00:00.1234567",
    ],
    "json": [
        "[{'product_id': 1",
        "{'seen': true}",
        "{'a': 1} junk",
        "[{1, 2}]",
        "{'raw': b'ab'}",
        "No_Choice",
    ],
}

_EDGE_CASE_LITERALS = [
    "(1, 2,)",
    "{1: None, 'k': True}",
    "{'a': 1, 'a': 2}",
    "'caf\\xe9'",
    "[{'p': 2.50}]",
    "{'k':1}",
    "7",
]


def generate_edge_case_datasets(seed: int) -> dict[str, Rows]:
    """Generate rows for all ten datasets, keyed by dataset name."""
    rng = random.Random(seed)
    products = [_generate_product(rng, i) for i in range(1, 31)]
    customers = [_generate_customer(rng, i) for i in range(1, 61)]
    orders = [_generate_order(rng, i) for i in range(500)]
    orders[:20] = [
        row | {"booking_id": make_uuid(i)} for i, row in enumerate(orders[20:40])
    ]
    clicks = [_generate_click(rng, i) for i in range(1700)]
    exports = {
        PRODUCT_EXPORT: _generate_export_rows(rng, PRODUCT_EXPORT, products[5:]),
        CUSTOMER_EXPORT: _generate_export_rows(rng, CUSTOMER_EXPORT, customers[20:]),
        TRANSACTION_EXPORT: _generate_export_rows(
            rng,
            TRANSACTION_EXPORT,
            [_generate_resent_order(rng, row) for row in orders[350:]],
        ),
        CLICK_EXPORT: _generate_export_rows(rng, CLICK_EXPORT, clicks[1450:]),
    }
    return {
        "raw_products": products[:22],
        "raw_customers": customers[:45],
        "raw_transactions": orders[:400],
        "raw_clicks": clicks[:1500],
        **{export.name: rows for export, rows in exports.items()},
        "landing_lines": _generate_landing_rows(rng, exports),
        "customer_changes": [_generate_change(rng, i) for i in range(150)],
    }


def _inject_nulls(rng: random.Random, row: dict, *non_nullable: str) -> dict:
    return {
        name: None if name not in non_nullable and rng.random() < 0.06 else value
        for name, value in row.items()
    }


def _random_timestamp(rng: random.Random) -> datetime:
    offset = timedelta(
        minutes=rng.choice([0, 1, 30, 59, 60, 90, 120]),
        microseconds=rng.choice([0, 0, 0, 1, -1]),
    )
    return rng.choice(_BASE_TIMESTAMPS) + offset


def _random_skewed_key(rng: random.Random, n_keys: int) -> int:
    return 1 if rng.random() < 1 / 3 else rng.randint(2, n_keys)


def _generate_product(rng: random.Random, product_id: int) -> dict:
    row = {
        "id": product_id,
        "mastercategory": rng.choice(["Shoes", "shoes", "Gear"]),
        "subcategory": rng.choice(["Boots", "Écharpes", "Tents", "Zips"]),
        "articletype": rng.choice(["Boot", "Cap", "Rope", "Tent", "Écharpe", "bag"]),
        "year": rng.choice([2020, 2021, 2022]),
        "productdisplayname": rng.choice(_EDGE_CASE_TEXTS),
    }
    return _inject_nulls(rng, row, "id")


def _generate_change(rng: random.Random, change_id: int) -> dict:
    row = {
        "change_id": change_id,
        "customer_id": _random_skewed_key(rng, 60),
        "changed_at": rng.choice(
            [
                _random_timestamp(rng),
                _random_timestamp(rng).replace(
                    hour=0, minute=0, second=0, microsecond=0
                ),
            ]
        ),
        "old_gender": rng.choice(["F", "M", None]),
        "old_device_type": rng.choice([f"Phone {change_id}", "", None]),
    }
    return _inject_nulls(rng, row, "change_id")


def _generate_customer(rng: random.Random, customer_id: int) -> dict:
    email = f"user{rng.randint(1, 60)}@shop.example"
    row = {
        "customer_id": customer_id,
        "first_name": rng.choice(_EDGE_CASE_TEXTS),
        "username": make_uuid(customer_id),
        "email": rng.choice([email, email.upper(), f" {email} ", "", "  "]),
        "gender": rng.choice("FM"),
        "birthdate": date(1990, 2, 28),
        "device_type": rng.choice(["Phone", "phone", "Desktop"]),
        "device_id": make_uuid(rng.randint(1, 70)),
        "home_location_lat": Decimal(rng.choice(["-23.5", "-23.4", "90", "95"])),
        "home_location_long": Decimal(rng.choice(["179.95", "178", "-179.95"])),
        "home_location": rng.choice(["Northtown", "Southtown"]),
        "first_join_date": date(2022, rng.choice([1, 10, 12]), rng.choice([1, 31])),
    }
    return _inject_nulls(rng, row, "customer_id")


def _generate_item(rng: random.Random, allow_invalid: bool) -> object:
    product_id = _random_skewed_key(rng, 25)
    item = {
        "product_id": rng.choice(
            [product_id, product_id, str(product_id), f" +0{product_id}"]
        ),
        "quantity": rng.choice([1, 1, 2, "3", 0, -1, None]),
        "item_price": rng.choice([100, 250, 12345678.5, "19.99995", 0.25, 0, None]),
        "options": {"quantity": 9, "note": 'the "item_price": 1.5 one'},
    }
    if allow_invalid and rng.random() < 0.3:
        invalid_fields = [
            {"quantity": 2.0},
            {"item_price": "12,500"},
            {"product_id": "x"},
            {"product_id": None},
        ]
        return rng.choice(
            [
                *(item | override for override in invalid_fields),
                7,
                None,
                [item],
                json.dumps(item),
                "",
            ]
        )
    return item


def _generate_order(rng: random.Random, index: int) -> dict:
    created_at = _random_timestamp(rng)
    items = [
        _generate_item(rng, created_at.date() == _INVALID_ITEMS_DATE)
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3, 4]))
    ]
    if index % 90 == 0:
        items = [_generate_item(rng, False) for _ in range(80)]
    if created_at.date() == _INVALID_CARTS_DATE and rng.random() < 0.2:
        items = rng.choice([{}, None, "[]", _generate_item(rng, False)])
    row = {
        "booking_id": make_uuid(index),
        "session_id": make_uuid(_random_skewed_key(rng, 170)),
        "customer_id": (
            None
            if created_at.date() == _GUEST_ORDERS_DATE and index % 3 == 0
            else _random_skewed_key(rng, 40)
        ),
        "created_at": created_at,
        "product_metadata": rng.choice(["", " "]) + json.dumps(items),
        "payment_method": rng.choice(["Card", "Card", "card", "Wallet"]),
        "payment_status": rng.choice(
            ["Success"] * 5 + ["Failed"] * 3 + ["Pending", "success"]
        ),
        "promo_amount": rng.choice([0, 50]),
        "promo_code": rng.choice(["No_Promo", "HELLO", "hello"]),
        "shipment_fee": rng.choice([0, 50]),
        "shipment_date_limit": _random_timestamp(rng),
        "shipment_location_lat": Decimal(rng.choice(["-23.5", "23.5", "-91"])),
        "shipment_location_long": Decimal(rng.choice(["179.95", "-0.05", "181"])),
        "total_amount": rng.choice([100, 101, 250, 0, -333, 2_000_000_000]),
    }
    return _inject_nulls(rng, row, "booking_id", "customer_id")


def _generate_resent_order(rng: random.Random, row: dict) -> dict:
    return row | rng.choice(
        [
            {},
            {"payment_status": "Refunded"},
            {"created_at": _random_timestamp(rng)},
            *_generate_customer_id_overrides(rng),
        ]
    )


def _generate_customer_id_overrides(rng: random.Random) -> Rows:
    return [{"customer_id": rng.randint(46, 60)}, {"customer_id": rng.randint(61, 64)}]


def _generate_click(rng: random.Random, index: int) -> dict:
    event_name = rng.choice(
        ["VIEW"] * 4 + ["CART"] * 3 + ["SEARCH"] * 2 + ["HOME", "CHECKOUT", "view"]
    )
    product_id = _random_skewed_key(rng, 25)
    payloads = [{"product_id": product_id}] * 6 + [
        {"product_id": str(product_id), "more": [None], "on": True}
    ]
    payloads += [
        {"product_id": 1.0},
        {"nested": {"product_id": 1}},
        [{"product_id": 1}],
        {},
        "{}",
        None,
    ]
    if event_name == "SEARCH":
        search_terms = [
            "Red  Boots ",
            "red boots",
            "CAFÉ",
            "café",
            "a\tb",
            "  ",
            42,
            "42",
            None,
            ["red"],
            '{"a": 1}',
        ]
        payloads = [{"keywords": term} for term in search_terms]
    row = {
        "event_id": make_uuid(index),
        "session_id": make_uuid(_random_skewed_key(rng, 150)),
        "event_name": event_name,
        "event_time": _random_timestamp(rng),
        "traffic_source": rng.choice(["WEB", "web", "ADS", "Unknown"]),
        "event_metadata": json.dumps(
            rng.choice(payloads), ensure_ascii=rng.random() < 0.5
        ),
    }
    return _inject_nulls(rng, row, "event_id")


def _format_cell(rng: random.Random, value: object, data_type: str) -> str | None:
    """Serialize a value in a randomly chosen format that an export may use."""
    if value is None:
        return rng.choice([None, "", "NA"])
    if data_type == "json":
        return (
            rng.choice(_EDGE_CASE_LITERALS)
            if rng.random() < 0.1
            else repr(json.loads(value))
        )
    if data_type == "timestamp_ntz":
        return value.isoformat(rng.choice("T ")) + rng.choice(
            ["", "Z", "+07:00", "-03:30"]
        )
    variants = {
        "uuid": [str(value).upper()],
        "bigint": [f" +0{value} "],
        "decimal": [f" {value}"],
    }
    return rng.choice([str(value), str(value), *variants.get(data_type, [])])


def _generate_export_rows(rng: random.Random, export: Export, records: Rows) -> Rows:
    column_types = {
        name: data_type.partition("(")[0]
        for name, data_type in export.table.columns.items()
    }
    rows = []
    for record in records:
        for _ in range(rng.choice([1, 1, 1, 2])):
            row = {
                name: _format_cell(rng, record.get(name), column_types[name])
                for name in export.columns
            }
            if rng.random() < 0.35:
                name = rng.choice([export.key, *export.columns])
                row[name] = rng.choice(
                    [None, *_INVALID_CELLS.get(column_types[name], _EDGE_CASE_TEXTS)]
                )
            rows += [row] * rng.choice([1, 1, 1, 3])
    return rng.sample(rows, len(rows))


def _format_csv_line(cells: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(cells)
    return buffer.getvalue().replace("\r", "").replace("\n", "")


def _generate_landing_rows(rng: random.Random, exports: dict[Export, Rows]) -> Rows:
    landing_rows = [
        {"delivery_id": 99, "file_name": "notes.txt", "line_no": 1, "line": "hello"}
    ]
    for delivery_id in range(12):
        for export, rows in exports.items():
            header = ",".join(export.columns)
            lines = [rng.choice([header] * 6 + [header.upper(), f"{header},extra"])]
            for row in rng.sample(rows, rng.choice([0, 9, 9, 9, 9, 9])):
                line = _format_csv_line(list(row.values()))
                lines.append(
                    rng.choice(
                        [line] * 5 + ["", " ", f"{line},", line[: len(line) // 2]]
                    )
                )
            if rng.random() < 0.9:
                file_info = {"delivery_id": delivery_id, "file_name": export.file_name}
                landing_rows += [
                    file_info | {"line_no": line_no, "line": line}
                    for line_no, line in enumerate(lines, 1)
                ]
    return landing_rows
