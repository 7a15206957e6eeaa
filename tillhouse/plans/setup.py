"""Create the warehouse and list its tables and views."""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tillhouse.errors import DirtyDataError
from tillhouse.marts.line_items import line_items_sql, find_malformed_carts
from tillhouse.session import create_small_dataframe
from tillhouse.sources import files
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    BI,
    LINE_ITEM_VIEW,
    MART_TABLES,
    RAW,
    RAW_TABLES,
    TRANSACTIONS,
)

log = logging.getLogger(__name__)


def set_up(warehouse: Warehouse, reset: bool = False) -> None:
    """Create the layers, raw tables, marts and line-item view if they do not exist.

    Existing data is preserved unless ``reset`` is set, which empties the raw tables but not the marts.
    """
    if reset:
        for table in RAW_TABLES:
            warehouse.take_over(table).drop()
    for table in (*RAW_TABLES, *MART_TABLES):
        warehouse.create(table)
    _define_line_item_view(warehouse)


def register_existing_tables(warehouse: Warehouse) -> Warehouse:
    """Register the raw tables and marts whose locations exist. Needed for session-scoped catalogs."""
    for table in (*RAW_TABLES, *MART_TABLES):
        if files.exists(warehouse.spark, warehouse[table].location):
            warehouse.create(table)
    return warehouse


def publish_line_items(warehouse: Warehouse, strict: bool = False) -> DataFrame:
    """Define the line-item view and return the orders with malformed carts, logging their counts.

    With ``strict``, malformed carts raise ``DirtyDataError`` before the view is defined.
    """
    warehouse.require([TRANSACTIONS])
    malformed_carts = find_malformed_carts(warehouse[TRANSACTIONS].read())
    if defect_counts := dict(malformed_carts.groupBy("defect").count().collect()):
        if strict:
            raise DirtyDataError(f"orders with unreadable carts: {defect_counts}")
        log.warning("orders with unreadable carts: %s", defect_counts)
    _define_line_item_view(warehouse)
    return malformed_carts


def list_relations(warehouse: Warehouse) -> DataFrame:
    """List the catalog's relations in the raw and reporting layers, with their row counts."""
    row_counts = (
        warehouse.relation(layer, name).select(
            lit(layer), lit(name), lit(kind), count("*")
        )
        for layer in (RAW, BI)
        for name, kind in warehouse.relations(layer).items()
    )
    empty_df = create_small_dataframe(
        warehouse.spark,
        [],
        "layer string, relation_name string, kind string, row_count bigint",
    )
    return reduce(DataFrame.union, row_counts, empty_df)


def _define_line_item_view(warehouse: Warehouse) -> None:
    warehouse.create_view(
        BI, LINE_ITEM_VIEW, line_items_sql(warehouse[TRANSACTIONS].name)
    )
