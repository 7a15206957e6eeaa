"""Pre-load checks on exports. Each export is passed as a DataFrame of raw, unmodified string columns."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tillhouse.functions.cells import cast_or_null
from tillhouse.functions.literals import literal_to_json
from tillhouse.ingest.screening import get_valid_rows
from tillhouse.operators import keys
from tillhouse.operators.joins import semi_join_on_ids
from tillhouse.scratch import materialize
from tillhouse.sources.exports import PRODUCT_EXPORT, Export
from tillhouse.tables import PRODUCTS


def key_violations(exports: Mapping[Export, DataFrame]) -> DataFrame:
    """Find missing and duplicate primary keys. Valid keys are compared by typed value, invalid ones as strings."""

    def check(export: Export, raw_df: DataFrame) -> DataFrame:
        normalized_key = cast_or_null(
            export.key, export.table.columns[export.key]
        ).cast("string")
        key_values = raw_df.select(
            coalesce(normalized_key, export.cell(export.key)).alias("key_value")
        )
        return keys.key_violations(key_values, ["key_value"])

    return run_check_per_export(exports, check)


def type_violations(exports: Mapping[Export, DataFrame]) -> DataFrame:
    """Count missing, valid and invalid values in each non-string column, in one pass per export."""

    def check(export: Export, raw_df: DataFrame) -> DataFrame:
        column_types = {
            name: dtype
            for name, dtype in export.table.columns.items()
            if dtype != "string"
        }
        typed_columns = {
            f"typed_{name}": (
                literal_to_json(col(name))
                if dtype == "json"
                else cast_or_null(name, dtype)
            )
            for name, dtype in column_types.items()
        }
        count_exprs = (
            expr(
                f"struct('{name}' AS column_name, count(*) - count(`{name}`) AS missing_cells, "
                f"count(typed_{name}) AS valid_cells, count(`{name}`) - count(typed_{name}) AS invalid_cells)"
            )
            for name in column_types
        )
        counts = (
            export.with_nulls(raw_df)
            .withColumns(typed_columns)
            .agg(array(*count_exprs).alias("columns"))
        )
        return counts.select(inline("columns"))

    return run_check_per_export(exports, check)


def find_duplicate_records(exports: Mapping[Export, DataFrame]) -> DataFrame:
    """Return the raw key and number of ``copies`` of each record that has exact duplicates."""

    def check(export: Export, raw_df: DataFrame) -> DataFrame:
        counts = raw_df.groupBy(*export.columns).agg(count("*").alias("copies"))
        return counts.where(col("copies") > 1).select(
            col(export.key).alias("key_text"), "copies"
        )

    return run_check_per_export(exports, check)


def find_orphan_transactions(
    raw_orders: DataFrame, customers: DataFrame, raw_customers: DataFrame
) -> DataFrame:
    """Find incoming orders whose customer is in neither the stored table nor the incoming export."""
    customer_id = cast_or_null("customer_id", "bigint").alias("customer_id")
    orders = raw_orders.select("booking_id", customer_id, "created_at").dropna(
        subset="customer_id"
    )
    known_ids = (
        customers.select("customer_id")
        .union(raw_customers.select(customer_id))
        .distinct()
    )
    orphan_ids = materialize(keys.find_orphan_keys(orders, known_ids, "customer_id"))
    return semi_join_on_ids(
        orders, orphan_ids, "customer_id", spread_by="booking_id"
    ).select(*orders.columns)


def catalog_diff(raw_products: DataFrame, products: DataFrame) -> DataFrame:
    """Return the products that loading an export would add, remove or change, with the changed columns."""
    attributes = [name for name in PRODUCTS.columns if name != "id"]
    incoming = get_valid_rows(PRODUCT_EXPORT.with_nulls(raw_products), PRODUCTS)
    joined = products.select("id", struct(*attributes).alias("old")).join(
        incoming.select("id", struct(*attributes).alias("new")), "id", "full"
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_columns = concat_ws(
        ",", *(when(~old[name].eqNullSafe(new[name]), name) for name in attributes)
    )
    return joined.where(~old.eqNullSafe(new)).select(
        "id",
        change_type.alias("change"),
        when(change_type == "changed", changed_columns).alias("changed_columns"),
    )


def run_check_per_export(
    exports: Mapping[Export, DataFrame], check: Callable[[Export, DataFrame], DataFrame]
) -> DataFrame:
    """Run ``check`` on each export and union the results, adding the export's name as ``table_name``."""
    findings = (
        check(export, raw_df).select(lit(export.name).alias("table_name"), "*")
        for export, raw_df in exports.items()
    )
    return reduce(DataFrame.unionByName, findings)
