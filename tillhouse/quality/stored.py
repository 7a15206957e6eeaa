"""Checks on rows that are already in the warehouse."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    count,
    count_distinct,
    exists,
    explode,
    expr,
    forall,
    isnotnull,
    lit,
    to_date,
    transform,
    when,
)

from tillhouse.functions import carts
from tillhouse.functions.measures import array_total, is_paid, total
from tillhouse.marts.line_items import (
    CART_NOT_ARRAY,
    MALFORMED_FIELD,
    NO_CUSTOMER,
    NO_PRODUCT,
    explode_items,
)
from tillhouse.operators.keys import find_orphan_keys, anti_join_after_aggregation
from tillhouse.tables import CUSTOMERS, MONEY, TRANSACTIONS, Table


def count_constraint_violations(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the rows that would have to be deleted to satisfy each key constraint of the four raw tables."""
    violations = {
        (table, "primary_key"): df.agg(count("*") - count_distinct(*table.key))
        for table, df in tables.items()
    }
    orphans = find_orphan_keys(tables[TRANSACTIONS], tables[CUSTOMERS], "customer_id")
    violations[TRANSACTIONS, "foreign_key"] = orphans.agg(total("row_count"))
    findings = (
        df.select(lit(table.name), lit(rule), "*")
        for (table, rule), df in violations.items()
    )
    return reduce(DataFrame.union, findings).toDF("table_name", "rule", "violations")


def mart_blocking_orders(orders: DataFrame) -> DataFrame:
    """Return one row per order and defect that blocks a mart refresh for the order date."""
    defect_conditions = {
        CART_NOT_ARRAY: carts.is_not_array(),
        NO_CUSTOMER: col("customer_id").isNull() & (array_size("items") > 0),
        MALFORMED_FIELD: is_paid()
        & expr(f"exists(items, item -> {carts.malformed_sql('item')})"),
        NO_PRODUCT: is_paid()
        & exists("items", lambda item: item["product_id"].isNull()),
    }
    defects = array_compact(
        array(*(when(condition, name) for name, condition in defect_conditions.items()))
    )
    return (
        orders.where(col("created_at").isNotNull())
        .withColumn("items", carts.items())
        .select(
            "booking_id",
            explode(defects).alias("defect"),
            to_date("created_at").alias("sales_date"),
        )
    )


def unknown_products(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Find ordered products that are missing from the catalog, with their uncategorized revenue."""
    ordered_products = (
        explode_items(orders)
        .where(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            count_distinct("booking_id").alias("order_count"),
            count("*").alias("item_count"),
            total("amount", where=is_paid()).cast(MONEY).alias("paid_revenue"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
        )
    )
    return anti_join_after_aggregation(
        ordered_products, products.select(col("id").alias("product_id")), "product_id"
    )


def order_total_mismatches(orders: DataFrame) -> DataFrame:
    """Find fully priced orders whose total differs by at least 1 from items minus promotion plus shipping."""
    complete_amounts = F.filter(
        array(carts.item_amounts()),
        lambda amounts: (array_size(amounts) > 0) & forall(amounts, isnotnull),
    )
    adjustments = expr("coalesce(shipment_fee, 0L) - coalesce(promo_amount, 0L)")
    return (
        orders.where(col("total_amount").isNotNull())
        .withColumn("item_total", explode(transform(complete_amounts, array_total)))
        .withColumn("expected_total", (col("item_total") + adjustments).cast(MONEY))
        .withColumn(
            "difference", (col("total_amount") - col("expected_total")).cast(MONEY)
        )
        .where(F.abs("difference") >= 1)
        .select(
            "booking_id", "total_amount", "item_total", "expected_total", "difference"
        )
    )
