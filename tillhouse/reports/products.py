"""Product sales reports. Paid line items are aggregated per product before joining the catalogue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    col,
    desc,
    grouping_id,
    lit,
    struct,
    try_divide,
    when,
)

from tillhouse.functions.clock import month_start
from tillhouse.functions.measures import is_paid, total
from tillhouse.marts.daily import product_attributes
from tillhouse.marts.line_items import paid_items, explode_items
from tillhouse.operators.ordering import (
    with_running_totals,
    get_top_rows,
    get_top_rows_per_group,
)
from tillhouse.scratch import materialize
from tillhouse.tables import MONEY

CATEGORY_LEVELS = ("category", "sub_category", "article_type")

# A product qualifies for a class if higher-ranked products account for less than this percentage of revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def category_performance(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up units and revenue over the category hierarchy, from ``depth`` 0 (grand total) to 3."""
    sales = (
        explode_items(orders.where(is_paid()))
        .groupBy("product_id")
        .agg(*_units_and_revenue())
    )
    depth = len(CATEGORY_LEVELS) - bit_count(grouping_id())
    return (
        sales.join(product_attributes(products), "product_id", "left")
        .rollup(*CATEGORY_LEVELS)
        .agg(
            depth.alias("depth"),
            F.sum("total_quantity").alias("total_quantity"),
            F.sum("total_revenue").alias("total_revenue"),
        )
        .select("depth", *CATEGORY_LEVELS, "total_quantity", "total_revenue")
    )


def top_products(orders: DataFrame, products: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top products by revenue, including any that are missing from the catalogue."""
    sales = paid_items(orders).groupBy("product_id").agg(*_units_and_revenue())
    enriched = sales.join(product_attributes(products), "product_id", "left")
    ranked = get_top_rows(
        enriched, [desc("total_revenue"), asc("product_id")], top_n, "product_rank"
    )
    return ranked.select(
        "product_rank", "product_id", "product_name", "total_quantity", "total_revenue"
    )


def monthly_category_leaders(
    orders: DataFrame, products: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the top products by revenue per month and category, with their share of the group's revenue."""
    monthly = (
        paid_items(orders.where(col("created_at").isNotNull()))
        .groupBy(month_start("created_at").alias("sales_month"), "product_id")
        .agg(total("amount").cast(MONEY).alias("revenue"))
        .join(product_attributes(products), "product_id", "left")
    )
    # Use a struct as the join key so that rows with a null category still match in the join below.
    sales = materialize(
        monthly.select(
            struct("sales_month", "category").alias("league"), "product_id", "revenue"
        )
    )
    ranked = get_top_rows_per_group(
        sales, ["league"], [desc("revenue"), "product_id"], top_n, "product_rank"
    )
    group_totals = sales.groupBy("league").agg(
        F.sum("revenue").cast("double").alias("league_revenue")
    )
    share = try_divide(col("revenue").cast("double"), "league_revenue").alias(
        "revenue_share"
    )
    return ranked.join(group_totals, "league").select(
        "league.*", "product_rank", "product_id", "revenue", share
    )


def abc_classes(orders: DataFrame) -> DataFrame:
    """Rank products with positive revenue and classify them as A, B or C by cumulative revenue share."""
    sales = (
        paid_items(orders)
        .groupBy("product_id")
        .agg(F.sum("amount").cast(MONEY).alias("revenue"))
    )
    ranked = with_running_totals(
        sales.where(col("revenue") > 0),
        order=[desc("revenue"), asc("product_id")],
        amounts={"products": lit(1), "revenue": col("revenue")},
    )
    revenue_before = col("revenue_before")
    total_revenue = col("revenue_overall")
    abc_class = (
        when(revenue_before * 100 < total_revenue * CLASS_A_PERCENT, "A")
        .when(revenue_before * 100 < total_revenue * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        (col("products_before") + 1).alias("product_rank"),
        "revenue",
        (
            (revenue_before + col("revenue")).cast("double")
            / total_revenue.cast("double")
        ).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def _units_and_revenue() -> list[Column]:
    return [
        total("quantity").alias("total_quantity"),
        total("amount").cast(MONEY).alias("total_revenue"),
    ]
