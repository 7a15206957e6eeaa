"""Test that the star schema preserves all sales and surrogate keys across product catalogue changes."""

import pytest

from tests.support import (
    assert_same_rows,
    create_df,
    collect_rows,
    run_sql,
    collect_sorted_tuples,
)
from tillhouse.errors import DirtyDataError
from tillhouse.marts import queries, star
from tillhouse.specs import load_sql_spec
from tillhouse.tables import PRODUCTS


def test_joined_star_schema_matches_item_facts(spark, snapshot):
    sales = collect_rows(queries.sales_star_schema(spark, snapshot))

    for dimension in star.DIMENSIONS:
        pairs = {(row.pop(dimension.key), row[dimension.natural]) for row in sales}
        assert (
            len(pairs)
            == len({surrogate for surrogate, _ in pairs} - {None})
            == len({natural for _, natural in pairs})
        )
    assert_same_rows(sales, run_sql(snapshot, load_sql_spec("marts/described_sales")))


def test_upsert_updates_inferred_members_and_retains_deleted_products(spark, shop):
    dim_table = shop[star.DIM_PRODUCT.table]
    fact_table = shop[star.SALES_FACT]
    star.build_star_schema(shop)
    fact_files = fact_table.read().inputFiles()
    assert collect_sorted_tuples(dim_table.read())[-1] == (3, 99, None, None)

    products_df = create_df(
        spark,
        PRODUCTS,
        [{"id": 99, "productdisplayname": "Late"}, {"id": 10}, {"id": 5}],
    )
    star.upsert_product_dimension(shop, products_df)
    dim_files = dim_table.read().inputFiles()
    star.upsert_product_dimension(shop, products_df)

    assert collect_sorted_tuples(
        dim_table.read(), "product_key", "product_id", "product_name"
    ) == [
        (0, None, None),
        (1, 10, None),
        (2, 20, "Cap"),
        (3, 99, "Late"),
        (4, 5, None),
    ]
    assert (fact_table.read().inputFiles(), dim_table.read().inputFiles()) == (
        fact_files,
        dim_files,
    )

    dim_table.append(create_df(spark, dim_table.table, [{"product_key": 2}]))
    with pytest.raises(DirtyDataError, match="product_key"):
        star.validate_star_schema(shop)
