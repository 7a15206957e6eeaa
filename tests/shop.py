"""A small sample shop dataset whose expected mart metrics were calculated by hand."""

from datetime import date
from functools import partial

from tests.support import cart, click, create_df, order
from tillhouse.plans.setup import set_up
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import CLICKS, CUSTOMERS, PRODUCTS, TRANSACTIONS

FULL_DAY, DAY_WITHOUT_CLICKS, DAY_WITHOUT_ORDERS, QUIET_DAY = (
    date(2022, 6, day) for day in (1, 2, 3, 4)
)

SAMPLE_ROWS = {
    PRODUCTS: [
        {"id": 10, "productdisplayname": "Boot", "mastercategory": "Shoes"},
        {"id": 20, "productdisplayname": "Cap", "mastercategory": "Extras"},
    ],
    CUSTOMERS: [
        {"customer_id": 1, "gender": "F", "device_type": "Android"},
        {"customer_id": 2, "gender": "M", "device_type": "iOS"},
        {"customer_id": 3, "gender": "F", "device_type": "iOS"},
    ],
    TRANSACTIONS: [
        order(
            1,
            "2022-06-01 00:00",
            product_metadata=cart((10, 2, 100), (20, 1, 50)),
            total_amount=260,
        ),
        order(2, "2022-06-01 12:00", payment_status="Failed", total_amount=105),
        order(
            3,
            "2022-06-01 23:59:59.999999",
            customer_id=2,
            product_metadata=cart((99, 3, 10), (10, 1, 90), (10, 1, 100)),
            total_amount=200,
        ),
        order(
            4, "2022-06-01 08:00", customer_id=3, product_metadata="[]", total_amount=7
        ),
        order(
            5,
            "2022-06-01 09:00",
            customer_id=3,
            payment_status="Pending",
            total_amount=50,
        ),
        order(6, "2022-06-02 00:00", customer_id=2),
        order(7, "2022-06-04 10:00"),
    ],
    CLICKS: [
        click(1, 1, "2022-06-01 10:00", "HOME", traffic_source="MOBILE"),
        click(2, 1, "2022-06-01 10:01", "CART", traffic_source="MOBILE"),
        click(3, 2, "2022-06-01 11:00", "HOME", traffic_source="MOBILE"),
        click(4, 3, "2022-06-01 12:00", "SEARCH", traffic_source=None),
        click(5, 4, "2022-06-01 13:00", "SEARCH", traffic_source="Unknown"),
        click(6, None, "2022-06-01 14:00", None),
        click(7, 5, "2022-06-03 10:00"),
        click(8, 6, "2022-06-04 10:00"),
    ],
}


def populate_warehouse(warehouse: Warehouse) -> Warehouse:
    """Initialize the warehouse and load the sample rows."""
    set_up(warehouse)
    spark = warehouse.spark
    run_concurrently(
        spark,
        [
            partial(warehouse[table].append, create_df(spark, table, rows))
            for table, rows in SAMPLE_ROWS.items()
        ],
    )
    return warehouse
