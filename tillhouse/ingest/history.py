"""Type 2 slowly changing dimension (SCD) for customer segmentation attributes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from tillhouse.scratch import materialize
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import BI, Table, by_shard

TRACKED_COLUMNS = ("gender", "device_type", "home_location")

# ``valid_from`` is inclusive and ``valid_to`` is exclusive. Null means unbounded on that side.
CUSTOMER_HISTORY = Table(
    BI,
    "customer_history",
    {
        "customer_id": "bigint",
        "version_no": "int",
        **dict.fromkeys(TRACKED_COLUMNS, "string"),
        "valid_from": "date",
        "valid_to": "date",
        "is_current": "boolean",
    },
    key=("customer_id", "version_no"),
    partitioning=by_shard("customer_id", 16),
)


def merge_history(
    warehouse: Warehouse, customers_df: DataFrame, effective: date | None
) -> None:
    """Add a version starting on ``effective`` for each new or changed customer, and expire the previous one.

    ``customers_df`` must have one typed row per customer. An ``effective`` of ``None`` is for the initial load
    and can only add customers. The merge is idempotent.
    """
    history_table = warehouse.take_over(CUSTOMER_HISTORY)
    incoming_df = customers_df.select(
        "customer_id", struct(*TRACKED_COLUMNS).alias("incoming")
    )
    joined_df = incoming_df.join(
        history_table.read().where("is_current"), "customer_id", "left"
    )
    is_existing = col("version_no").isNotNull()
    changes_df = materialize(
        joined_df.where(~is_existing | (struct(*TRACKED_COLUMNS) != col("incoming")))
    )

    effective_date = lit(effective).cast("date")
    if not changes_df.where(
        is_existing & (effective_date.isNull() | (effective_date < col("valid_from")))
    ).isEmpty():
        raise ValueError(
            f"changes effective {effective} would start before the versions that they replace"
        )

    expired_df = changes_df.where(is_existing).withColumns(
        {"valid_to": effective_date, "is_current": lit(False)}
    )
    new_versions_df = changes_df.withColumns(
        {
            **{name: col("incoming")[name] for name in TRACKED_COLUMNS},
            "version_no": coalesce("version_no", lit(0)) + 1,
            "valid_from": effective_date,
            "is_current": lit(True),
        }
    )
    history_table.upsert(expired_df.unionByName(new_versions_df))


def get_customers_as_of(history_df: DataFrame, as_of_date: date) -> DataFrame:
    """Return each customer's attributes on ``as_of_date``, for building that day's customer mart."""
    is_inactive = (col("valid_from") > as_of_date).eqNullSafe(True) | (
        col("valid_to") <= as_of_date
    ).eqNullSafe(True)
    return history_df.where(~is_inactive).select("customer_id", *TRACKED_COLUMNS)
