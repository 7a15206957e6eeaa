"""Business constants, predicates and aggregates shared by marts and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, lit, try_divide, when

from tillhouse.tables import MONEY

# Payment statuses and placeholder labels. These must match the shop's systems and dashboards exactly.
SUCCESS = "Success"
FAILED = "Failed"
NO_PROMO = "No_Promo"
NO_PAYLOAD = "No_Choice"
UNKNOWN_SOURCE = "Unknown"


def is_paid() -> Column:
    """Check whether the order's payment succeeded. The match is case- and whitespace-sensitive."""
    return col("payment_status").eqNullSafe(SUCCESS)


def is_failed() -> Column:
    """Check whether the order's payment failed."""
    return col("payment_status").eqNullSafe(FAILED)


def is_event(name: str) -> Column:
    """Check whether the click's event name is exactly ``name``."""
    return col("event_name").eqNullSafe(name)


def source_label() -> Column:
    """Return the click's traffic source, treating null the same as the literal ``Unknown`` source."""
    return coalesce("traffic_source", lit(UNKNOWN_SOURCE))


def total(values: Column | str, where: Column | None = None) -> Column:
    """Sum the non-null values, optionally filtered by ``where``. Returns 0 if there are none."""
    values = col(values) if isinstance(values, str) else values
    return coalesce(F.sum(values if where is None else when(where, values)), lit(0))


def array_total(amounts: Column) -> Column:
    """Return the exact sum of an array of amounts, skipping nulls."""
    zero = lit(0).cast(MONEY)
    return aggregate(
        amounts, zero, lambda acc, amount: (acc + coalesce(amount, zero)).cast(MONEY)
    )


def mean_to_cents(integer_sum: Column, count: Column) -> Column:
    """Compute the mean from an integer sum and a count, rounded half away from zero to two decimal places.

    ``avg`` would use a double or a low-scale decimal, which could round to the wrong cent.
    """
    return F.round(try_divide(integer_sum.cast("decimal(20,0)"), count), 2).cast(
        "decimal(18,2)"
    )
