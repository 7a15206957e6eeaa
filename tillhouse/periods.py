"""Date ranges and date filters. Jobs run and tables are overwritten at daily granularity."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, expr, lit, sequence, to_date


@dataclass(frozen=True)
class Period(Collection[date]):
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"a period cannot end ({self.last}) before it starts ({self.first})"
            )

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(days=offset) for offset in range(len(self)))

    def __contains__(self, day: object) -> bool:
        return isinstance(day, date) and self.first <= day <= self.last

    def calendar(self, spark: SparkSession, column: str) -> DataFrame:
        """Return one row per day, with the date in ``column``."""
        offsets = spark.range(len(self), numPartitions=1)
        return offsets.select(
            date_add(lit(self.first), col("id").cast("int")).alias(column)
        )


REPORTING_PERIOD = Period(date(2022, 6, 1), date(2022, 12, 31))
ALL_TIME = Period(date.min, date.max)


def is_on_days(column: str, days: Collection[date]) -> Column:
    """Build a predicate that checks whether a date or timestamp column falls on one of ``days``.

    The predicate always includes a simple range, which Spark uses for partition pruning or Parquet filter pushdown.
    """
    sorted_days = (
        [days.first, days.last] if isinstance(days, Period) else sorted(set(days))
    )
    if not sorted_days:
        return lit(False)
    date_expr = f"CAST(`{column}` AS DATE)"
    predicate = (
        f"{date_expr} BETWEEN DATE '{sorted_days[0]}' AND DATE '{sorted_days[-1]}'"
    )
    if not isinstance(days, Period) and len(sorted_days) < len(
        Period(sorted_days[0], sorted_days[-1])
    ):
        date_literals = ", ".join(f"DATE '{day}'" for day in sorted_days)
        predicate += f" AND {date_expr} IN ({date_literals})"
    return expr(predicate)


def collect_distinct_days(df: DataFrame, column: str) -> list[date]:
    """Collect the distinct dates of a date or timestamp column into a sorted list."""
    days = df.select(to_date(column).alias("day")).dropna().distinct()
    return sorted(row.day for row in days.collect())


def build_date_spine(df: DataFrame, column: str) -> DataFrame:
    """Return one row per day from the earliest to the latest date in ``column``, including missing dates."""
    date_range = df.agg(sequence(F.min(column), F.max(column)).alias("days"))
    return date_range.select(explode("days").alias(column))
