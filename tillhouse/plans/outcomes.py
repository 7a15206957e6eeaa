"""Refresh outcomes per mart and day."""

from collections import Counter
from collections.abc import Iterable
from datetime import date
from enum import StrEnum
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import RefreshError
from tillhouse.session import create_small_dataframe


class RefreshStatus(StrEnum):
    """Status of a day's refresh. Every status except ``BUILT`` leaves the existing rows unchanged."""

    BUILT = "built"
    NO_DATA = "no_data"
    REFUSED = "refused"
    FAILED = "failed"


class RefreshOutcome(NamedTuple):
    """Result for one mart and day. ``detail`` holds the data defects if ``REFUSED``, or the error if ``FAILED``."""

    mart: str
    mart_date: date
    status: RefreshStatus
    rows_written: int = 0
    detail: str | None = None


OUTCOME_COLUMNS = {
    "mart": "string",
    "mart_date": "date",
    "status": "string",
    "rows_written": "bigint",
    "detail": "string",
}


class RefreshReport:
    """The outcomes of one run, ordered by mart and day."""

    def __init__(self, outcomes: Iterable[RefreshOutcome]):
        self.outcomes = sorted(
            outcomes, key=lambda outcome: (outcome.mart, outcome.mart_date)
        )

    def __str__(self) -> str:
        counts = Counter((outcome.mart, outcome.status) for outcome in self.outcomes)
        return "\n".join(
            f"{mart}: {day_count} day(s) {status}"
            for (mart, status), day_count in sorted(counts.items())
        )

    @property
    def problems(self) -> list[RefreshOutcome]:
        """The outcomes for days that had data but were rejected by validation or failed."""
        return self.having(RefreshStatus.REFUSED, RefreshStatus.FAILED)

    @property
    def succeeded(self) -> bool:
        """Whether every mart was built for every day that had data."""
        return not self.problems

    def having(self, *statuses: RefreshStatus) -> list[RefreshOutcome]:
        """Return the outcomes with one of the given statuses."""
        return [outcome for outcome in self.outcomes if outcome.status in statuses]

    def raise_failures(self) -> Self:
        """Raise if any day failed. ``REFUSED`` indicates a data quality issue and does not count as a failure."""
        if failures := self.having(RefreshStatus.FAILED):
            first = failures[0]
            raise RefreshError(
                f"{len(failures)} day(s) failed; {first.mart} on {first.mart_date}: {first.detail}"
            )
        return self

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the outcomes as a DataFrame."""
        ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in OUTCOME_COLUMNS.items()
        )
        return create_small_dataframe(spark, self.outcomes, ddl)
