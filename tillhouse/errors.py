"""Exceptions raised when a job cannot proceed because of missing or invalid input."""

from collections.abc import Iterable


class TillhouseError(Exception):
    """Base class for all Tillhouse exceptions."""


class MissingInputError(TillhouseError):
    """Required files or tables are missing. ``names`` lists all of them."""

    def __init__(self, kind: str, names: Iterable[str]):
        self.names = sorted(names)
        super().__init__(f"missing {kind}: {', '.join(self.names)}")


class BadHeaderError(TillhouseError):
    """Input files have a missing or unexpected header. ``names`` lists all of them."""

    def __init__(self, names: Iterable[str]):
        self.names = sorted(names)
        super().__init__(f"missing or wrong header: {', '.join(self.names)}")


class NoDataError(TillhouseError):
    """A day cannot be processed because its orders or its clicks have not arrived."""


class DirtyDataError(TillhouseError):
    """A job in strict mode found rows that it would otherwise reject or repair."""


class RefreshError(TillhouseError):
    """At least one day of a mart could not be rebuilt."""
