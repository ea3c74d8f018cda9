"""Exceptions that callers can handle. Invalid rows never raise: they are flagged or quarantined."""


class TouchlineError(Exception):
    """Base class for all Touchline errors."""


class InputError(TouchlineError, ValueError):
    """An argument, setting or input structure is invalid for the job."""


class EmptyRunError(TouchlineError):
    """No team in the run produced a table, so there is nothing to publish."""


class RowCountMismatchError(TouchlineError):
    """An output was not published because its row count does not match its status list."""


class ConvergenceError(TouchlineError):
    """An iterative job reached its iteration limit before converging."""
