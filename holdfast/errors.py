"""Exceptions with actionable messages for users running the jobs."""


class HoldfastError(Exception):
    """Base class of the errors raised by this package."""


class MissingInputError(HoldfastError, FileNotFoundError):
    """An input table, a saved model or the output of an upstream job does not exist."""


class SchemaError(HoldfastError, ValueError):
    """A required column is missing from a table or has the wrong type."""


class UnusableDataError(HoldfastError, ValueError):
    """The data is well-formed but unsuitable for the job, such as an empty training set."""
