"""Exceptions that abort a job."""


class MissingInputError(FileNotFoundError):
    """A required table, file or saved run does not exist."""


class SchemaError(ValueError):
    """An input is missing a declared column or has a column of the wrong type."""


class ConcurrentWriteError(RuntimeError):
    """Another job modified a table between this job's read and its commit."""


class IncompleteCopyError(RuntimeError):
    """The data read back from a copy does not match the source."""


class CorruptOutputError(RuntimeError):
    """Output files no longer match the data that was published."""
