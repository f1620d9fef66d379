"""Helpers for column references, sort keys and null handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def nulls_last(*columns: ColumnOrName) -> list[ColumnOrName]:
    """Return ascending sort keys that put nulls last.

    Unlike ``asc_nulls_last``, these are ordinary expressions, so they can also be used in a struct
    to select a row deterministically with ``min`` or ``max``.
    """
    return [key for column in columns for key in (isnull(column), column)]


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with 0 in an integer column, such as a count or a number of minutes."""
    return coalesce(value, lit(0))


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum an integer column over the rows that match ``condition``, defaulting to 0."""
    return coalesce_zero(F.sum(when(condition, as_column(value))))
