"""Column expressions for text, numbers, seasons and agronomy. All of them run inside the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def as_non_nullable(value: ColumnOrName, placeholder: str) -> Column:
    """Mark a column as non-nullable after its nulls were filtered out. The SQL ``placeholder`` is never returned.

    Otherwise every downstream join on the column would push a null check down to the scan,
    duplicating the parsing expressions that produce the column.
    """
    return F.coalesce(value, F.expr(placeholder))
