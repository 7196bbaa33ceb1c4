"""Column expressions for cleaning text, dates and numbers. All of them run inside the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import col

type ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column
