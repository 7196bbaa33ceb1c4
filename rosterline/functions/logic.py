"""Helpers for combining any number of boolean conditions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import lit

from rosterline.functions import ColumnOrName, as_column


def all_of(conditions: Iterable[ColumnOrName]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(operator.and_, map(as_column, conditions), lit(True))


def any_of(conditions: Iterable[ColumnOrName]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(operator.or_, map(as_column, conditions), lit(False))
