"""Helpers for escaping column names and handling missing values."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, nanvl
from pyspark.sql.types import DoubleType, FloatType, StructField


def named(name: str) -> Column:
    """Reference a column by its exact name, which may contain dots, spaces or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def nan_as_null(field: StructField) -> Column:
    """Replace NaN with null in floating-point fields, so that aggregates skip it instead of propagating it."""
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return nanvl(named(field.name), lit(None))
    return named(field.name)


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true where all the given columns are non-null."""
    return reduce(
        operator.and_, (named(name).isNotNull() for name in columns), lit(True)
    )
