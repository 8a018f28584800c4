"""Row-wise expressions over multiple columns."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(columns: Iterable[str]) -> Column:
    """Return whether all of the columns are non-null."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in columns))


def any_of(conditions: Iterable[Column]) -> Column:
    """Return whether at least one of the conditions is true."""
    return reduce(operator.or_, conditions)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, columns)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true, treating null as false."""
    return sum_columns(F.when(condition, 1).otherwise(0) for condition in conditions)


def make_struct(**fields: object) -> Column:
    """Build a struct with the given field names; non-column values become literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def complex_literal(value: object, data_type: str) -> Column:
    """Build an array, map or struct literal. It is sent to Spark as one JSON string to avoid a call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def explode_structs(structs: Iterable[Column]) -> Column:
    """Explode the structs into one row each, with their fields as columns."""
    return F.inline(F.array(*structs))


def explode_non_null_structs(structs: Iterable[Column]) -> Column:
    """Explode the non-null structs into one row each, with their fields as columns."""
    return F.inline(F.array_compact(F.array(*structs)))
