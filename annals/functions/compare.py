"""Null-safe comparison and ordering: null equals only null, NaN equals NaN, 0.0 equals -0.0."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import expr


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_not_null(*columns: str) -> Column:
    """Return whether all the columns are non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def same(left: str, right: str, fields: Sequence[str]) -> Column:
    """Return whether two struct columns are equal on all ``fields``. The result is never null."""
    return expr(
        " AND ".join(f"`{left}`.`{name}` <=> `{right}`.`{name}`" for name in fields)
    )


def any_field_differs(left: str, right: str, fields: Sequence[str]) -> Column:
    """Return whether two struct columns differ on any of ``fields``. The result is never null."""
    return ~same(left, right, fields)


def nulls_last(columns: Sequence[str]) -> Column:
    """Build a struct sort key that orders by ``columns`` ascending, with nulls last.

    The struct exposes each value under its column name, so ``min`` and ``max`` of the struct
    select a whole row.
    """
    fields = ", ".join(
        f"`{name}` IS NULL AS `{name}_is_null`, `{name}`" for name in columns
    )
    return expr(f"struct({fields})")
