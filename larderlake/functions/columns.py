"""Small helpers for writing column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def empty_to_null(col: ColumnOrName) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return F.nullif(col, F.lit(""))


def clamp(col: ColumnOrName, lower_bound: float, upper_bound: float) -> Column:
    return F.least(F.greatest(col, F.lit(lower_bound)), F.lit(upper_bound))


def has_status(*statuses: str) -> Column:
    """Return whether ``status`` exactly matches one of ``statuses``; null for a null status."""
    return F.col("status").isin(*statuses)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def first_matching_label(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true, or ``otherwise`` if none match."""
    (label, condition), *rest = rules.items()
    case_expr = F.when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def all_matching_labels(rules: Mapping[str, Column]) -> Column:
    """Return an array of every label whose condition is true."""
    return F.array_compact(
        F.array(*(F.when(cond, label) for label, cond in rules.items()))
    )
