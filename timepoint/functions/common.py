"""Small helpers for writing column expressions."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def first_match(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a ``CASE WHEN`` expression from ``(condition, value)`` pairs, evaluated in order."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def nested_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Build a possibly nested array or map literal from JSON, avoiding one JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
