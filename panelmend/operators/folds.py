"""Ordered per-entity aggregates (folds) that can be merged from the partial aggregates of consecutive slices."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    when,
)

from panelmend.operators.slices import POSITION_COLUMN


@dataclass(frozen=True)
class FoldKind:
    """The functions that define a mergeable ordered aggregate.

    over_rows: aggregate ordered rows.
    summary: compute the partial aggregate of one slice.
    over_summaries: merge partial aggregates.
    join: combine the result of the preceding slices with that of the current slice.
    """

    over_rows: Callable[[Column], Column]
    summary: Callable[[Column], Column]
    over_summaries: Callable[[Column], Column]
    join: Callable[[Column, Column], Column]

    def so_far(self, value: Column) -> "Fold":
        """Return a running aggregate over the entity's rows up to and including the current row."""
        return Fold(self, value, is_running=True)

    def overall(self, value: Column) -> "Fold":
        """Return an aggregate over all of the entity's rows."""
        return Fold(self, value, is_running=False)


class Fold(NamedTuple):
    kind: FoldKind
    value: Column
    is_running: bool


def _position_if_not_null(value: Column) -> Column:
    return when(value.isNotNull(), col(POSITION_COLUMN))


COUNT = FoldKind(
    count,
    count,
    F.sum,
    lambda preceding, current: coalesce(preceding, lit(0)) + current,
)
MAX_VALUE = FoldKind(F.max, F.max, F.max, greatest)
FIRST_VALUE = FoldKind(
    over_rows=lambda value: first(value, ignorenulls=True),
    summary=lambda value: min_by(value, _position_if_not_null(value)),
    over_summaries=lambda value: first(value, ignorenulls=True),
    join=coalesce,
)
LAST_VALUE = FoldKind(
    over_rows=lambda value: last(value, ignorenulls=True),
    summary=lambda value: max_by(value, _position_if_not_null(value)),
    over_summaries=lambda value: last(value, ignorenulls=True),
    join=lambda preceding, current: coalesce(current, preceding),
)
