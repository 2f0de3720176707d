"""Order-independent statistics that a panel can compute per entity. All are exact and ignore nulls."""

from enum import Enum
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, when

from panelmend.operators.slices import POSITION_COLUMN


class Stat(Enum):
    """A kind of statistic. The modes of a column are all its distinct values that tie for most frequent."""

    COUNT = "count"
    MIN = "min"
    MAX = "max"
    PLACE_OF_MIN = "place_of_min"
    MEDIAN = "median"
    MAD = "mad"
    SMALLEST_MODE = "smallest_mode"
    ONLY_MODE = "only_mode"
    MEAN_OF_MODES = "mean_of_modes"
    MEDIAN_OF_MODES = "median_of_modes"

    def of(self, column: str) -> "Statistic":
        return Statistic(self, column)


class Statistic(NamedTuple):
    """A statistic of a single column. A panel adds it to each of the entity's rows as the column `name`.

    The median of an even number of values is the mean of the middle two. MAD is the unscaled median absolute
    deviation, and is always computed together with the median. ONLY_MODE is null when several modes tie.
    """

    kind: Stat
    column: str

    @property
    def name(self) -> str:
        return f"_{self.kind.value}_{self.column}"

    @property
    def value(self) -> Column:
        return col(self.name)


def _position_of_min(column: str) -> Column:
    return min_by(
        POSITION_COLUMN, when(col(column).isNotNull(), struct(column, POSITION_COLUMN))
    )


# Statistics that Spark merges from fixed-size partial aggregates, regardless of the size of the entity.
MERGEABLE_AGGREGATES = {
    Stat.COUNT: count,
    Stat.MIN: F.min,
    Stat.MAX: F.max,
    Stat.PLACE_OF_MIN: _position_of_min,
}
