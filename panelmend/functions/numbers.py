"""Parse numbers from dirty text. Unparseable values become null instead of raising an error or producing NaN."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nanvl, replace, signum, when

# Accepted number formats. Spark's cast is more permissive: it also accepts "12d", "0x1p3" and "Infinity".
DECIMAL_PATTERN = r"^ *+[-+]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)? *+\z"
INTEGER_PATTERN = r"^ *+[-+]?[0-9]++ *+\z"
PLAIN_DECIMAL_PATTERN = r"^[-+]?(?:[0-9]*+\.)?[0-9]++\z"

_BIGINT_UPPER_BOUND = float(2**63)


def mask_non_finite(value: Column) -> Column:
    """Replace NaN and infinities with null, and normalize -0.0 to 0.0 so equal numbers always group together."""
    # x - x is 0 or NaN. Unlike `when`, plain arithmetic lets Spark evaluate an expensive `value` only once.
    return nanvl(value + (value - value), lit(None))


def parse_number(text: Column, spelling: str = DECIMAL_PATTERN) -> Column:
    """Parse text matching the `spelling` regex as a finite double; otherwise return null."""
    return mask_non_finite(when(text.rlike(spelling), text).cast("double"))


def parse_noisy_number(text: Column, spelling: str = DECIMAL_PATTERN) -> Column:
    """Remove underscores, then apply `parse_number`: "28_" becomes 28 and "__9999__" becomes 9999."""
    return parse_number(replace(text, lit("_")), spelling)


def mask_range(
    value: Column, lowest: float = float("-inf"), highest: float = float("inf")
) -> Column:
    """Replace values outside the inclusive range with null."""
    return when(value.between(lowest, highest), value)


def truncate(value: Column) -> Column:
    """Truncate a double toward zero to a bigint, returning null on overflow."""
    return when(
        (value >= -_BIGINT_UPPER_BOUND) & (value < _BIGINT_UPPER_BOUND),
        value.cast("bigint"),
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide safely: return 0 for a zero numerator, otherwise signed infinity for a zero denominator."""
    return (
        when(numerator == 0, 0.0)
        .when(denominator != 0, numerator / denominator)
        .otherwise(signum(numerator) * float("inf"))
    )


def mean_without_overflow(value: Column, mean_fn: Callable[[Column], Column]) -> Column:
    """Compute the mean with `mean_fn`, rescaling the values if their sum overflows a double."""
    return coalesce(
        mask_non_finite(mean_fn(value)),
        mean_fn(value / _BIGINT_UPPER_BOUND) * _BIGINT_UPPER_BOUND,
    )
