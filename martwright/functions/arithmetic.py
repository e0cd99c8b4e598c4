"""Ratios, exact monetary arithmetic and statistics that return null when undefined."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

MONEY_TOTAL = "decimal(38, 9)"
# One less digit of precision than MONEY_TOTAL, so Spark can add without reducing the scale.
_MONEY_OPERAND = "decimal(37, 9)"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if either operand is null or the denominator is 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def exact_sum(amount: Column | str, other: Column | str) -> Column:
    """Add `amount` and `other`, preserving all nine decimal places."""
    return _to_column(amount).cast(_MONEY_OPERAND) + _to_column(other).cast(
        _MONEY_OPERAND
    )


def exact_difference(amount: Column | str, other: Column | str) -> Column:
    """Subtract `other` from `amount`, preserving all nine decimal places."""
    return _to_column(amount).cast(_MONEY_OPERAND) - _to_column(other).cast(
        _MONEY_OPERAND
    )


def growth_rate(current: Column | str, previous: Column | str) -> Column:
    """Return the change from `previous` to `current` as a fraction of `previous`."""
    return safe_divide(exact_difference(current, previous), previous)


def amount_or_zero(amount: Column | str) -> Column:
    """Replace a null monetary total with 0."""
    return F.coalesce(amount, F.lit(0).cast(MONEY_TOTAL))


def count_or_zero(count: Column | str) -> Column:
    """Replace a null count with 0."""
    return F.coalesce(count, F.lit(0).cast("bigint"))


def round_for_comparison(mean: Column | str) -> Column:
    """Round a mean to nine decimal places so that summation order cannot affect comparisons."""
    return F.round(mean, 9)


def correlation(x: str, y: str, window: WindowSpec | None = None) -> Column:
    """Compute the Pearson correlation of two columns per group or over `window`.

    Returns null if either column is constant. The columns must be null in the same rows.
    """
    stddev_product = _apply_window(F.stddev_pop(x), window) * _apply_window(
        F.stddev_pop(y), window
    )
    pearson = F.try_divide(_apply_window(F.covar_pop(x, y), window), stddev_product)
    is_defined = _has_variance(x, window) & _has_variance(y, window)
    return F.when(is_defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), pearson)))


def slope(x: str, y: str) -> Column:
    """Compute the least-squares slope of `y` on `x` per group, or null if `x` is constant."""
    return F.when(_has_variance(x), F.try_divide(F.covar_pop(x, y), F.var_pop(x)))


def _has_variance(column: str, window: WindowSpec | None = None) -> Column:
    """Check whether the values differ by more than floating-point noise."""
    return (
        round_for_comparison(
            _apply_window(F.max(column), window) - _apply_window(F.min(column), window)
        )
        > 0
    )


def _apply_window(aggregate: Column, window: WindowSpec | None) -> Column:
    return aggregate if window is None else aggregate.over(window)
