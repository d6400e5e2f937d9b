"""Expressions for percentages, rounding and number formatting."""


def is_finite(value: str) -> str:
    """Check that the value is not null, NaN or infinite."""
    return f"coalesce(abs({value}) < double('Infinity'), false)"


def percent(numerator: str, denominator: str) -> str:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0.

    Uses a single division, so counts whose percentage is a short decimal produce exactly that
    decimal, and later rounding or comparison is exact too.
    """
    return f"try_divide(100D * ({numerator}), {denominator})"


def round_half_even(value: str, decimals: int) -> str:
    """Round half to even, ignoring floating-point noise that depends on summation order."""
    return f"bround(bround({value}, {decimals + 9}), {decimals})"


def sampling_variance(n_correct: str, n: str) -> str:
    """Return the sampling variance of an accuracy (as a fraction) measured on ``n`` examples."""
    return f"(({n_correct} / {n}) * (1 - {n_correct} / {n}) / {n})"


def margin_of_error_points(variance: str) -> str:
    """Return the half-width of the normal 95% confidence interval, in percentage points."""
    return f"(196 * sqrt({variance}))"


def format_percent(value: str) -> str:
    """Format a percentage like ``71.50%``, preserving nulls."""
    return f"nvl2({value}, format_string('%.2f%%', {value}), NULL)"


def format_points(value: str) -> str:
    """Format a difference like ``-1.10 pts``, always signed and never ``-0.00``; preserves nulls."""
    return f"nvl2({value}, format_string('%+.2f pts', bround({value}, 2)), NULL)"
