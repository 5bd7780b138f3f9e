"""Chi-square distribution functions used to derive thresholds."""

from math import exp, lgamma, log


def cdf(x: float, degrees_of_freedom: int) -> float:
    """Compute the cumulative probability at `x` using the series expansion of the lower incomplete gamma function."""
    if x <= 0:
        return 0.0
    shape, half_x = degrees_of_freedom / 2, x / 2
    term = total = exp(shape * log(half_x) - half_x - lgamma(shape + 1))
    while term > 1e-17 * total:
        shape += 1
        term *= half_x / shape
        total += term
    return min(total, 1.0)


def quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the inverse CDF at `probability` by bisection."""
    if not 0 < probability < 1:
        raise ValueError(
            f"a probability must lie strictly between 0 and 1, not {probability}"
        )
    low, high = 0.0, 2.0 * degrees_of_freedom + 100
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if cdf(mid, degrees_of_freedom) < probability else (low, mid)
        )
    return high
