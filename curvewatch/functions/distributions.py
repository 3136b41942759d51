"""Gamma distribution quantiles, which Spark does not provide."""

import math
from functools import cache
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import element_at, expr, lit, sqrt, when

_LOOKUP_TABLE_SIZE = 200


def gamma_quantile(shape: Column, share: float) -> Column:
    """Return the quantile at probability ``share`` of a gamma distribution with rate 1 and positive integer shape.

    Small shapes use a lookup table. Larger ones use the Cornish-Fisher expansion, accurate to ten digits there.
    """
    z = NormalDist().inv_cdf(share)
    coefficients = (
        1,
        z,
        (z**2 - 1) / 3,
        (z**3 - 7 * z) / 36,
        -(3 * z**4 + 7 * z**2 - 16) / 810,
        (9 * z**5 + 256 * z**3 - 433 * z) / 38_880,
        (12 * z**6 - 243 * z**4 - 923 * z**2 + 1_472) / 204_120,
        -(3_753 * z**7 + 4_353 * z**5 - 289_517 * z**3 - 289_717 * z) / 146_966_400,
    )
    series = lit(0.0)
    for coefficient in reversed(coefficients):
        series = series / sqrt(shape) + coefficient
    lookup = expr(
        f"array({', '.join(f'{value!r}D' for value in _compute_small_shape_quantiles(share))})"
    )
    return when(
        shape <= _LOOKUP_TABLE_SIZE, element_at(lookup, shape.cast("int"))
    ).otherwise(shape * series)


@cache
def _compute_small_shape_quantiles(share: float) -> list[float]:
    """Compute the quantile lookup table by bisection, using P(Gamma(n, 1) > x) = P(Poisson(x) < n)."""
    counts = np.arange(_LOOKUP_TABLE_SIZE)
    log_factorials = np.array([math.lgamma(count + 1) for count in counts])
    low = np.zeros(_LOOKUP_TABLE_SIZE)
    high = np.full(_LOOKUP_TABLE_SIZE, 4.0 * _LOOKUP_TABLE_SIZE)
    for _ in range(70):
        mid = (low + high) / 2
        poisson_pmf = np.exp(
            np.outer(np.log(mid), counts) - mid[:, None] - log_factorials
        )
        too_low = np.tril(poisson_pmf).sum(axis=1) > 1 - share
        low = np.where(too_low, mid, low)
        high = np.where(too_low, high, mid)
    return high.tolist()
