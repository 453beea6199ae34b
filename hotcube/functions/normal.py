"""Standard normal upper tail as a JVM-side column expression.

Spark has no ``erf``/``erfc``, and ``1 - cdf`` loses every digit once the tail
drops below machine epsilon (|z| > 8.3). The tail is therefore computed
directly, in two regimes:

* ``a < 3``: ``Q(a) = 1/2 - phi(a) * a * (1 + a^2/3 * (1 + a^2/5 * (...)))``,
  the Taylor series of the normal integral, nested Horner-style.
* ``a >= 3``: ``Q(a) = phi(a) / (a + 1/(a + 2/(a + 3/(a + ...))))``, the
  Laplace continued fraction.

With 30 series terms and 40 fraction levels the relative error against
``math.erfc`` stays below 3e-13 for every ``a`` where ``Q(a)`` is a normal
double. Both branches are plain arithmetic, so the whole expression stays
inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SERIES_TERMS = 30
FRACTION_LEVELS = 40
SWITCH_AT = 3.0
_INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)


def normal_density(a: Column) -> Column:
    """phi(a), the standard normal density."""
    return F.exp(-(a * a) / F.lit(2.0)) * F.lit(_INV_SQRT_2PI)


def _series(a: Column) -> Column:
    a2 = a * a
    acc: Column = F.lit(1.0)
    for j in range(SERIES_TERMS, 0, -1):
        acc = F.lit(1.0) + a2 / F.lit(float(2 * j + 1)) * acc
    return F.lit(0.5) - normal_density(a) * a * acc


def _fraction(a: Column) -> Column:
    acc: Column = a
    for k in range(FRACTION_LEVELS, 0, -1):
        acc = a + F.lit(float(k)) / acc
    return normal_density(a) / acc


def upper_tail(z: Column) -> Column:
    """One-tailed p-value ``1 - Phi(|z|)``, in [0, 0.5]; NULL stays NULL."""
    a = F.abs(z.cast("double"))
    return F.when(a < F.lit(SWITCH_AT), _series(a)).otherwise(_fraction(a))


def upper_tail_py(z: float) -> float:
    """Reference value of the same tail for tests and small driver-side use."""
    return 0.5 * math.erfc(abs(z) / math.sqrt(2.0))


def critical_z(alpha: float) -> float:
    """The |z| above which the one-tailed p-value drops below ``alpha``.

    The tail is strictly decreasing, so ``p < alpha`` is the same test as
    ``|z| > critical_z(alpha)``; comparing z keeps the filter a single
    comparison instead of the whole tail expression. Found by bisection on
    ``math.erfc`` to the last bit.
    """
    if not 0.0 < alpha:
        raise ValueError(f"alpha must be positive, got {alpha}")
    if alpha >= 0.5:
        return 0.0
    lo, hi = 0.0, 40.0
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if mid in (lo, hi):
            break
        if upper_tail_py(mid) < alpha:
            hi = mid
        else:
            lo = mid
    return lo

