"""Column expressions for the p-values of the drift tests.

All of them run in the JVM.  The normal tail and the chi-square tail call
the commons-math3 special functions bundled with Spark through ``reflect``;
the Kolmogorov distribution is a short series evaluated with ``aggregate``.
They are applied to one row per (batch, column), never per data row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_ERF = "org.apache.commons.math3.special.Erf"
_GAMMA = "org.apache.commons.math3.special.Gamma"
# Terms of the Kolmogorov series; both forms below converge far faster.
_KS_TERMS = 100


def _reflect_double(cls: str, method: str, *args: Column) -> Column:
    return F.call_function("reflect", F.lit(cls), F.lit(method),
                           *[a.cast("double") for a in args]).cast("double")


def erfc(x: Column) -> Column:
    """Complementary error function."""
    return _reflect_double(_ERF, "erfc", x)


def normal_two_sided_p(z: Column) -> Column:
    """``2 * (1 - Phi(|z|))`` for a standard normal statistic ``z``."""
    return F.when(z.isNull(), F.lit(None).cast("double")).otherwise(
        erfc(F.abs(z) / F.lit(math.sqrt(2.0))))


def chi_square_upper_p(statistic: Column, dof: Column) -> Column:
    """Upper tail of the chi-square distribution, ``Q(dof / 2, statistic / 2)``.

    Infinite statistics give 0; zero degrees of freedom give 1.
    """
    return (F.when(statistic.isNull() | dof.isNull(), F.lit(None).cast("double"))
            .when(dof <= 0, F.lit(1.0))
            .when(statistic == F.lit(float("inf")), F.lit(0.0))
            .when(statistic <= 0, F.lit(1.0))
            .otherwise(_reflect_double(_GAMMA, "regularizedGammaQ",
                                       dof / 2.0, statistic / 2.0)))


def kolmogorov_q(t: Column) -> Column:
    """Asymptotic Kolmogorov tail ``Q(t) = 2 sum_{k>=1} (-1)^(k-1) exp(-2 k^2 t^2)``.

    For ``t < 1`` the equivalent theta-function form
    ``1 - sqrt(2 pi) / t * sum_{k>=1} exp(-(2k-1)^2 pi^2 / (8 t^2))`` is used,
    because the alternating series converges slowly there.  ``Q(0) = 1``.
    """
    ks = F.sequence(F.lit(1), F.lit(_KS_TERMS))
    alternating = F.aggregate(
        ks, F.lit(0.0),
        lambda acc, k: acc + F.when(k % 2 == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
        * F.exp(F.lit(-2.0) * k * k * t * t))
    theta = F.aggregate(
        ks, F.lit(0.0),
        lambda acc, k: acc + F.exp(-((2 * k - 1) * (2 * k - 1)) * F.lit(math.pi ** 2)
                                   / (F.lit(8.0) * t * t)))
    q = (F.when(t.isNull(), F.lit(None).cast("double"))
         .when(t <= 0, F.lit(1.0))
         .when(t < 1.0, F.lit(1.0) - F.lit(math.sqrt(2.0 * math.pi)) / t * theta)
         .otherwise(F.lit(2.0) * alternating))
    return F.least(F.greatest(q, F.lit(0.0)), F.lit(1.0))
