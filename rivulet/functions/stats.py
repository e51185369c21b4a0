"""Statistical column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def adjusted_skewness(value: Column | str) -> Column:
    """Bias-adjusted sample skewness as an aggregate expression.

    ``sqrt(n(n-1)) / (n-2) * m3 / m2^1.5`` with central moments of divisor n.
    Spark's ``skewness`` is the population form ``m3 / m2^1.5``, so it is
    scaled here. Null below three values, exactly 0 when all values are equal.
    Built from algebraic aggregates, it combines partial results per task and
    never gathers a group in one place.
    """
    v = _as_col(value)
    n = F.count(v).cast("double")
    factor = F.sqrt(n * (n - 1)) / (n - 2)
    return (F.when(n < 3, F.lit(None).cast("double"))
            .when(F.min(v) == F.max(v), F.lit(0.0))
            .otherwise(F.skewness(v) * factor))


def round_half_even(value: Column | str, decimals: int = 2) -> Column:
    """Scale by 10^decimals, round to the nearest integer with halves to even, scale back.

    Matches rounding on the scaled double (0.125 -> 0.12, 1.015 -> 1.01),
    which neither ``round`` nor ``bround`` reproduces on decimal input.
    """
    scale = float(10 ** decimals)
    return F.rint(_as_col(value) * F.lit(scale)) / F.lit(scale)


def _poly(r: Column, coefficients: tuple[float, ...]) -> Column:
    """Horner evaluation, coefficients from the highest power down."""
    acc = F.lit(coefficients[0])
    for c in coefficients[1:]:
        acc = acc * r + F.lit(c)
    return acc


# Coefficients of the rational approximations in Wichura's algorithm AS 241
# (PPND16, Applied Statistics 37(3), 1988), highest power first.
_CENTRAL_NUM = (2.5090809287301226727e+3, 3.3430575583588128105e+4, 6.7265770927008700853e+4,
                4.5921953931549871457e+4, 1.3731693765509461125e+4, 1.9715909503065514427e+3,
                1.3314166789178437745e+2, 3.3871328727963666080e+0)
_CENTRAL_DEN = (5.2264952788528545610e+3, 2.8729085735721942674e+4, 3.9307895800092710610e+4,
                2.1213794301586595867e+4, 5.3941960214247511077e+3, 6.8718700749205790830e+2,
                4.2313330701600911252e+1, 1.0)
_MIDDLE_NUM = (7.74545014278341407640e-4, 2.27238449892691845833e-2, 2.41780725177450611770e-1,
               1.27045825245236838258e+0, 3.64784832476320460504e+0, 5.76949722146069140550e+0,
               4.63033784615654529590e+0, 1.42343711074968357734e+0)
_MIDDLE_DEN = (1.05075007164441684324e-9, 5.47593808499534494600e-4, 1.51986665636164571966e-2,
               1.48103976427480074590e-1, 6.89767334985100004550e-1, 1.67638483018380384940e+0,
               2.05319162663775882187e+0, 1.0)
_TAIL_NUM = (2.01033439929228813265e-7, 2.71155556874348757815e-5, 1.24266094738807843860e-3,
             2.65321895265761230930e-2, 2.96560571828504891230e-1, 1.78482653991729133580e+0,
             5.46378491116411436990e+0, 6.65790464350110377720e+0)
_TAIL_DEN = (2.04426310338993978564e-15, 1.42151175831644588870e-7, 1.84631831751005468180e-5,
             7.86869131145613259100e-4, 1.48753612908506148525e-2, 1.36929880922735805310e-1,
             5.99832206555887937690e-1, 1.0)


def normal_quantile(p: Column | str) -> Column:
    """Standard normal quantile (inverse CDF) of a probability in (0, 1).

    Spark has no such SQL function; this is Wichura's AS 241 written as a
    column expression, accurate to about 1e-16 relative.
    """
    p = _as_col(p)
    q = p - F.lit(0.5)
    r_central = F.lit(0.180625) - q * q
    central = q * _poly(r_central, _CENTRAL_NUM) / _poly(r_central, _CENTRAL_DEN)
    r = F.sqrt(-F.log(F.when(q <= 0, p).otherwise(F.lit(1.0) - p)))
    middle = _poly(r - F.lit(1.6), _MIDDLE_NUM) / _poly(r - F.lit(1.6), _MIDDLE_DEN)
    tail = _poly(r - F.lit(5.0), _TAIL_NUM) / _poly(r - F.lit(5.0), _TAIL_DEN)
    outer = F.when(r <= 5.0, middle).otherwise(tail)
    signed = F.when(q < 0, -outer).otherwise(outer)
    return (F.when((p <= 0) | (p >= 1), F.lit(None).cast("double"))
            .when(F.abs(q) <= 0.425, central)
            .otherwise(signed))
