"""Statistical functions that Spark lacks, or whose built-ins throw on constant input in ANSI mode."""

from collections.abc import Sequence

from factorloom.functions.numbers import clip
from factorloom.functions.sql import double

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SD = 1.4826

# Numerator and denominator coefficients, constant term first, of the three rational
# approximations in Wichura (1988), "Algorithm AS 241: The percentage points of the normal
# distribution".
_CENTRAL_COEFFS = (
    (
        3.3871328727963666080,
        1.3314166789178437745e2,
        1.9715909503065514427e3,
        1.3731693765509461125e4,
        4.5921953931549871457e4,
        6.7265770927008700853e4,
        3.3430575583588128105e4,
        2.5090809287301226727e3,
    ),
    (
        1.0,
        4.2313330701600911252e1,
        6.8718700749205790830e2,
        5.3941960214247511077e3,
        2.1213794301586595867e4,
        3.9307895800092710610e4,
        2.8729085735721942674e4,
        5.2264952788528545610e3,
    ),
)
_NEAR_TAIL_COEFFS = (
    (
        1.42343711074968357734,
        4.63033784615654529590,
        5.76949722146069140550,
        3.64784832476320460504,
        1.27045825245236838258,
        2.41780725177450611770e-1,
        2.27238449892691845833e-2,
        7.74545014278341407640e-4,
    ),
    (
        1.0,
        2.05319162663775882187,
        1.67638483018380384940,
        6.89767334985100004550e-1,
        1.48103976427480074590e-1,
        1.51986665636164571966e-2,
        5.47593808499534494600e-4,
        1.05075007164441684324e-9,
    ),
)
_FAR_TAIL_COEFFS = (
    (
        6.65790464350110377720,
        5.46378491116411436990,
        1.78482653991729133580,
        2.96560571828504891230e-1,
        2.65321895265761230930e-2,
        1.24266094738807843860e-3,
        2.71155556874348757815e-5,
        2.01033439929228813265e-7,
    ),
    (
        1.0,
        5.99832206555887937690e-1,
        1.36929880922735805310e-1,
        1.48753612908506148525e-2,
        7.86869131145613259100e-4,
        1.84631831751005468180e-5,
        1.42151175831644588870e-7,
        2.04426310338993978564e-15,
    ),
)


def is_non_constant(value: str) -> str:
    """Aggregate: check whether the values differ. Rounding can make a merged variance falsely nonzero."""
    return f"(min({value}) < max({value}))"


def stddev_or_null(value: str) -> str:
    """Aggregate: compute the sample standard deviation; NULL with fewer than two distinct values."""
    return f"IF({is_non_constant(value)}, stddev_samp({value}), NULL)"


def pearson(x: str, y: str) -> str:
    """Aggregate: compute the Pearson correlation of two non-null inputs; NULL if either is constant."""
    ratio = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return f"IF({is_non_constant(x)} AND {is_non_constant(y)}, {clip(ratio, '-1', '1')}, NULL)"


def sample_skewness(n: str, g1: str) -> str:
    """Compute bias-corrected skewness from the population skewness ``g1``; NULL if ``n < 3``."""
    n = f"double({n})"
    return f"IF({n} >= 3, {g1} * sqrt({n} * ({n} - 1)) / ({n} - 2), NULL)"


def sample_kurtosis(n: str, g2: str) -> str:
    """Compute bias-corrected excess kurtosis from the population value ``g2``; NULL if ``n < 4``."""
    n = f"double({n})"
    return f"IF({n} >= 4, (({n} + 1) * {g2} + 6) * ({n} - 1) / (({n} - 2) * ({n} - 3)), NULL)"


def omnibus_k2(n: str, g1: str, g2: str) -> str:
    """Compute the K-squared statistic of D'Agostino, Belanger and D'Agostino (1990); NULL if ``n < 8``."""
    n = f"double({n})"
    return f"IF({n} >= 8, pow({_skewness_z(n, g1)}, 2) + pow({_kurtosis_z(n, g2)}, 2), NULL)"


def normal_quantile(p: str) -> str:
    """Compute the standard normal quantile of a probability between 0 and 1, to about 16 digits."""
    q = f"({p} - 0.5D)"
    r = f"sqrt(-ln(least({p}, 1 - {p})))"
    return (
        f"CASE WHEN abs({q}) <= 0.425D THEN {q} * {_rational(f'(0.180625D - {q} * {q})', *_CENTRAL_COEFFS)}"
        f" WHEN {r} <= 5 THEN sign({q}) * {_rational(f'({r} - 1.6D)', *_NEAR_TAIL_COEFFS)}"
        f" ELSE sign({q}) * {_rational(f'({r} - 5)', *_FAR_TAIL_COEFFS)} END"
    )


def _skewness_z(n: str, g1: str) -> str:
    scaled = f"{g1} * sqrt(({n} + 1) * ({n} + 3) / (6 * ({n} - 2)))"
    beta = (
        f"3 * ({n} * {n} + 27 * {n} - 70) * ({n} + 1) * ({n} + 3)"
        f" / (({n} - 2) * ({n} + 5) * ({n} + 7) * ({n} + 9))"
    )
    w2 = f"(sqrt(2 * ({beta} - 1)) - 1)"
    return f"asinh({scaled} / sqrt(2 / ({w2} - 1))) / sqrt(ln({w2}) / 2)"


def _kurtosis_z(n: str, g2: str) -> str:
    variance = (
        f"24 * {n} * ({n} - 2) * ({n} - 3) / (pow({n} + 1, 2) * ({n} + 3) * ({n} + 5))"
    )
    standardised = f"({g2} + 6 / ({n} + 1)) / sqrt({variance})"
    moment = (
        f"(6 * ({n} * {n} - 5 * {n} + 2) / (({n} + 7) * ({n} + 9))"
        f" * sqrt(6 * ({n} + 3) * ({n} + 5) / ({n} * ({n} - 2) * ({n} - 3))))"
    )
    a = f"(6 + 8 / {moment} * (2 / {moment} + sqrt(1 + 4 / pow({moment}, 2))))"
    root = f"cbrt(try_divide(1 - 2 / {a}, 1 + {standardised} * sqrt(2 / ({a} - 4))))"
    return f"(1 - 2 / (9 * {a}) - {root}) / sqrt(2 / (9 * {a}))"


def _rational(x: str, numerator: Sequence[float], denominator: Sequence[float]) -> str:
    return f"{_polynomial(x, numerator)} / {_polynomial(x, denominator)}"


def _polynomial(x: str, coefficients: Sequence[float]) -> str:
    constant, *higher_order = coefficients
    return (
        f"({double(constant)} + {x} * {_polynomial(x, higher_order)})"
        if higher_order
        else double(constant)
    )
