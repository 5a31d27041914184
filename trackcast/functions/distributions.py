"""Probability distribution functions that Spark SQL does not provide."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, reflect, when

# Coefficients of the rational approximations to the normal quantile, highest power first, from
# Wichura, "Algorithm AS 241", Applied Statistics 37(3), 1988.
_CENTRAL_NUMERATOR = (
    2.5090809287301226727e3,
    3.3430575583588128105e4,
    6.7265770927008700853e4,
    4.5921953931549871457e4,
    1.3731693765509461125e4,
    1.9715909503065514427e3,
    1.3314166789178437745e2,
    3.3871328727963666080,
)
_CENTRAL_DENOMINATOR = (
    5.2264952788528545610e3,
    2.8729085735721942674e4,
    3.9307895800092710610e4,
    2.1213794301586595867e4,
    5.3941960214247511077e3,
    6.8718700749205790830e2,
    4.2313330701600911252e1,
    1.0,
)
_TAIL_NUMERATOR = (
    7.7454501427834140764e-4,
    2.2723844989269184583e-2,
    2.4178072517745061177e-1,
    1.2704582524523683826,
    3.6478483247632046050,
    5.7694972214606914055,
    4.6303378461565452959,
    1.4234371107496835773,
)
_TAIL_DENOMINATOR = (
    1.0507500716444168432e-9,
    5.4759380849953449460e-4,
    1.5198666563616457197e-2,
    1.4810397642748007459e-1,
    6.8976733498510000455e-1,
    1.6763848301838038494,
    2.0531916266377588219,
    1.0,
)


def normal_quantile(probability: np.ndarray) -> np.ndarray:
    """Return the standard normal quantile, to double precision on [1e-10, 1 - 1e-10].

    NaN inputs return NaN.
    """
    offset = probability - 0.5
    r = 0.180625 - offset * offset
    central = (
        offset * np.polyval(_CENTRAL_NUMERATOR, r) / np.polyval(_CENTRAL_DENOMINATOR, r)
    )
    r_tail = np.sqrt(-np.log(np.minimum(probability, 1 - probability))) - 1.6
    tail = np.polyval(_TAIL_NUMERATOR, r_tail) / np.polyval(_TAIL_DENOMINATOR, r_tail)
    return np.where(np.abs(offset) <= 0.425, central, np.copysign(tail, offset))


def f_upper_tail(f_stat: Column, df_between: Column, df_within: Column) -> Column:
    """Return the p-value of an F statistic, using the beta function bundled with Spark."""
    beta = reflect(
        lit("org.apache.commons.math3.special.Beta"),
        lit("regularizedBeta"),
        df_within / (df_within + df_between * f_stat),
        df_within / 2.0,
        df_between / 2.0,
    )
    return when(f_stat.isNotNull(), beta.cast("double"))
