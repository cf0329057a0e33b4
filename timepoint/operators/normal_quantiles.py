"""Double-precision standard normal quantile function (inverse CDF), which Spark SQL does not provide."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.functions.common import nested_literal, first_match

# Wichura (1988), algorithm AS 241. Numerator and denominator coefficients of the rational approximations
# for the central region, the tails and the far tails, in order of descending degree.
_APPROXIMATIONS = (
    (
        (
            2509.0809287301227,
            33430.57558358813,
            67265.7709270087,
            45921.95393154987,
            13731.69376550946,
            1971.5909503065513,
            133.14166789178438,
            3.3871328727963665,
        ),
        (
            5226.495278852854,
            28729.085735721943,
            39307.89580009271,
            21213.794301586597,
            5394.196021424751,
            687.1870074920579,
            42.31333070160091,
            1.0,
        ),
    ),
    (
        (
            0.0007745450142783414,
            0.022723844989269184,
            0.2417807251774506,
            1.2704582524523684,
            3.6478483247632045,
            5.769497221460691,
            4.630337846156546,
            1.4234371107496835,
        ),
        (
            1.0507500716444169e-09,
            0.0005475938084995345,
            0.015198666563616457,
            0.14810397642748008,
            0.6897673349851,
            1.6763848301838038,
            2.053191626637759,
            1.0,
        ),
    ),
    (
        (
            2.0103343992922881e-07,
            2.7115555687434876e-05,
            0.0012426609473880784,
            0.026532189526576124,
            0.29656057182850487,
            1.7848265399172913,
            5.463784911164114,
            6.657904643501103,
        ),
        (
            2.0442631033899397e-15,
            1.421511758316446e-07,
            1.8463183175100548e-05,
            0.0007868691311456133,
            0.014875361290850615,
            0.1369298809227358,
            0.599832206555888,
            1.0,
        ),
    ),
)
_DEGREE = 7


def _evaluate_polynomial(coefficients_col: str, x_col: str) -> Column:
    horner_expr = f"{coefficients_col}[0]"
    for index in range(1, _DEGREE + 1):
        horner_expr = f"({horner_expr}) * {x_col} + {coefficients_col}[{index}]"
    return F.expr(horner_expr)


def with_normal_quantile(
    df: DataFrame, probability_col: str, output_col: str = "normal_quantile"
) -> DataFrame:
    """Add the standard normal quantile of each probability, or null if it is not strictly between 0 and 1."""
    p = F.col(probability_col)
    offset = p - 0.5
    tail_distance = F.sqrt(-F.log(F.least(p, 1 - p)))
    is_central = F.abs(offset) <= 0.425
    is_near_tail = tail_distance <= 5
    coefficients = nested_literal(_APPROXIMATIONS, "array<array<array<double>>>")[
        first_match([(is_central, 0), (is_near_tail, 1)], 2)
    ]
    temp_columns = {
        "_x": first_match(
            [
                (is_central, 0.425**2 - offset * offset),
                (is_near_tail, tail_distance - 1.6),
            ],
            tail_distance - 5,
        ),
        "_factor": F.when(
            (p > 0) & (p < 1), F.when(is_central, offset).otherwise(F.signum(offset))
        ),
        "_above": coefficients[0],
        "_below": coefficients[1],
    }
    quantile = (
        F.col("_factor")
        * _evaluate_polynomial("_above", "_x")
        / _evaluate_polynomial("_below", "_x")
    )
    return (
        df.withColumns(temp_columns)
        .withColumn(output_col, quantile)
        .drop(*temp_columns)
    )
