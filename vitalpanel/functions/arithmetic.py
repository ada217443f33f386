"""Safe division and exact decimal rounding.

The mean of 50.9 and 51.8 is 51.35 and rounds to 51.4, but as a double it is slightly lower and
rounds to 51.3. Floating-point sums also depend on row order. The ``rounded_*`` functions therefore
compute in decimals, round half away from zero, and only then cast to double.

No single decimal type holds all digits of both large and small doubles, so integer and fractional
parts are summed separately, with 26 digits each. This covers the full decimal representation of any
double from 1e-9 to 1e26. Larger values overflow the decimal type and have no fractional digits to
round, so they are averaged as doubles.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    count,
    covar_pop,
    expr,
    floor,
    lit,
    rint,
    stddev_pop,
    struct,
    try_divide,
    try_mod,
    when,
    zeroifnull,
)

from vitalpanel.functions.columns import ColumnOrName, as_column, let

# At maximum precision Spark keeps a scale of six, and two of those digits are needed for rounding.
_MAX_DIGITS = 4
_MAX_MAGNITUDE = 1e26


def to_exact_decimal(value: ColumnOrName) -> Column:
    """Cast to a decimal with spare precision for multiplication; null for magnitudes >= 1e12."""
    return as_column(value).try_cast("decimal(32,20)")


def correlation(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Aggregate: compute the Pearson correlation of two columns that are null on the same rows.

    Returns null if either column is constant, where ``corr`` would raise a divide-by-zero error.
    """
    both_vary = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    stddev_product = stddev_pop(left) * stddev_pop(right)
    return when(both_vary, try_divide(covar_pop(left, right), stddev_product))


def rate(numerator: ColumnOrName, denominator: ColumnOrName, per: int) -> Column:
    """Return ``numerator / denominator * per``, unrounded; null on null input or zero division."""
    return try_divide(numerator, denominator) * per


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a percentage; null on null input or zero division."""
    return rate(numerator, denominator, 100)


def rounded_percent(numerator: str, denominator: str, digits: int) -> Column:
    """Return the ``percent`` of two integer columns, rounded to ``digits`` decimal places."""
    return expr(rounded_percent_sql(numerator, denominator, digits))


def rounded_percent_sql(numerator: str, denominator: str, digits: int) -> str:
    """Return the Spark SQL expression for ``rounded_percent``.

    Subtracting the remainder truncates the quotient at one extra digit, avoiding double rounding.
    """
    scaled = f"cast(`{numerator}` AS DECIMAL(19,0)) * {10 ** (digits + 3)}"
    truncated = (
        f"try_divide({scaled} - try_mod({scaled}, `{denominator}`), `{denominator}`)"
    )
    return f"cast(round({truncated}, -1) AS DOUBLE) / {10 ** (digits + 1)}"


def rounded_difference(left: ColumnOrName, right: ColumnOrName, digits: int) -> Column:
    """Return ``left - right``, rounded to ``digits`` decimal places."""
    return _rounded_linear_combination(left, lit(1), right, lit(-1), lit(1), digits)


def rounded_weighted_mean(
    left: Column, left_weight: Column, right: Column, right_weight: Column, digits: int
) -> Column:
    """Return the rounded weighted mean of two values, given integer weights of up to ten digits."""
    total_weight = left_weight + right_weight
    return _rounded_linear_combination(
        left, left_weight, right, right_weight, total_weight, digits
    )


def rounded_midpoint(left: Column, right: Column, digits: int) -> Column:
    """Return the rounded mean of two values; null if either is null."""
    return rounded_weighted_mean(left, lit(1), right, lit(1), digits)


def rounded_mean(value: ColumnOrName, digits: int) -> Column:
    """Aggregate: compute the rounded mean of the non-null values."""
    value = as_column(value).cast("double")
    # Fast path: distinct decimals of up to 15 digits never map to the same double, so a value equal
    # to a whole number of thousandths is exactly that decimal. Most values therefore skip the
    # double-to-decimal conversion.
    thousandths = rint(value * 1e3)
    use_fast_path = (thousandths / 1e3 == value) & (F.abs(value) < 1e12)
    fast_decimal = thousandths.cast("bigint").cast("decimal(15,0)") * Decimal("0.001")
    high_part = when(use_fast_path, fast_decimal).otherwise(_integer_part(value))
    low_part_sum = zeroifnull(F.sum(when(~use_fast_path, _fractional_part(value))))
    mean = _rounded_quotient(F.sum(high_part), low_part_sum, count(value), digits)
    return when(F.max(F.abs(value)) < _MAX_MAGNITUDE, mean).otherwise(avg(value))


def _rounded_linear_combination(
    left: ColumnOrName,
    left_weight: Column,
    right: ColumnOrName,
    right_weight: Column,
    divisor: Column,
    digits: int,
) -> Column:
    """Divide the weighted sum of two values by an integer and round the result."""

    def combine(args: Column) -> Column:
        a, b = (args[field].try_cast("decimal(10,0)") for field in "ab")
        integer_sum = _integer_part(args.x) * a + _integer_part(args.y) * b
        fractional_sum = _fractional_part(args.x) * a + _fractional_part(args.y) * b
        overflow_fallback = try_divide(args.x * args.a + args.y * args.b, args.n)
        return coalesce(
            _rounded_quotient(integer_sum, fractional_sum, args.n, digits),
            overflow_fallback,
        )

    values = [as_column(value).cast("double") for value in (left, right)]
    operands = zip((*values, left_weight, right_weight, divisor), "xyabn")
    return let(struct(*(operand.alias(name) for operand, name in operands)), combine)


def _integer_part(value: Column) -> Column:
    return (value - value % 1).try_cast("decimal(26,0)")


def _fractional_part(value: Column) -> Column:
    """Return the signed fractional part as a decimal. From 1e12 up it has at most five digits."""
    return coalesce(*(value.try_cast(f"decimal(38,{scale})") % 1 for scale in (26, 6)))


def _rounded_quotient(
    high_part: Column, low_part: Column, divisor: Column, digits: int
) -> Column:
    """Return ``(high_part + low_part) / divisor``, rounded once.

    ``high_part`` must have at most three decimal places.

    Spark rounds decimal sums and quotients, and double rounding can cross a midpoint. The result
    depends only on the floor and ceiling of ``low_part`` at a small scale, so it is replaced by
    their mean. The quotient is then truncated at one extra digit before rounding.
    """
    if not 0 <= digits <= _MAX_DIGITS:
        raise ValueError(
            f"Exact rounding takes 0 to {_MAX_DIGITS} digits, not {digits}"
        )
    scale = lit(max(digits + 1, 3))
    truncation_unit = Decimal(1).scaleb(-digits - 1)
    total = high_part + (floor(low_part, scale) + ceil(low_part, scale)) * Decimal(
        "0.5"
    )
    quotient = try_divide(total - try_mod(total, divisor * truncation_unit), divisor)
    return F.round(quotient, digits).cast("double")
