"""The parsing and rounding rules as DuckDB expressions.

Each package's ``sql`` module states its queries once more, in the most direct SQL and with no
thought for scale. The tests compare the two. These fragments are what those statements share.
"""


def is_plain_decimal(text: str) -> str:
    return rf"regexp_full_match({text}, ' *[+-]?[0-9]+(\.[0-9]+)? *')"


def number(text: str) -> str:
    return (
        f"CASE WHEN {is_plain_decimal(text)} THEN try_cast(trim({text}) AS DOUBLE) END"
    )


def truncate_to_bigint(text: str) -> str:
    digits = f"regexp_extract({text}, '-?[0-9]+')"
    return f"CASE WHEN {is_plain_decimal(text)} THEN try_cast({digits} AS BIGINT) END"


def to_billionths(value: str) -> str:
    """A double as an exact integer count of its ninth decimal place."""
    return f"cast(round(({value})::DOUBLE * 1e9) AS HUGEINT)"


def rounded_quotient(dividend: str, divisor: str, digits: int) -> str:
    """The quotient of two integers, rounded half away from zero."""
    top = f"({dividend})::HUGEINT"
    bottom = f"nullif({divisor}, 0)::HUGEINT"
    size = f"(2 * {10**digits} * abs({top}) + abs({bottom})) // (2 * abs({bottom}))"
    return f"(sign({top}) * sign({bottom}) * ({size}))::DOUBLE / {10**digits}"


def mean(value: str, digits: int) -> str:
    return rounded_quotient(
        f"sum({to_billionths(value)})", f"count({value})::HUGEINT * 1000000000", digits
    )


def rounded_midpoint(first: str, second: str) -> str:
    return rounded_quotient(
        f"{to_billionths(first)} + {to_billionths(second)}", "2000000000", 1
    )


def difference(first: str, second: str) -> str:
    return rounded_quotient(
        f"{to_billionths(first)} - {to_billionths(second)}", "1000000000", 1
    )


def percent(part: str, whole: str) -> str:
    return f"({part})::DOUBLE / nullif({whole}, 0)::DOUBLE * 100"


def rounded_percent(part: str, whole: str) -> str:
    return rounded_quotient(f"({part})::HUGEINT * 100", whole, 2)
