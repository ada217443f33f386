import math
import random
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, explode, lit

from tests.support import settings, collect_tuples
from vitalpanel.functions import arithmetic, parsing
from vitalpanel.sources.literals import create_literal_df


def round_half_away_from_zero(value: Fraction, digits: int) -> float:
    magnitude = math.floor(abs(value) * 10**digits + Fraction(1, 2))
    return math.copysign(magnitude / 10**digits, value)


def test_parses_only_plain_decimal_strings(spark):
    cases = [
        ("12", 12.0, 12),
        (" +65.3 ", 65.3, 65),
        ("-12.9", -12.9, -12),
        ("-0.5", -0.5, 0),
        ("007", 7.0, 7),
        ("9223372036854775807.9", 2.0**63, 2**63 - 1),
        ("9223372036854775808", 2.0**63, None),
    ]
    invalid_texts = [
        None,
        "",
        " ",
        "1,234",
        "1e3",
        "12.",
        ".5",
        "NaN",
        "12d",
        "12\n",
        "\t12",
        "1 2",
        "١٢",
    ]
    cases += [(text, None, None) for text in invalid_texts]
    df = create_literal_df(spark, [case[:1] for case in cases], "text string")
    parsed_df = df.select(
        "text", parsing.parse_number("text"), parsing.parse_count("text")
    )
    assert collect_tuples(parsed_df) == cases


def test_whitespace_is_not_blank(spark):
    df = create_literal_df(spark, [(None,), ("",), (" ",), ("0",)], "text string")
    assert collect_tuples(df.select(parsing.is_blank("text"))) == [
        (True,),
        (True,),
        (False,),
        (False,),
    ]


def test_zero_or_null_divisor_returns_null(spark):
    df = create_literal_df(
        spark, [(1, 0), (1, None), (None, 2), (1, 8)], "a bigint, b bigint"
    )
    percentages_df = df.select(
        arithmetic.percent("a", "b"), arithmetic.rounded_percent("a", "b", 0)
    )
    assert collect_tuples(percentages_df) == [(None, None)] * 3 + [(12.5, 13.0)]


def test_rounded_percent_avoids_double_rounding_just_below_tie(spark):
    df = create_literal_df(
        spark, [(10**16 * 125 // 100_000 - 1, 10**16)], "a bigint, b bigint"
    )
    assert collect_tuples(df.select(arithmetic.rounded_percent("a", "b", 2))) == [
        (0.12,)
    ]


@given(
    st.lists(
        st.tuples(st.integers(-(10**9), 10**9), st.integers(1, 2**63 - 1)), min_size=20
    )
)
def test_rounded_percent_matches_exact_arithmetic(spark, pairs):
    df = create_literal_df(spark, pairs, "a bigint, b bigint")
    expected = [(round_half_away_from_zero(Fraction(100 * a, b), 2),) for a, b in pairs]
    assert (
        collect_tuples(df.select(arithmetic.rounded_percent("a", "b", 2))) == expected
    )


def test_rounded_midpoint_rounds_ties_away_from_zero(spark):
    tenths = [(a, a + 9) for a in range(-1000, 1000)]
    df = create_literal_df(
        spark, [(a / 10, b / 10) for a, b in tenths], "a double, b double"
    )
    expected = [(round_half_away_from_zero(Fraction(a + b, 20), 1),) for a, b in tenths]
    assert (
        collect_tuples(df.select(arithmetic.rounded_midpoint(col("a"), col("b"), 1)))
        == expected
    )


@pytest.mark.parametrize("places", [2, 3, 7, 12])
def test_rounded_mean_matches_exact_arithmetic_at_and_near_ties(spark, places):
    rng = random.Random(3)
    scale_factor = 10**places
    groups = {}
    for g in range(600):
        values = [
            rng.randrange(-100 * scale_factor, 100 * scale_factor)
            for _ in range(1 + g % 3)
        ]
        midpoint = (rng.randrange(-500, 500) * 10 + 5) * scale_factor // 100
        last_value = midpoint * (len(values) + 1) - sum(values) + rng.choice([-1, 0, 1])
        groups[g] = [*values, last_value]
    rows = [(g, v / scale_factor) for g, values in groups.items() for v in values] + [
        (0, None)
    ]
    df = create_literal_df(spark, rows, "g int, v double")
    assert dict(
        collect_tuples(df.groupBy("g").agg(arithmetic.rounded_mean("v", 1)))
    ) == {
        g: round_half_away_from_zero(
            Fraction(sum(values), scale_factor * len(values)), 1
        )
        for g, values in groups.items()
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_rounding_uses_full_decimal_representation_of_doubles(spark, ansi):
    rng = random.Random(4)
    pairs = [
        (70.0499999999999,) * 2,
        (50.0499999999999,) * 2,
        (1000000000000.1, 1000000000000.2),
    ]
    pairs += [(0.1, -1.2345678901234567e-09), (-0.1, 1e-20), (1e20, -1e20), (9e15, 0.5)]
    for _ in range(500):
        base_values = [
            rng.randrange(-(10**exponent), 10**exponent) / 20
            for exponent in [rng.randint(1, 14)] * 2
        ]
        pairs.append(
            tuple(math.nextafter(x, rng.choice([-1e99, x, 1e99])) for x in base_values)
        )
    fraction_pairs = [[Fraction(repr(value)) for value in pair] for pair in pairs]
    df = create_literal_df(
        spark, [(n, *p) for n, p in enumerate(pairs)], "n int, a double, b double"
    )
    a = col("a")
    b = col("b")
    max_weight = 2**32 - 2
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        result_df = df.select(
            arithmetic.rounded_midpoint(a, b, 1),
            arithmetic.rounded_difference(a, b, 1),
            arithmetic.rounded_weighted_mean(a, lit(max_weight), b, lit(1), 1),
        )
        grouped = df.select("n", explode(array(a, b)).alias("value")).groupBy("n")
        actual = collect_tuples(result_df)
        means = dict(collect_tuples(grouped.agg(arithmetic.rounded_mean("value", 1))))
    for n, (x, y) in enumerate(fraction_pairs):
        exact = (
            (x + y) / 2,
            x - y,
            (x * max_weight + y) / (max_weight + 1),
            (x + y) / 2,
        )
        assert (*actual[n], means[n]) == tuple(
            round_half_away_from_zero(value, 1) for value in exact
        )


def test_handles_values_that_overflow_decimal_type(spark):
    df = create_literal_df(spark, [(1e30, 1.0), (1.0, 1.0)], "a double, b double")
    assert collect_tuples(df.agg(arithmetic.rounded_mean("a", 1))) == [(5e29,)]
    assert collect_tuples(df.select(arithmetic.rounded_difference("a", "b", 1))) == [
        (1e30,),
        (0.0,),
    ]
