"""Tests for data cleaning: hand-computed cases and invariants that must hold for any input."""

import pytest

from tests.support import assert_same_rows, make_input_df, collect_tuples
from vitalpanel.longevity import audits, cleaning
from vitalpanel.operators.labels import propagate_label
from vitalpanel.sources.inputs import LIFE_PANEL

DELETED = object()

# Each case pairs a raw row with its expected (status, life_expectancy) after cleaning.
CASES = [
    ((1, "A", 2017, "Developing", "50.9"), ("Developing", 50.9)),
    ((2, "A", 2018, "", ""), ("Developing", 51.4)),
    ((3, "A", 2019, "Developing", "51.8"), ("Developing", 51.8)),
    ((4, "A", 2019, "Developing", "99.0"), DELETED),
    ((5, "B", 2017, "Developed", "70.0"), ("Developed", 70.0)),
    ((6, "B", 2018, "", ""), ("Developed", None)),
    ((7, "B", 2019, " ", "71,3"), (" ", None)),
    ((8, "B", 2020, "Developed", "72.0"), ("Developed", 72.0)),
    ((9, "C", 2017, "Developed", "60.0"), ("Developed", 60.0)),
    ((10, "C", 2019, "", ""), ("Developing", None)),
    ((11, "C", 2020, "Developing", "62.0"), ("Developing", 62.0)),
    ((12, "D", 2020, "", ""), ("", None)),
    ((13, "D", 2020, "Developed", "80"), DELETED),
    ((14, "E", 2017, "Developing", "0"), ("Developing", 0.0)),
    ((15, "E", 2018, None, None), ("Developing", 30.0)),
    ((16, "E", 2019, "Developing", "60.0"), ("Developing", 60.0)),
    ((17, None, 2017, "Developed", "10"), ("Developed", 10.0)),
    ((18, None, 2018, None, ""), (None, None)),
    ((19, None, 2019, "Developed", "20"), ("Developed", 20.0)),
    ((20, None, 2019, "Developed", "30"), DELETED),
]


@pytest.fixture
def raw(spark):
    columns = "row_id country year status life_expectancy"
    return make_input_df(
        spark, LIFE_PANEL, columns, [row for row, _ in reversed(CASES)]
    )


def test_clean_end_to_end(raw):
    expected = [
        (row[0], *cleaned_values)
        for row, cleaned_values in CASES
        if cleaned_values is not DELETED
    ]
    assert (
        sorted(
            collect_tuples(cleaning.clean(raw), "row_id", "status", "life_expectancy")
        )
        == expected
    )


def test_interpolates_long_gaps_linearly(raw):
    filled_df = cleaning.interpolate_life_expectancy(cleaning.deduplicate(raw)).filter(
        "was_filled"
    )
    expected = {2: 51.4, 6: 70.7, 7: 71.3, 10: 61.3, 15: 30.0}
    assert dict(collect_tuples(filled_df, "row_id", "life_expectancy")) == expected


def test_resolves_conflicting_statuses_by_priority(raw):
    filled_df = cleaning.fill_statuses(
        cleaning.deduplicate(raw), ["Developed", "Developing"]
    )
    assert collect_tuples(filled_df.filter("row_id = 10"), "status") == [("Developed",)]


def test_label_propagation_overwrites_values_but_skips_null_countries(raw):
    labelled_df = propagate_label(
        cleaning.deduplicate(raw), "country", "status", "Developed"
    )
    statuses = dict(collect_tuples(labelled_df, "row_id", "status"))
    assert (statuses[11], statuses[12], statuses[18]) == ("Developed", "", None)


def test_concatenated_key_collisions_are_not_duplicates(spark):
    raw_df = make_input_df(
        spark, LIFE_PANEL, "row_id country year", [(1, "X", 2015), (2, "X20", 15)]
    )
    assert sorted(collect_tuples(audits.numbered_rows(raw_df))) == [
        (1, "X2015", 1),
        (2, "X2015", 1),
    ]


def test_repairs_incorrectly_split_keys(spark):
    rows = [
        (1, "X", 2015),
        (2, "X20", 15),
        (3, "X20", 9),
        (4, "Y19", 99),
        (5, "G20", 2015),
    ]
    malformed_df = audits.find_malformed_keys(
        make_input_df(spark, LIFE_PANEL, "row_id country year", rows)
    )
    assert sorted(
        collect_tuples(
            malformed_df, "row_id", "repaired_country", "repaired_year", "effect"
        )
    ) == [
        (2, "X", 2015, "duplicate"),
        (3, "X", 2009, "fills_year"),
        (4, "Y", 1999, "new_country"),
    ]


def test_bmi_jump_threshold_is_inclusive(spark):
    rows = [
        ("A", 1, 0.07),
        ("A", 2, 0.35),
        ("A", 3, 1.74),
        ("A", 5, 30.0),
        ("A", 6, 3.0),
    ]
    jumps_df = audits.find_bmi_jumps(
        make_input_df(spark, LIFE_PANEL, "country year bmi", rows)
    )
    assert sorted(collect_tuples(jumps_df, "year")) == [(2,), (6,)]


def test_repairs_bmi_decimal_shift_only_when_plausible(spark):
    rows = [(1, "A", 28.0), (2, "A", 2.9), (3, "A", 30.0), (4, "A", 9.0), (5, "B", 2.5)]
    repairs_df = audits.suggest_bmi_repairs(
        make_input_df(spark, LIFE_PANEL, "row_id country bmi", rows)
    )
    assert dict(collect_tuples(repairs_df, "row_id", "repaired_bmi")) == {
        2: 29.0,
        4: None,
        5: None,
    }


def test_clean_is_idempotent_and_independent_of_row_order(spark, awkward_dir):
    raw_df = LIFE_PANEL.read(spark, awkward_dir)
    expected = collect_tuples(cleaning.clean(raw_df))
    assert_same_rows(collect_tuples(cleaning.clean(cleaning.clean(raw_df))), expected)
    assert_same_rows(
        collect_tuples(cleaning.clean(raw_df.repartition(5, "bmi"))), expected
    )
