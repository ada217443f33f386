import re
import unicodedata
from datetime import date

import pytest

from tests.support import (
    add_parquet_file,
    get_final_plan,
    make_input_df,
    run_sql,
    collect_tuples,
)
from vitalpanel.places import linking, queries
from vitalpanel.places.usage import compute_name_usage
from vitalpanel.sources.inputs import DEATHS, LIFE_PANEL, VACCINATIONS


def build_name_usage(
    spark,
    life_rows,
    death_rows,
    vaccination_rows=(),
    daily_columns="continent location date",
):
    daily_dfs = {
        "death": make_input_df(spark, DEATHS, daily_columns, death_rows),
        "vaccination": make_input_df(
            spark, VACCINATIONS, daily_columns, vaccination_rows
        ),
    }
    return compute_name_usage(
        make_input_df(spark, LIFE_PANEL, "country year", life_rows), daily_dfs
    )


def get_linked_groups(usage_df) -> set[frozenset[str]]:
    """Return the groups of two or more names that share a canonical name."""
    links = collect_tuples(linking.link_names(usage_df), "name", "canonical_name")
    groups = {
        frozenset(name for name, canonical in links if canonical == group_key)
        for _, group_key in links
    }
    return {group for group in groups if len(group) > 1}


def test_linking_requires_evidence_beyond_name_similarity(spark):
    yearly_names = [
        "United States of America",
        "Île d'Or",
        "Moldova, Republic of",
        "Gambia",
        "Nigeria",
        "G20",
        "Congo",
        "Democratic Republic of the Congo",
        "Republic of Korea",
        "People's Republic of Korea",
        "Kingdom of North",
        "-",
    ]
    life_rows = [(name, year) for name in yearly_names for year in (2020, 2021)]
    life_rows += [("UNITED STATES OF AMERICA", 2019), ("Gambia20", 19), (None, 2020)]
    daily_names = [
        "United States",
        "Moldova",
        "Zambia",
        "Niger",
        "Congo",
        "Korea",
        "G",
        "?",
        "",
    ]
    death_rows = [
        ("North", name, date(2021, 1, day)) for name in daily_names for day in (1, 2)
    ]
    death_rows += [(None, "North", date(2021, 1, 1))]
    vaccination_rows = [("North", " île D’or", None), ("North", "united states ", None)]

    columns = (
        "name canonical_name match_kind life_rows death_rows vaccination_rows".split()
    )
    usage_df = build_name_usage(spark, life_rows, death_rows, vaccination_rows)
    links = linking.link_names(usage_df).select(columns).collect()

    assert {row[:3] for row in links if row.match_kind != "canonical"} == {
        ("United States of America", "United States", "long_form"),
        ("UNITED STATES OF AMERICA", "United States", "long_form"),
        ("united states ", "United States", "spelling"),
        ("Moldova, Republic of", "Moldova", "long_form"),
        (" île D’or", "Île d'Or", "spelling"),
        ("Gambia20", "Gambia", "miscut_key"),
    }
    assert all(
        row.name == row.canonical_name for row in links if row.match_kind == "canonical"
    )
    assert len(links) == len({*yearly_names, *daily_names}) + 5
    assert [row[3:] for row in links if row.name == "Congo"] == [(2, 2, 0)]


MATCHING_NAME_PAIRS = [
    ("United States of America", "United States"),
    ("Viet Nam", "Vietnam"),
    ("Republic of Moldova", "Moldova, Republic of"),
    ("Trinidad & Tobago", "Trinidad and Tobago"),
    ("Iran (Islamic Republic of)", "Iran"),
    ("Gambia, The", "The Gambia"),
]
NON_MATCHING_NAME_PAIRS = [
    ("Democratic Republic of the Congo", "Congo"),
    ("Hong Kong, China", "China"),
    ("Virgin Islands (United States)", "Virgin Islands (British)"),
    ("South Sudan", "Sudan"),
    ("Isle of Man", "Man"),
    ("Iceland", "Ireland"),
    ("Region 12", "Region 13"),
]


@pytest.mark.parametrize("yearly", [0, 1])
def test_links_only_matching_pairs_across_panels(spark, yearly):
    pairs = MATCHING_NAME_PAIRS + NON_MATCHING_NAME_PAIRS
    life_rows = [(pair[yearly], year) for pair in pairs for year in (2020, 2021)]
    death_rows = [
        ("North", p[1 - yearly], date(2021, 1, day))
        for p in pairs
        for day in range(1, 20)
    ]
    same_day_rows = [
        ("North", name, date(2021, 1, day))
        for name in MATCHING_NAME_PAIRS[0]
        for day in (1, 2)
    ]
    usage_df = build_name_usage(spark, life_rows, death_rows, same_day_rows)
    assert get_linked_groups(usage_df) == set(map(frozenset, MATCHING_NAME_PAIRS))
    ambiguous_pairs = collect_tuples(
        linking.find_ambiguous_pairs(usage_df), "name", "candidate_name"
    )
    assert set(map(frozenset, ambiguous_pairs)) == {
        frozenset(NON_MATCHING_NAME_PAIRS[0]),
        frozenset(NON_MATCHING_NAME_PAIRS[5]),
    }


def test_typo_linking_requires_evidence_and_avoids_cross_join(spark):
    frequent_names = {
        "Afghanistan": 38_000,
        "Zambia": 18_000,
        "Ireland": 5000,
        "Malta": 50,
        "Malka": 52,
    }
    rare_names = {
        "Afganistan": 39_000,
        "Gambia": 2400,
        "Iceland": None,
        "Malda": 51,
        "Irleand": 5000,
    }
    death_rows = [
        ("North", name, date(2021, 1, day), population)
        for populations, n_days in (
            (frequent_names, 20),
            (rare_names, 2),
            ({"Republic of Zambia": 18_000}, 20),
        )
        for name, population in populations.items()
        for day in range(1, n_days + 1)
    ]
    life_rows = [("Albania", year) for year in (2018, 2019, 2021, 2022)]
    life_rows += [("Albnia", 2020), ("Alania", 2019)]
    usage_df = build_name_usage(
        spark, life_rows, death_rows, daily_columns="continent location date population"
    )
    expected_links = [
        ("Afganistan", "Afghanistan"),
        ("Irleand", "Ireland"),
        ("Albnia", "Albania"),
    ]
    assert get_linked_groups(usage_df) == set(map(frozenset, expected_links))
    ambiguous_df = linking.find_ambiguous_pairs(usage_df)
    assert sorted(collect_tuples(ambiguous_df, "name", "candidate_name", "doubt")) == [
        ("Alania", "Albania", "no_evidence"),
        ("Alania", "Albnia", "no_evidence"),
        ("Gambia", "Zambia", "populations_differ"),
        ("Iceland", "Ireland", "no_evidence"),
        ("Malda", "Malka", "rival_candidates"),
        ("Malda", "Malta", "rival_candidates"),
        ("Malka", "Malta", "reported_side_by_side"),
        ("Republic of Zambia", "Zambia", "reported_side_by_side"),
    ]
    assert not re.search("Cartesian|NestedLoop", get_final_plan(ambiguous_df))


def test_typos_with_similar_row_counts_are_flagged_without_breaking_links(spark):
    # The names and their misspellings are synthetic.
    row_counts = {
        "Dovaveequan": 3,
        "Dovavequan": 6,
        "Kenakiziinia": 3,
        "Kenakizinia": 3,
    }
    row_counts |= {"Torvania": 9, "Torvenia": 2, "Torvinia": 1}
    death_rows = [
        ("N", name, date(2021, 1, n + 1), 5)
        for name in row_counts
        for n in range(row_counts[name])
    ]
    usage_df = build_name_usage(
        spark, [], death_rows, daily_columns="continent location date population"
    )
    assert get_linked_groups(usage_df) == {
        frozenset({"Torvania", "Torvenia", "Torvinia"})
    }
    assert sorted(collect_tuples(linking.find_ambiguous_pairs(usage_df))) == [
        ("Dovaveequan", "Dovavequan", "typo", "similar_row_counts"),
        ("Kenakiziinia", "Kenakizinia", "typo", "similar_row_counts"),
    ]


def test_transitive_links_resolve_to_canonical_name(spark):
    row_counts = {
        "Kingdom of Nrwey": 1,
        "Kingdom of Norwey": 3,
        "Kingdom of Norway": 7,
        "Norway": 31,
    }
    death_rows = [
        ("N", name, date(2021, 1, n + 1), 5)
        for name in row_counts
        for n in range(row_counts[name])
    ]
    usage_df = build_name_usage(
        spark, [], death_rows, daily_columns="continent location date population"
    )
    assert (
        collect_tuples(linking.link_names(usage_df), "canonical_name")
        == [("Norway",)] * 4
    )


def test_links_on_realistic_panels_match_grouping_by_normalised_name(spark, medium_dir):
    def normalise_name(name: str) -> str:
        normalised = (
            unicodedata.normalize("NFC", re.sub(r"20$", "", name)).strip().casefold()
        )
        return normalised.removesuffix(" of america")

    names_sql = """
        SELECT country FROM life_panel UNION SELECT location FROM covid_deaths
        UNION SELECT location FROM covid_vaccinations EXCEPT SELECT NULL
    """
    links = collect_tuples(
        queries.country_name_matching(spark, medium_dir), "name", "canonical_name"
    )
    assert sorted((name,) for name, _ in links) == sorted(
        run_sql(names_sql, medium_dir)[1]
    )
    assert all(
        normalise_name(name) == normalise_name(canonical) for name, canonical in links
    )
    assert len({canonical for _, canonical in links}) == len(
        {normalise_name(name) for name, _ in links}
    )


def test_cross_source_comparison_joins_on_canonical_name(spark, data_dir):
    spellings = {
        2021: "Republic of Ada",
        2022: "REPUBLIC OF ADA",
        2023: "Republic of Ada",
    }
    life_by_year = {2021: "70", 2022: "", 2023: "72"}
    life_rows = [
        {
            "row_id": year,
            "country": name,
            "year": year,
            "life_expectancy": life_by_year[year],
            "gdp": 9,
        }
        for year, name in spellings.items()
    ]
    vaccination_rows = [
        {
            "continent": "North",
            "location": name,
            "life_expectancy": value,
            "gdp_per_capita": 8.0,
        }
        for name, value in [("Ada", 70.0), ("Ada", 70.0), ("ada ", 73.0), (None, 1.0)]
    ]
    add_parquet_file(data_dir, LIFE_PANEL, life_rows)
    add_parquet_file(data_dir, VACCINATIONS, vaccination_rows)
    add_parquet_file(data_dir, DEATHS, [])
    linked_df = queries.life_cross_source_linked(spark, data_dir)
    assert collect_tuples(linked_df) == [("Ada", "both", 71.0, 9, 71.0, 8.0, 1.0)]
