"""Small edge-case inputs with many nulls, duplicates, ties, extreme values and malformed strings.

All names, values and corrupted lines are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta

from vitalpanel.longevity.exports import HEADER

NAMES = [
    None,
    "",
    " ",
    "United States",
    "united states ",
    "United States of America",
    "UNITED STATES OF AMERICA",
    "Afghanistan",
    "Albania",
    "Real Estates",
    "North",
    "South",
    'Comma, "Quote" \\ Land',
    "Île",
    "Île",
    "群島",
    "\U0001f30d",
    "\uff21",
    "X",
    "X20",
    "#Hash",
    "null",
    "Two\nLines",
]
CONTINENTS = [None, "", "North", "North", "South", "South"]
COUNT_TEXTS = [
    None,
    None,
    "",
    " ",
    "0",
    "-0",
    "7",
    "+7",
    " 12 ",
    "12.0",
    "12.9",
    "-12.9",
    "0.5",
    "007",
    "250",
    "999",
    "5000000000",
    "1,234",
    "1e3",
    "12.",
    ".5",
    "12\n",
    "\t12",
    "١٢",
    "NaN",
    "N/A",
    "99999999999999999999",
]
LIFE_TEXTS = [
    None,
    "",
    "",
    " ",
    "0",
    "0.0",
    "-0",
    "-3.5",
    " 65.3 ",
    "+70",
    "71,3",
    "1e2",
    "NaN",
    "65.3d",
    "50.9",
    "51.8",
    "60.25",
    "7.45",
]
STATUSES = [
    None,
    "",
    "",
    " ",
    "Developing",
    "Developed",
    "Developed",
    "developing",
    "Developed ",
]
YEARS = [None, 15, *range(2015, 2024), 2021, 2022, 2022]
LARGEST_INT = 2**31 - 1

FILE_NAMES = ["a.csv", "_b c.csv", "../d%.csv", "e.csv._COPYING_", "", "long" * 100]
CSV_LINES = [
    HEADER,
    "",
    " ",
    ",,,,,,,",
    "1,,,,,,,",
    '2,"","","","","","",""',
    HEADER.lower(),
    '3,"A, B",2020,"Developing","71,3",1,2.5,3',
    '4,"Say ""hi""",2020,x,y,1,2,3',
    '5,"open,2020,x,y,1,2,3',
    '6,A,2020,x,y,1,2,"3',
    '7,"A"B,2020,x,y,1,2,3',
    '8,Bare "inner" quotes,2020,x,y,1,2,3',
    '9,Bare " quote,2020,x,y,1,2,3',
    "10,A,2020,x,y,1,2",
    "11,A,2020,x,y,1,2,3,",
    "12,A,2020,x,y,1,2,3,4",
    " 13 , spaced , 2020 , , 65.3 , +1 , -2.50 , -3 ",
    '"14","Q","2020","","1","1","2.0","3"',
    "15,A,2O20,x,y,1,2,3",
    "16,A,2020.0,x,y,1,2,3",
    "17,A,2020,x,y,1,1e3,3",
    "18,A,2020,x,y,1,NaN,3",
    "19,A,2020,x,y,2147483648,2,3",
    "20,B,2020,x,y,2147483647,2,-2147483648",
    "21,A, ,x,y,1,2,3",
    "9223372036854775808,A,2020,x,y,1,2,3",
    "9223372036854775807,C,2020,x,y,1,2,3",
    "22.0,A,2020,x,y,1,2,3",
    "#23,A,2020,x,y,1,2,3",
    '24,"back\\",2020,back\\slash,\\N,1,2,3',
    '25,"""",2020,""""" ",null,1,2,3',
    "26,Î群\U0001f30d ,2020,\tx\t,y,1,2,3",
    f'27,"{"long, " * 20_000}",2020,x,y,1,2,3',
    f"28,A,2020,x,y,1,{'9' * 400},3",
    '29, "A",2020,x,y,1,2,3',
    '30,"A" ,2020,x,y,1,2,3',
    "31,Tie,2020,Developing,60,1,2,3",
    "31,Tie,2020,Developed,61,1,2,3",
    "32,Tie,2021,,,1,2,3",
    "32,Tie,2021,,,1,2,3",
    "33,Tie,2022,,62.5,1,2,3",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate records for every input table, keyed by table name."""
    rng = random.Random(seed)
    row_ids = rng.sample(range(-50, 2000), 420) + [2**62, -(2**62)]
    life_records = [_random_life_record(rng, row_id) for row_id in row_ids]
    boundary_cases = [
        (-LARGEST_INT - 1, ""),
        (-LARGEST_INT, "5"),
        (LARGEST_INT - 1, "9"),
        (LARGEST_INT, ""),
    ]
    life_records += [
        {"row_id": 5000 + i, "country": "Edge", "year": year, "life_expectancy": text}
        for i, (year, text) in enumerate(boundary_cases)
    ]
    revisions = [
        {
            "revision_id": i,
            "issued_at": _random_timestamp(rng),
            **_random_case_record(rng),
        }
        for i in range(200)
    ]
    changes = [
        {
            "change_id": i,
            "issued_at": _random_timestamp(rng),
            "change_kind": rng.choice(
                ["upsert", "upsert", "upsert", "delete", "DELETE", None]
            ),
            **_random_life_record(
                rng, rng.choice([None, *range(9000, 9010), *row_ids[:50]])
            ),
        }
        for i in range(120)
    ]
    lines = rng.sample(CSV_LINES, len(CSV_LINES))
    return {
        "covid_deaths": _add_duplicates(
            rng, [_random_case_record(rng) for _ in range(600)]
        ),
        "covid_vaccinations": _add_duplicates(
            rng, [_random_vaccination_record(rng) for _ in range(700)]
        ),
        "covid_revisions": _add_duplicates(rng, revisions),
        "life_panel": life_records,
        "life_changes": _add_duplicates(rng, changes),
        "life_csv_lines": [
            {"line_id": i, "file_name": rng.choice(FILE_NAMES), "line": line}
            for i, line in enumerate(lines)
        ],
        "population_estimates": [
            {
                "estimate_id": i,
                **_random_location_and_date(rng),
                "population": rng.choice([None, -1, 0, i]),
            }
            for i in range(60)
        ],
    }


def _add_duplicates(rng: random.Random, records: list[dict]) -> list[dict]:
    with_duplicates = records + rng.choices(records, k=len(records) // 5)
    return rng.sample(with_duplicates, len(with_duplicates))


def _random_timestamp(rng: random.Random) -> datetime:
    day = datetime(2021, rng.choice([1, 2, 3, 5]), rng.choice([1, 7, 14, 28]))
    return day + rng.choice([timedelta(0), timedelta(hours=2.5), timedelta(seconds=-1)])


def _random_location_and_date(rng: random.Random) -> dict:
    days = [
        date(2021, 1, 24) + timedelta(offset) for offset in (*range(12), 14, 15, 22, 40)
    ]
    return {
        "area_code": rng.choice([None, "A", "B"]),
        "continent": rng.choice(CONTINENTS),
        "location": rng.choice([*NAMES, "United States"]),
        "date": rng.choice([None, *days]),
        "population": rng.choice([None, 0, 70, 1000, 1000, 1000, 8_000_000_000]),
    }


def _random_case_record(rng: random.Random) -> dict:
    return {
        **_random_location_and_date(rng),
        "total_cases": rng.choice([None, 0, 8, 160, 800, 20_000, 5_000_000_000]),
        "new_cases": rng.choice([None, -5, 0, 1, 8, 152, 800]),
        "total_deaths": rng.choice([None, -1, 0, 1, 2, 201]),
        "new_deaths": rng.choice([None, None, -1, 0, 1, 23]),
    }


def _random_vaccination_record(rng: random.Random) -> dict:
    return {
        **_random_location_and_date(rng),
        "new_vaccinations": rng.choice(COUNT_TEXTS),
        "people_vaccinated": rng.choice(COUNT_TEXTS),
        "gdp_per_capita": rng.choice([None, 0.0, 1234.567, 50_000.0]),
        "life_expectancy": rng.choice([None, 0.0, 1.005, 70.01, 70.02, 81.135]),
    }


def _random_life_record(rng: random.Random, row_id: int | None) -> dict:
    country = rng.choice(NAMES) if rng.random() < 0.6 else f"Small {rng.randrange(30)}"
    valid_life_expectancy = f"{rng.randrange(500, 520) / 10}"
    return {
        "row_id": row_id,
        "country": country,
        "year": rng.choice(YEARS),
        "status": rng.choice(STATUSES),
        "life_expectancy": (
            rng.choice(LIFE_TEXTS) if rng.random() < 0.5 else valid_life_expectancy
        ),
        "adult_mortality": rng.choice([None, 0, -4, 90, 150, 310, LARGEST_INT]),
        "bmi": rng.choice(
            [None, 0.0, -0.0, 0.04, 1.1, 5.5, 2.9, 14.5, 14.4, 25.15, 29.0]
        ),
        "gdp": rng.choice(
            [None, 0, -1, 1, 1799, 1800, 1801, 4096, 70_000, LARGEST_INT]
        ),
    }
