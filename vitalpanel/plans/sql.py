"""DuckDB reference queries that compute each batch job's result from the input tables."""

from vitalpanel.epidemic import sql as epidemic
from vitalpanel.epidemic.sql import (
    COUNTRY_PAIRS,
    COUNTS_WORLDWIDE,
    DOSES,
    HAS_KEY,
    PEOPLE,
    TOTALS,
)
from vitalpanel.functions.sql import number, percent
from vitalpanel.longevity import sql as longevity
from vitalpanel.longevity.exports import HEADER
from vitalpanel.longevity.sql import STEPS, build_cleaning_ctes

DELETE_DUPLICATES = """
FROM life_panel WHERE row_id IN (SELECT min(row_id) FROM life_panel GROUP BY country, year)
"""

CLEAN_PANEL = f"{STEPS} FROM cleaned"

LIFE_CLEAN_STORED_TABLE = f"""{STEPS}
SELECT row_id, 'deleted' AS change_kind, country, year,
       NULL::VARCHAR AS new_status, NULL::DOUBLE AS new_life_expectancy
FROM life_panel ANTI JOIN kept USING (row_id)
UNION ALL
SELECT row_id, 'status_filled', c.country, c.year, c.status, NULL
FROM cleaned c JOIN kept k USING (row_id) WHERE c.status IS DISTINCT FROM k.status
UNION ALL
SELECT row_id, 'life_filled', c.country, c.year, NULL, c.life_expectancy
FROM cleaned c JOIN numbers n USING (row_id) WHERE c.life_expectancy IS DISTINCT FROM n.life
"""

_FIELD = '("(?:[^"]|"")*"|(?:[^",](?:[^",]|"[^",]*")*)?)'
_RECORD = ",".join([_FIELD] * 8)
_RAW_FIELDS = ", ".join(
    f"regexp_extract(line, '^{_RECORD}$', {i})" for i in range(1, 9)
)


def _parse_integer_sql(text: str, data_type: str) -> str:
    is_integer = f"regexp_full_match({text}, ' *[+-]?[0-9]+ *')"
    return f"CASE WHEN {is_integer} THEN try_cast(trim({text}) AS {data_type}) END"


LIFE_CSV_LOAD = f"""
WITH records AS (
    SELECT [nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '')
            FOR raw IN [{_RAW_FIELDS}]] AS f
    FROM life_csv_lines WHERE line <> '{HEADER}' AND regexp_full_match(line, '{_RECORD}')
)
SELECT {_parse_integer_sql("f[1]", "BIGINT")} AS row_id, f[2] AS country, {_parse_integer_sql("f[3]", "INT")} AS year,
       f[4] AS status, f[5] AS life_expectancy, {_parse_integer_sql("f[6]", "INT")} AS adult_mortality,
       {number("f[7]")} AS bmi, {_parse_integer_sql("f[8]", "INT")} AS gdp
FROM records
WHERE row_id IS NOT NULL AND (f[3] IS NULL OR year IS NOT NULL)
  AND (f[6] IS NULL OR adult_mortality IS NOT NULL)
  AND (f[7] IS NULL OR isfinite(bmi)) AND (f[8] IS NULL OR gdp IS NOT NULL)
"""

LIFE_CSV_TO_CLEAN_TABLE = f"{build_cleaning_ctes(f'({LIFE_CSV_LOAD})')} FROM cleaned"

_EDITED_PANEL = """(
WITH winners AS (
    FROM life_changes WHERE row_id IS NOT NULL AND change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY issued_at DESC, change_id DESC) = 1
)
FROM life_panel ANTI JOIN winners USING (row_id)
UNION ALL
SELECT * EXCLUDE (change_id, issued_at, change_kind) FROM winners WHERE change_kind = 'upsert'
)"""

LIFE_CHANGES_MERGE = f"{build_cleaning_ctes(_EDITED_PANEL)} FROM cleaned"

COVID_STAGED_DOSE_TOTALS = f"""
SELECT location, population, sum({DOSES})::BIGINT AS total_vaccines
FROM ({COUNTRY_PAIRS}) GROUP BY location, population
"""

LATEST_FIRST = "ORDER BY issued_at DESC, revision_id DESC"

COVID_REVISION_UPSERT = f"""
WITH winners AS (
    FROM covid_revisions WHERE {HAS_KEY}
    QUALIFY row_number() OVER (PARTITION BY location, date {LATEST_FIRST}) = 1
)
SELECT *, NULL::BIGINT AS revision_id FROM covid_deaths ANTI JOIN winners USING (location, date)
UNION ALL
SELECT * EXCLUDE (revision_id, issued_at), revision_id FROM winners
"""

COVID_GLOBAL_TOTALS_REFRESH = f"""
WITH feed AS (
    SELECT *, date_trunc('month', issued_at)::DATE AS issued FROM covid_revisions WHERE {HAS_KEY}
),
months AS (SELECT DISTINCT issued AS as_of_month FROM feed),
winners AS (
    FROM months JOIN feed ON issued <= as_of_month
    QUALIFY row_number() OVER (PARTITION BY as_of_month, location, date {LATEST_FIRST}) = 1
),
panels AS (
    SELECT as_of_month, continent, new_cases, new_deaths FROM winners
    UNION ALL
    SELECT as_of_month, continent, new_cases, new_deaths
    FROM (SELECT *, unnest((SELECT list(as_of_month) FROM months)) AS as_of_month FROM covid_deaths)
    ANTI JOIN winners USING (as_of_month, location, date)
)
FROM months LEFT JOIN (
    SELECT as_of_month, {TOTALS} FROM panels WHERE {COUNTS_WORLDWIDE} GROUP BY as_of_month
) USING (as_of_month)
"""


def _last_non_null_sql(column: str) -> str:
    return f"first({column} ORDER BY date DESC, {column} DESC) FILTER ({column} IS NOT NULL)"


COVID_COUNTRY_DASHBOARD = f"""
WITH cases AS (
    SELECT location, max(date) AS last_date, {_last_non_null_sql("population")} AS population,
           {_last_non_null_sql("total_cases")} AS total_cases,
           {_last_non_null_sql("total_deaths")} AS total_deaths
    FROM covid_deaths WHERE continent IS NOT NULL AND {HAS_KEY} GROUP BY location
),
people AS (
    SELECT location, {_last_non_null_sql(PEOPLE)} AS people_vaccinated
    FROM covid_vaccinations WHERE continent IS NOT NULL AND {HAS_KEY} GROUP BY location
)
SELECT *, {percent("total_cases", "population")} AS infected_percentage,
       {percent("total_deaths", "total_cases")} AS death_percentage,
       {percent("people_vaccinated", "population")} AS vaccinated_percentage
FROM cases LEFT JOIN people USING (location)
"""


def _row_counts_sql(**queries: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS output_name, count(*) AS row_count FROM ({query})"
        for name, query in queries.items()
    )


LIFE_STUDY_RUN = _row_counts_sql(
    clean_panel=CLEAN_PANEL,
    find_duplicate_keys=longevity.FIND_DUPLICATE_KEYS,
    number_duplicates=longevity.NUMBER_DUPLICATES,
    surplus_duplicates=longevity.SURPLUS_DUPLICATES,
    missing_rows=longevity.MISSING_ROWS,
    preview_interpolation=longevity.PREVIEW_INTERPOLATION,
    life_status_values=longevity.LIFE_STATUS_VALUES,
    life_countries_with_status=longevity.LIFE_COUNTRIES_WITH_STATUS,
    life_country_history=longevity.LIFE_COUNTRY_HISTORY,
    life_min_max=longevity.LIFE_MIN_MAX,
    life_min_max_valid=longevity.LIFE_MIN_MAX_VALID,
    life_increase=longevity.LIFE_INCREASE,
    life_increase_extremes=longevity.LIFE_INCREASE_EXTREMES,
    life_by_year=longevity.LIFE_BY_YEAR,
    life_vs_bmi=longevity.LIFE_VS_BMI,
    life_vs_bmi_valid=longevity.LIFE_VS_BMI_VALID,
    life_bmi_extremes=longevity.LIFE_BMI_EXTREMES,
    life_vs_gdp=longevity.LIFE_VS_GDP,
    life_gdp_snapshot=longevity.LIFE_GDP_SNAPSHOT,
    life_gdp_split=longevity.LIFE_GDP_SPLIT,
    life_by_status=longevity.LIFE_BY_STATUS,
    life_by_status_counts=longevity.LIFE_BY_STATUS_COUNTS,
    life_rolling_mortality=longevity.LIFE_ROLLING_MORTALITY,
)

COVID_STUDY_RUN = _row_counts_sql(
    covid_staged_dose_totals=COVID_STAGED_DOSE_TOTALS,
    covid_deaths_sorted=epidemic.COVID_DEATHS_SORTED,
    covid_daily_counts=epidemic.COVID_DAILY_COUNTS,
    covid_case_fatality=epidemic.COVID_CASE_FATALITY,
    covid_cumulative_counts=epidemic.COVID_CUMULATIVE_COUNTS,
    covid_infection_rate=epidemic.COVID_INFECTION_RATE,
    covid_peak_infection=epidemic.COVID_PEAK_INFECTION,
    covid_deaths_by_country=epidemic.COVID_DEATHS_BY_COUNTRY,
    covid_deaths_by_continent=epidemic.COVID_DEATHS_BY_CONTINENT,
    covid_global_totals=epidemic.COVID_GLOBAL_TOTALS,
    covid_global_daily=epidemic.COVID_GLOBAL_DAILY,
    covid_rolling_doses_location=epidemic.COVID_ROLLING_DOSES_LOCATION,
    covid_rolling_dose_rate=epidemic.COVID_ROLLING_DOSE_RATE,
    covid_rolling_doses_view=epidemic.COVID_ROLLING_DOSES_VIEW,
    covid_vaccinated_by_country=epidemic.COVID_VACCINATED_BY_COUNTRY,
    covid_vaccinated_by_rollup=epidemic.COVID_VACCINATED_BY_ROLLUP,
    covid_life_by_gdp=epidemic.COVID_LIFE_BY_GDP,
    covid_gdp_by_life=epidemic.COVID_GDP_BY_LIFE,
    covid_daily_doses=epidemic.COVID_DAILY_DOSES,
)

COVID_CLEAN_DAILY_PANEL = f"""
WITH reports AS (
    FROM (FROM covid_deaths UNION ALL BY NAME FROM covid_vaccinations)
    WHERE continent IS NOT NULL AND {HAS_KEY}
),
days AS (
    SELECT location, date, max(continent) AS continent,
           max(population) FILTER (population > 0) AS population,
           max(COLUMNS('_cases|_deaths')), max({PEOPLE}) AS people
    FROM reports GROUP BY location, date
),
districts AS (SELECT location, date, area_code, max({DOSES}) AS doses FROM reports GROUP BY ALL),
doses AS (SELECT location, date, sum(doses)::BIGINT AS new_doses FROM districts GROUP BY ALL),
calendar AS (
    SELECT location, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM reports GROUP BY location
)
SELECT last_value(days.continent IGNORE NULLS) OVER so_far AS continent, location, date,
       days.continent IS NOT NULL AS reported,
       last_value(population IGNORE NULLS) OVER so_far AS population,
       last_value(total_cases IGNORE NULLS) OVER so_far AS total_cases, new_cases,
       last_value(total_deaths IGNORE NULLS) OVER so_far AS total_deaths, new_deaths,
       last_value(people IGNORE NULLS) OVER so_far AS people_vaccinated, new_doses
FROM calendar LEFT JOIN days USING (location, date) LEFT JOIN doses USING (location, date)
WINDOW so_far AS (PARTITION BY location ORDER BY date)
"""
