"""DuckDB SQL reference implementations of the epidemic queries over the input tables."""

from vitalpanel.functions.sql import (
    mean,
    number,
    percent,
    rounded_percent,
    truncate_to_bigint,
)

DOSES = truncate_to_bigint("new_vaccinations")
PEOPLE = truncate_to_bigint("people_vaccinated")
HAS_KEY = "location IS NOT NULL AND date IS NOT NULL"

COUNTRY_DAYS = f"""
SELECT location, date, max(population) AS population,
       max(new_cases) AS new_cases, max(new_deaths) AS new_deaths
FROM covid_deaths WHERE continent IS NOT NULL AND {HAS_KEY} GROUP BY location, date
"""

COVID_DEATHS_SORTED = (
    "FROM covid_deaths ORDER BY location NULLS FIRST, date NULLS FIRST"
)

COVID_DAILY_COUNTS = f"""
SELECT location, date, total_cases, new_cases, total_deaths FROM ({COVID_DEATHS_SORTED})
"""

COVID_CUMULATIVE_COUNTS = (
    "SELECT location, date, total_cases, total_deaths FROM covid_deaths"
)

COVID_CASE_FATALITY = f"""
SELECT *, {rounded_percent("total_deaths", "total_cases")} AS death_percentage
FROM ({COVID_CUMULATIVE_COUNTS}) WHERE contains(lower(location), 'states')
"""

COVID_INFECTION_RATE = f"""
SELECT location, date, population, total_cases,
       {percent("total_cases", "population")} AS covid_percentage
FROM covid_deaths
"""

COVID_PEAK_INFECTION = f"""
SELECT location, population, max(total_cases) AS highest_infection_count,
       max(covid_percentage) AS percent_population_infected
FROM ({COVID_INFECTION_RATE}) GROUP BY ALL
"""

COVID_DEATHS_BY_COUNTRY = """
SELECT location, max(total_deaths) AS total_death_count
FROM covid_deaths WHERE continent IS NOT NULL GROUP BY ALL
"""

COVID_DEATHS_BY_CONTINENT = """
SELECT continent, max(total_deaths) AS total_death_count
FROM covid_deaths WHERE continent IS NOT NULL GROUP BY ALL
"""

COVID_CONTINENT_DEATH_RATES = """
WITH countries AS (
    SELECT continent, location, max(total_deaths) AS deaths, max(population) AS people
    FROM covid_deaths WHERE continent IS NOT NULL AND location IS NOT NULL GROUP BY ALL
)
SELECT continent, count(*) AS country_count, sum(deaths)::BIGINT AS total_deaths,
       sum(people)::BIGINT AS population, sum(deaths) / sum(people) * 100000 AS deaths_per_100k
FROM countries WHERE deaths IS NOT NULL AND people > 0 GROUP BY continent
"""

COUNTS_WORLDWIDE = "continent IS NOT NULL AND new_cases > 0"
_SUMS = "sum(new_cases)::BIGINT AS total_cases, sum(new_deaths)::BIGINT AS total_deaths"
TOTALS = f"{_SUMS}, {percent('sum(new_deaths)', 'sum(new_cases)')} AS death_percentage"

COVID_GLOBAL_TOTALS = f"SELECT {TOTALS} FROM covid_deaths WHERE {COUNTS_WORLDWIDE}"

COVID_GLOBAL_DAILY = f"""
SELECT date, {_SUMS}, {rounded_percent("sum(new_deaths)", "sum(new_cases)")} AS death_percentage
FROM covid_deaths WHERE {COUNTS_WORLDWIDE} GROUP BY date
"""

COVID_SEVEN_DAY_INCIDENCE = f"""
WITH days AS ({COUNTRY_DAYS})
SELECT d.location, d.date, count(w.new_cases) AS reported_days,
       sum(w.new_cases)::BIGINT AS cases_7d, sum(w.new_deaths)::BIGINT AS deaths_7d,
       sum(w.new_cases) / nullif(d.population, 0) * 100000 AS cases_per_100k
FROM days d JOIN days w ON w.location = d.location AND w.date BETWEEN d.date - 6 AND d.date
GROUP BY d.location, d.date, d.population
"""

COVID_VACCINATION_ROWS = "FROM covid_vaccinations"

COVID_DAILY_DOSES = """
SELECT location, date, new_vaccinations FROM covid_vaccinations
WHERE location = 'United States' AND new_vaccinations IS NOT NULL
"""

COUNTRY_PAIRS = """
SELECT d.*, v.new_vaccinations
FROM covid_deaths d JOIN covid_vaccinations v USING (location, date) WHERE d.continent IS NOT NULL
"""

COVID_ROLLING_DOSES_VIEW = f"""
SELECT continent, location, date, population, new_vaccinations,
       (sum({DOSES}) OVER so_far)::BIGINT AS rolling_people_vaccinated
FROM ({COUNTRY_PAIRS}) WINDOW so_far AS (PARTITION BY location ORDER BY date)
"""

COVID_ROLLING_DOSES_LOCATION = (
    f"FROM ({COVID_ROLLING_DOSES_VIEW}) WHERE location = 'United States'"
)

COVID_ROLLING_DOSE_RATE = f"""
SELECT *, {percent("rolling_people_vaccinated", "population")} AS vaccine_percentage
FROM ({COVID_ROLLING_DOSES_VIEW})
"""

COVID_VACCINATED_BY_COUNTRY = f"""
WITH pairs AS (
    SELECT location, d.population, {PEOPLE} AS people,
           CASE WHEN people IS NOT NULL THEN {number("people_vaccinated")} END AS untruncated
    FROM covid_vaccinations v JOIN covid_deaths d USING (location, date)
    WHERE v.continent IS NOT NULL
)
SELECT location, population, max(people) AS total_vaccinated,
       {percent("max(untruncated)", "population")} AS vaccine_percentage
FROM pairs GROUP BY location, population
"""

COVID_VACCINATED_BY_ROLLUP = f"""
SELECT *, {rounded_percent("total_vac", "population")} AS percent_vaccinated
FROM (
    SELECT location, population, max({PEOPLE}) AS total_vac
    FROM covid_vaccinations WHERE continent IS NULL GROUP BY ALL
)
"""

COVID_FATALITY_BY_COVERAGE = f"""
WITH days AS (FROM ({COUNTRY_DAYS}) WHERE new_cases > 0 AND new_deaths IS NOT NULL),
counts AS (
    SELECT location, date, max({PEOPLE}) AS people FROM covid_vaccinations
    WHERE {HAS_KEY} GROUP BY location, date HAVING people IS NOT NULL
)
SELECT CASE WHEN people IS NOT NULL AND population > 0
            THEN least(100, greatest(0, 10 * (10 * people::HUGEINT // population)))::INT
       END AS coverage_band,
       count(*) AS day_count, {TOTALS}
FROM days d ASOF LEFT JOIN counts c ON d.location = c.location AND d.date >= c.date
GROUP BY coverage_band
"""

COVID_COVERAGE_MILESTONES = f"""
SELECT location, min(date) AS started,
       min(date) FILTER (people * 100 >= population * 10) AS reached_10,
       min(date) FILTER (people * 100 >= population * 25) AS reached_25,
       min(date) FILTER (people * 100 >= population * 50) AS reached_50,
       min(date) FILTER (people * 100 >= population * 70) AS reached_70
FROM (SELECT *, ({PEOPLE})::HUGEINT AS people FROM covid_vaccinations)
WHERE continent IS NOT NULL AND {HAS_KEY} AND people > 0 AND population > 0 GROUP BY location
"""

COUNTRY_INDICATORS = """
FROM covid_vaccinations
WHERE location <> continent AND gdp_per_capita IS NOT NULL AND life_expectancy IS NOT NULL
"""

COVID_LIFE_BY_GDP = f"""
SELECT location, gdp_per_capita, {mean("life_expectancy", 2)} AS avg_life_expectancy
FROM ({COUNTRY_INDICATORS}) GROUP BY location, gdp_per_capita ORDER BY gdp_per_capita
"""

COVID_GDP_BY_LIFE = f"FROM ({COVID_LIFE_BY_GDP}) ORDER BY avg_life_expectancy"

COVID_JOIN_AUDIT = """
WITH pairs AS (
    SELECT location, date FROM covid_deaths JOIN covid_vaccinations USING (location, date)
),
facts AS (
    SELECT location, 'death' AS fact FROM covid_deaths
    UNION ALL SELECT location, 'vaccination' FROM covid_vaccinations
    UNION ALL SELECT location, 'lone death'
              FROM covid_deaths ANTI JOIN covid_vaccinations USING (location, date)
    UNION ALL SELECT location, 'lone vaccination'
              FROM covid_vaccinations ANTI JOIN covid_deaths USING (location, date)
    UNION ALL SELECT location, 'pair' FROM pairs
    UNION ALL SELECT location, 'multiplied' FROM pairs GROUP BY location, date HAVING count(*) > 1
)
SELECT location,
       count(*) FILTER (fact = 'death') AS death_rows,
       count(*) FILTER (fact = 'vaccination') AS vaccination_rows,
       count(*) FILTER (fact = 'lone death') AS unmatched_death_rows,
       count(*) FILTER (fact = 'lone vaccination') AS unmatched_vaccination_rows,
       count(*) FILTER (fact = 'pair') AS paired_rows,
       count(*) FILTER (fact = 'multiplied') AS multiplied_dates
FROM facts GROUP BY location
"""

COVID_REPEATED_DAYS = f"""
SELECT location, date, count(*) AS row_count,
       count(DISTINCT [total_cases, new_cases, total_deaths, new_deaths]) AS version_count,
       (sum(new_cases) - max(new_cases))::BIGINT AS overcounted_cases
FROM covid_deaths WHERE {HAS_KEY} GROUP BY location, date HAVING count(*) > 1
"""

COVID_UNREADABLE_DOSES = f"""
WITH reports AS (
    SELECT location, {DOSES} AS doses,
           CASE WHEN regexp_full_match(new_vaccinations, ' *[+-]?[0-9]{{1,3}}(,[0-9]{{3}})+ *')
                THEN try_cast(replace(new_vaccinations, ',', '') AS BIGINT) END AS recovered
    FROM covid_vaccinations WHERE trim(new_vaccinations, ' ') <> ''
)
SELECT location, count(*) AS report_count, count(*) - count(doses) AS unreadable_count,
       count(recovered) AS recoverable_count, sum(recovered)::BIGINT AS recoverable_doses
FROM reports GROUP BY location HAVING unreadable_count > 0
"""

COVID_COUNTER_AUDIT = f"""
WITH counters AS (
    SELECT location, date, 'cases' AS measure, max(total_cases) AS total, max(new_cases) AS added
    FROM covid_deaths WHERE {HAS_KEY} GROUP BY location, date
    UNION ALL
    SELECT location, date, 'deaths', max(total_deaths), max(new_deaths)
    FROM covid_deaths WHERE {HAS_KEY} GROUP BY location, date
)
SELECT c.location, c.date, c.measure, p.total AS prev_total, c.total, c.added AS increment,
       c.total - p.total - c.added AS difference
FROM counters c JOIN counters p
  ON p.location = c.location AND p.measure = c.measure AND p.date = c.date - 1
WHERE difference <> 0
"""

COVID_REPORTING_GAPS = f"""
WITH days AS (SELECT DISTINCT location, date FROM covid_deaths WHERE {HAS_KEY})
SELECT d.location, p.date + 1 AS gap_start, d.date - 1 AS gap_end,
       (d.date - p.date - 1)::INT AS missing_days
FROM days d ASOF JOIN days p ON d.location = p.location AND d.date > p.date
WHERE missing_days > 0
"""

COVID_ROLLUP_RECONCILIATION = f"""
WITH reports AS (
    SELECT continent, location, date, max(new_cases) AS cases
    FROM covid_deaths WHERE {HAS_KEY} GROUP BY ALL
),
sums AS (
    SELECT continent, date, count(*) AS country_count, sum(cases)::BIGINT AS country_cases
    FROM reports WHERE continent IS NOT NULL GROUP BY continent, date
)
SELECT s.*, r.cases AS rollup_cases, r.cases - s.country_cases AS difference
FROM sums s
LEFT JOIN reports r ON r.continent IS NULL AND r.location = s.continent AND r.date = s.date
"""

COVID_POPULATION_REPAIR = """
WITH daily AS (
    SELECT 'covid_deaths' AS source_table, area_code, location, date, population FROM covid_deaths
    UNION ALL
    SELECT 'covid_vaccinations', area_code, location, date, population FROM covid_vaccinations
),
donors AS (
    SELECT location, date, population FROM daily WHERE population > 0 AND date IS NOT NULL
    UNION
    SELECT location, date, population FROM population_estimates
    WHERE population > 0 AND date IS NOT NULL
),
needy AS (
    SELECT DISTINCT location, date FROM daily
    WHERE coalesce(population, 0) <= 0 AND date IS NOT NULL
),
nearest AS (
    SELECT location, n.date, d.population AS donated, d.date AS donor_date
    FROM needy n JOIN donors d USING (location)
    QUALIFY row_number() OVER (
        PARTITION BY location, n.date ORDER BY abs(d.date - n.date), d.date, d.population DESC) = 1
)
SELECT daily.*, if(population > 0, population, donated) AS repaired_population,
       if(population > 0, NULL, donor_date) AS donor_date
FROM daily LEFT JOIN nearest USING (location, date)
"""

COVID_CASE_DEATH_LAG = f"""
WITH days AS ({COUNTRY_DAYS}),
weeks AS (
    SELECT location, d.date, if(count(e.new_cases) = 7, sum(e.new_cases), NULL) AS cases,
           if(count(e.new_deaths) = 7, sum(e.new_deaths), NULL) AS deaths
    FROM days d JOIN days e USING (location) WHERE d.date - e.date BETWEEN 0 AND 6 GROUP BY ALL
),
lags AS (
    SELECT location, (d.date - c.date)::INTEGER AS lag_days, count(*) AS pair_count,
           corr(c.cases, d.deaths) AS correlation,
           {percent("sum(d.deaths)", "sum(c.cases)")} AS lagged_death_percentage
    FROM weeks c JOIN weeks d USING (location)
    WHERE d.date - c.date BETWEEN 0 AND 28 AND c.cases IS NOT NULL AND d.deaths IS NOT NULL
    GROUP BY location, lag_days
    HAVING count(*) >= 60 AND count(DISTINCT c.cases) > 1 AND count(DISTINCT d.deaths) > 1
),
best AS (FROM lags QUALIFY max(correlation) OVER (PARTITION BY location) - correlation <= 1e-9)
FROM best QUALIFY lag_days = min(lag_days) OVER (PARTITION BY location)
"""

COVID_MONOTONE_TOTALS = f"""
WITH days AS (
    SELECT location, date, max(total_cases) AS total_cases, max(total_deaths) AS total_deaths
    FROM covid_deaths WHERE {HAS_KEY} GROUP BY ALL
)
SELECT d.*, if(d.total_cases ISNULL, NULL, min(later.total_cases)) AS repaired_total_cases,
       if(d.total_deaths ISNULL, NULL, min(later.total_deaths)) AS repaired_total_deaths
FROM days d JOIN days later ON later.location = d.location AND later.date >= d.date
GROUP BY d.location, d.date, d.total_cases, d.total_deaths
"""

COVID_WAVES = f"""
WITH high AS (FROM ({COVID_SEVEN_DAY_INCIDENCE}) WHERE cases_7d > 0 AND cases_per_100k >= 50),
firsts AS (
    FROM high d ANTI JOIN high e ON e.location = d.location AND d.date - e.date BETWEEN 1 AND 7
),
numbered AS (
    SELECT d.location, d.date, d.cases_per_100k, count(*) AS wave
    FROM high d JOIN firsts f ON f.location = d.location AND f.date <= d.date GROUP BY ALL
)
SELECT location, wave, min(date) AS first_date,
       first(date ORDER BY cases_per_100k DESC, date) AS peak_date, max(date) AS last_date,
       max(cases_per_100k) AS peak_cases_per_100k
FROM numbered GROUP BY location, wave
"""

COVID_REVISION_IMPACT = f"""
WITH winners AS (
    FROM covid_revisions WHERE {HAS_KEY} QUALIFY row_number() OVER (
        PARTITION BY location, date ORDER BY issued_at DESC, revision_id DESC) = 1
),
stored AS (
    SELECT location, date, count(*) AS n, sum(new_cases) AS cases, sum(new_deaths) AS deaths
    FROM covid_deaths GROUP BY ALL
)
SELECT location, count(n) AS replaced_days, count(*) - count(n) AS added_days,
       sum(coalesce(new_cases, 0) - coalesce(cases, 0))::BIGINT AS case_change,
       sum(coalesce(new_deaths, 0) - coalesce(deaths, 0))::BIGINT AS death_change
FROM winners LEFT JOIN stored USING (location, date) GROUP BY location
"""
