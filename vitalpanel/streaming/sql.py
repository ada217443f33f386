"""DuckDB reference queries for the expected streaming output once all input is processed."""

from vitalpanel.epidemic.sql import COUNTRY_PAIRS, COVID_GLOBAL_DAILY, DOSES, HAS_KEY
from vitalpanel.plans.sql import CLEAN_PANEL, LATEST_FIRST, LIFE_CSV_LOAD

STREAM_GLOBAL_DAILY = COVID_GLOBAL_DAILY

STREAM_CSV_INGEST = LIFE_CSV_LOAD

STREAM_CLEAN_PANEL = CLEAN_PANEL

STREAM_RUNNING_DOSES = f"""
SELECT *, (sum(daily_doses) OVER (PARTITION BY location ORDER BY date))::BIGINT AS running_doses
FROM (
    SELECT location, date, sum({DOSES})::BIGINT AS daily_doses
    FROM covid_vaccinations WHERE continent IS NOT NULL AND {HAS_KEY} GROUP BY location, date
)
"""

STREAM_PANEL_JOIN = f"""
SELECT continent, location, date, population, new_cases, new_deaths, {DOSES} AS new_doses
FROM ({COUNTRY_PAIRS})
"""

STREAM_LATEST_REVISIONS = f"""
SELECT location, date, revision_id, issued_at, total_cases, new_cases, total_deaths, new_deaths,
       count(DISTINCT revision_id) OVER (PARTITION BY location, date) AS revision_count
FROM covid_revisions WHERE {HAS_KEY}
QUALIFY row_number() OVER (PARTITION BY location, date {LATEST_FIRST}) = 1
"""

STREAM_REVISION_DELAYS = f"""
SELECT date_trunc('week', issued_at)::DATE AS week_start, continent, count(*) AS revision_count,
       count(*) FILTER (delay > 7) AS late_count, avg(delay) AS avg_delay_days,
       max(delay)::INT AS max_delay_days
FROM (SELECT DISTINCT *, issued_at::DATE - date AS delay FROM covid_revisions WHERE {HAS_KEY})
GROUP BY week_start, continent
"""
