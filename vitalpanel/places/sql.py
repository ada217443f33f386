"""Reference implementations of the cross-panel queries, in DuckDB SQL over the input tables."""

from vitalpanel.epidemic.sql import COUNTRY_INDICATORS
from vitalpanel.longevity.sql import LIFE_GDP_SNAPSHOT
from vitalpanel.plans.sql import CLEAN_PANEL, COVID_COUNTRY_DASHBOARD

LIFE_CROSS_SOURCE_COMPARISON = f"""
WITH yearly AS (FROM ({LIFE_GDP_SNAPSHOT}) WHERE country IS NOT NULL),
daily AS (
    SELECT location, avg(life_expectancy) AS daily_life, avg(gdp_per_capita) AS daily_gdp
    FROM ({COUNTRY_INDICATORS}) GROUP BY location
)
SELECT coalesce(y.country, location) AS country,
       CASE WHEN location IS NULL THEN 'yearly' WHEN y.country IS NULL THEN 'daily' ELSE 'both' END
           AS found_in,
       life_expectancy AS yearly_life, gdp AS yearly_gdp, daily_life, daily_gdp,
       daily_life / life_expectancy AS life_ratio
FROM yearly y FULL JOIN daily ON y.country = location
"""

COVID_OUTCOMES_BY_DEVELOPMENT = f"""
WITH countries AS (
    FROM ({COVID_COUNTRY_DASHBOARD}) LEFT JOIN (FROM ({CLEAN_PANEL}) WHERE year = 2022)
        ON country = if(location = 'United States', 'United States of America', location)
    WHERE population > 0
),
names AS (
    SELECT unnest(['Developed', 'Developing', 'high_gdp', 'low_gdp', 'unmatched']) AS country_group
)
SELECT country_group, count(location) AS country_count, sum(population)::BIGINT AS population,
       sum(total_cases) / sum(population) FILTER (total_cases NOTNULL) * 1e5 AS cases_per_100k,
       sum(total_deaths) / sum(population) FILTER (total_deaths NOTNULL) * 1e5 AS deaths_per_100k,
       sum(people_vaccinated) / sum(population) FILTER (people_vaccinated NOTNULL) * 100
           AS vaccinated_percentage
FROM names LEFT JOIN countries ON CASE country_group
    WHEN 'high_gdp' THEN gdp >= 1800
    WHEN 'low_gdp' THEN gdp > 0 AND gdp <= 1800
    WHEN 'unmatched' THEN country IS NULL
    ELSE status = country_group END
GROUP BY country_group
"""
