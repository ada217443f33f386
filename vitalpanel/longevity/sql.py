"""DuckDB reference SQL for the life-expectancy queries, defined over the input tables."""

from vitalpanel.functions.sql import (
    to_billionths,
    difference,
    mean,
    rounded_midpoint,
    number,
    rounded_quotient,
)
from vitalpanel.sources.inputs import LIFE_PANEL


def build_cleaning_ctes(raw_table: str = "life_panel") -> str:
    """Build the WITH clause that cleans a raw panel.

    The intermediate CTEs include ``kept`` (deduplicated), ``labelled`` (statuses filled) and
    ``numbers`` (life expectancy parsed).
    """
    return f"""
WITH kept AS (
    FROM {raw_table} QUALIFY row_number() OVER (
        PARTITION BY country, year
        ORDER BY row_id, status NULLS FIRST, {number("life_expectancy")} NULLS FIRST,
                 adult_mortality NULLS FIRST, bmi NULLS FIRST, gdp NULLS FIRST) = 1
),
labelled AS (
    SELECT * REPLACE (CASE
        WHEN status <> '' THEN status
        WHEN country IN (SELECT country FROM kept WHERE status = 'Developing') THEN 'Developing'
        WHEN country IN (SELECT country FROM kept WHERE status = 'Developed') THEN 'Developed'
        ELSE status END AS status)
    FROM kept
),
numbers AS (SELECT *, {number("life_expectancy")} AS life FROM kept),
lives AS (
    SELECT c.row_id, coalesce(c.life, {rounded_midpoint("p.life", "n.life")}) AS life
    FROM numbers c
    LEFT JOIN numbers p ON p.country = c.country AND p.year = c.year::BIGINT - 1
    LEFT JOIN numbers n ON n.country = c.country AND n.year = c.year::BIGINT + 1
),
cleaned AS (
    SELECT labelled.* REPLACE (life AS life_expectancy) FROM labelled JOIN lives USING (row_id)
),
observed AS (FROM numbers WHERE country IS NOT NULL AND year IS NOT NULL AND life > 0)
"""


STEPS = build_cleaning_ctes()


def _column_profile_sql(column: str, data_type: str) -> str:
    is_blank = "false"
    is_zero = "false"
    is_unparseable = "false"
    if data_type != "string":
        is_zero = f"{column} = 0"
    else:
        is_blank = f"{column} = ''"
    if column == "life_expectancy":
        is_zero = f"{number(column)} = 0"
        is_unparseable = f"{column} <> '' AND {number(column)} IS NULL"
    return f"""
SELECT '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,
       count(*) FILTER ({is_blank}) AS blank_count, count(*) FILTER ({is_zero}) AS zero_count,
       count(*) FILTER ({is_unparseable}) AS unreadable_count,
       count(DISTINCT {column}) AS distinct_count
FROM life_panel
"""


LIFE_COLUMN_PROFILE = "UNION ALL".join(
    _column_profile_sql(*column) for column in LIFE_PANEL.columns.items()
)

LIFE_RAW_ROWS = "FROM life_panel"

FIND_DUPLICATE_KEYS = """
SELECT country, year, count(*) AS num_of_copies FROM life_panel GROUP BY ALL HAVING count(*) > 1
"""

NUMBER_DUPLICATES = """
SELECT row_id, country || year::VARCHAR AS country_year,
       row_number() OVER (PARTITION BY country, year ORDER BY row_id) AS row_num
FROM life_panel
"""

SURPLUS_DUPLICATES = f"FROM ({NUMBER_DUPLICATES}) WHERE row_num > 1"

MISSING_ROWS = f"""{STEPS}
SELECT 'status' AS missing_column, k.*, coalesce(c.status, '') = '' AS still_missing
FROM kept k JOIN cleaned c USING (row_id) WHERE coalesce(k.status, '') = ''
UNION ALL
SELECT 'life_expectancy', k.*, c.life_expectancy IS NULL
FROM kept k JOIN cleaned c USING (row_id) WHERE coalesce(k.life_expectancy, '') = ''
"""

PREVIEW_INTERPOLATION = f"""{STEPS}
SELECT c.country, c.year AS curr_year, c.life_expectancy AS curr_life_expectancy,
       p.year AS prev_year, p.life AS prev_life_expectancy,
       n.year AS next_year, n.life AS next_life_expectancy,
       {rounded_midpoint("p.life", "n.life")} AS avg_life_expectancy
FROM numbers c
JOIN numbers p ON p.country = c.country AND p.year = c.year::BIGINT - 1
JOIN numbers n ON n.country = c.country AND n.year = c.year::BIGINT + 1
WHERE c.life IS NULL
"""

LIFE_BMI_JUMPS = f"""{STEPS}
SELECT c.country, c.year, p.bmi AS prev_bmi, c.bmi, c.bmi / p.bmi AS ratio
FROM kept c JOIN kept p ON p.country = c.country AND p.year = c.year::BIGINT - 1
WHERE c.bmi > 0 AND p.bmi > 0
  AND {to_billionths("greatest(c.bmi, p.bmi)")} >= 5 * {to_billionths("least(c.bmi, p.bmi)")}
"""

LIFE_BMI_REPAIRS = f"""{STEPS},
typical AS (SELECT country, median(bmi) AS typical_bmi FROM kept WHERE bmi >= 10 GROUP BY country)
SELECT row_id, country, year, bmi, typical_bmi,
       if(abs(tenfold - typical_bmi) < typical_bmi / 2, tenfold, NULL) AS repaired_bmi
FROM (SELECT *, {to_billionths("bmi")} / 1e8 AS tenfold FROM kept WHERE bmi > 0 AND bmi < 10)
LEFT JOIN typical USING (country)
"""

LIFE_MISCUT_KEYS = """
WITH miscut AS (
    SELECT row_id, country, year, left(country, -2) AS repaired_country,
           (try_cast(right(country, 2) AS INT) * 100 + year)::INT AS repaired_year
    FROM life_panel WHERE year BETWEEN 0 AND 99 AND (country LIKE '%_19' OR country LIKE '%_20')
)
SELECT *, CASE
    WHEN EXISTS (FROM life_panel p WHERE p.country = repaired_country AND p.year = repaired_year)
        THEN 'duplicate'
    WHEN repaired_country IN (SELECT country FROM life_panel) THEN 'fills_year'
    ELSE 'new_country' END AS effect
FROM miscut
"""

PROPAGATE_LABEL = f"""{STEPS}
SELECT * REPLACE (
    CASE WHEN country IN (SELECT country FROM kept WHERE status = 'Developing') THEN 'Developing'
         ELSE status END AS status)
FROM kept
"""

FILL_LABEL_FROM_ENTITY = f"{STEPS} FROM labelled"

INTERPOLATE_MISSING = f"""{STEPS}
SELECT kept.* REPLACE (life AS life_expectancy) FROM kept JOIN lives USING (row_id)
"""

_ON_THE_LINE = rounded_quotient(
    f"{to_billionths('p.life')} * (n.year - c.year) + {to_billionths('n.life')} * (c.year - p.year)",
    "(n.year - p.year) * 1000000000",
    1,
)

INTERPOLATE_LONG_GAPS = f"""{STEPS},
points AS (SELECT country, year::BIGINT AS year, life FROM numbers WHERE life IS NOT NULL)
SELECT c.row_id, c.country, c.year, coalesce(c.life, {_ON_THE_LINE}) AS life_expectancy,
       c.life IS NULL AND p.life IS NOT NULL AND n.life IS NOT NULL AS was_filled
FROM numbers c
ASOF LEFT JOIN points p ON c.country = p.country AND c.year::BIGINT > p.year
ASOF LEFT JOIN points n ON c.country = n.country AND c.year::BIGINT < n.year
"""

LIFE_STATUS_VALUES = f"{STEPS} SELECT DISTINCT status FROM kept WHERE status <> ''"

LIFE_COUNTRIES_WITH_STATUS = f"""{STEPS}
SELECT DISTINCT country FROM kept WHERE status = 'Developing'
"""

LIFE_COUNTRY_HISTORY = (
    f"{STEPS} FROM labelled WHERE country IN ('Afghanistan', 'Albania')"
)

LIFE_MIN_MAX = f"""{STEPS}
SELECT country, min(life_expectancy) AS min_life_expec, max(life_expectancy) AS max_life_expec
FROM cleaned GROUP BY country
"""

LIFE_MIN_MAX_VALID = (
    f"FROM ({LIFE_MIN_MAX}) WHERE min_life_expec <> 0 AND max_life_expec <> 0"
)

LIFE_INCREASE = f"""
SELECT *, {difference("max_life_expec", "min_life_expec")} AS life_increase
FROM ({LIFE_MIN_MAX_VALID})
"""


def _top_and_bottom_sql(rows: str, metric: str) -> str:
    return f"""
WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY {metric} DESC, country NULLS FIRST) AS from_top,
              row_number() OVER (ORDER BY {metric}, country NULLS FIRST) AS from_bottom
    FROM ({rows})
)
FROM ranked h JOIN ranked l ON h.from_top = l.from_bottom
"""


LIFE_INCREASE_EXTREMES = f"""{_top_and_bottom_sql(LIFE_INCREASE, "life_increase")}
SELECT h.from_top AS rank, h.country AS highest_country, h.life_increase AS highest_life_increase,
       l.country AS lowest_country, l.life_increase AS lowest_life_increase
"""

LIFE_FIRST_LAST_CHANGE = f"""{STEPS},
ends AS (
    SELECT country, min(year) AS first_year, max(year) AS last_year,
           first(life_expectancy ORDER BY year) AS first_life,
           last(life_expectancy ORDER BY year) AS last_life,
           min(life_expectancy) AS lowest, max(life_expectancy) AS highest
    FROM cleaned WHERE country IS NOT NULL AND year IS NOT NULL AND life_expectancy > 0
    GROUP BY country
)
SELECT * EXCLUDE (lowest, highest), {difference("last_life", "first_life")} AS life_change,
       {difference("highest", "lowest")} AS life_range
FROM ends
"""

LIFE_BY_YEAR = f"""{STEPS}
SELECT year, {mean("life_expectancy", 2)} AS avg_life_expectancy
FROM cleaned WHERE life_expectancy <> 0 GROUP BY year
"""


def _life_expectancy_and_bmi_sql(condition: str) -> str:
    return f"""{STEPS}
SELECT country, {mean("life_expectancy", 1)} AS avg_life_expec, {mean("bmi", 1)} AS avg_bmi
FROM cleaned WHERE {condition} GROUP BY country
"""


LIFE_VS_BMI = _life_expectancy_and_bmi_sql("life_expectancy <> 0")

LIFE_VS_BMI_VALID = f"FROM ({LIFE_VS_BMI}) WHERE avg_bmi <> 0"

_KNOWN_BMI = (
    f"FROM ({_life_expectancy_and_bmi_sql('life_expectancy > 0')}) WHERE avg_bmi > 0"
)

LIFE_BMI_EXTREMES = f"""{_top_and_bottom_sql(_KNOWN_BMI, "avg_bmi")}
SELECT h.from_top AS rank, h.country AS highest_country,
       h.avg_life_expec AS highest_avg_life_expec, h.avg_bmi AS highest_avg_bmi,
       l.country AS lowest_country,
       l.avg_life_expec AS lowest_avg_life_expec, l.avg_bmi AS lowest_avg_bmi
WHERE h.from_top <= 10
"""

LIFE_VS_GDP = f"""{STEPS}
SELECT country, {mean("life_expectancy", 1)} AS avg_life_expectancy, {mean("gdp", 1)} AS avg_gdp
FROM cleaned GROUP BY country
"""

LIFE_GDP_SNAPSHOT = f"""{STEPS}
SELECT country, life_expectancy, gdp FROM cleaned
WHERE year = 2022 AND life_expectancy <> 0 AND gdp <> 0
"""


def _gdp_split_aggregates_sql(threshold: str) -> str:
    return ",".join(f"""
       sum(if(gdp {operator} {threshold}, 1, 0))::BIGINT AS {group}_gdp_count,
       {mean(f"if(gdp {operator} {threshold}, life_expectancy, NULL)", 2)}
           AS {group}_gdp_life_expectancy
""" for group, operator in (("high", ">="), ("low", "<=")))


LIFE_GDP_SPLIT = (
    f"{STEPS} SELECT {_gdp_split_aggregates_sql('1800')} FROM cleaned WHERE year = 2022"
)

LIFE_GDP_MEDIAN_SPLIT = f"""{STEPS}
SELECT year, median_gdp, {_gdp_split_aggregates_sql("median_gdp")}
FROM (
    SELECT *, median(gdp::DOUBLE) OVER (PARTITION BY year) AS median_gdp
    FROM cleaned WHERE year IS NOT NULL AND life_expectancy > 0 AND gdp > 0
)
GROUP BY year, median_gdp
"""

LIFE_BY_STATUS_COUNTS = f"""{STEPS}
SELECT status, count(DISTINCT country) AS num_of_countries,
       {mean("life_expectancy", 1)} AS avg_life_expec
FROM cleaned GROUP BY status
"""

LIFE_BY_STATUS = f"SELECT status, avg_life_expec FROM ({LIFE_BY_STATUS_COUNTS})"

LIFE_ROLLING_MORTALITY = f"""{STEPS}
SELECT country, year, adult_mortality, (sum(adult_mortality) OVER so_far)::BIGINT AS rolling_total
FROM kept WHERE lower(country) = 'united states of america'
WINDOW so_far AS (PARTITION BY country ORDER BY year NULLS FIRST)
"""

LIFE_FACTOR_CORRELATIONS = f"""{STEPS},
factors AS (
    SELECT year, life_expectancy AS life, unnest(['gdp', 'bmi', 'adult_mortality']) AS factor,
           unnest([gdp, bmi, adult_mortality]) AS amount
    FROM cleaned WHERE year IS NOT NULL
),
pairs AS (
    SELECT year, factor, if(life > 0 AND amount > 0, amount, NULL) AS x,
           if(life > 0 AND amount > 0, life, NULL) AS y
    FROM factors
)
SELECT year, factor, count(x) AS pair_count,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS correlation
FROM pairs GROUP BY year, factor
"""

LIFE_COUNTRY_TRENDS = f"""{STEPS}
SELECT country, count(*) AS observation_count, regr_slope(life, year) AS yearly_gain,
       regr_intercept(life, year::BIGINT - 2030) AS projected_life
FROM observed GROUP BY country HAVING count(*) >= 2
"""

LIFE_STATUS_SPREAD = f"""{STEPS},
counted AS (FROM cleaned WHERE country IS NOT NULL AND life_expectancy > 0),
means AS (SELECT status, {mean("life_expectancy", 1)} AS life FROM counted GROUP BY status, country)
SELECT status, count(*) AS country_count, count(*) FILTER (life >= 70) AS long_lived_count,
       min(life) AS min_life, quantile_cont(life, 0.25) AS q1_life, median(life) AS median_life,
       quantile_cont(life, 0.75) AS q3_life, max(life) AS max_life,
       (SELECT avg(gdp) FROM counted c
        WHERE c.status IS NOT DISTINCT FROM means.status AND gdp > 0) AS avg_gdp
FROM means GROUP BY status
"""

LIFE_BELOW_WORLD_MEAN = f"""{STEPS},
countries AS (
    SELECT country, count(*) FILTER (gdp = 0) AS zero_gdp_rows,
           (SELECT {mean("life_expectancy", 2)} FROM cleaned WHERE life_expectancy <> 0)
               AS world_mean
    FROM cleaned WHERE country IS NOT NULL GROUP BY country
)
SELECT country, life_expectancy, gdp, world_mean,
       nullif(life_expectancy, 0) < world_mean AS below_mean,
       CASE WHEN row_id IS NULL THEN 'no_row'
            WHEN coalesce(life_expectancy, 0) = 0 THEN 'life_unknown'
            WHEN coalesce(gdp, 0) = 0 THEN 'gdp_unknown' END AS drop_reason,
       zero_gdp_rows
FROM countries LEFT JOIN (FROM cleaned WHERE year = 2022) USING (country)
"""

LIFE_PANDEMIC_MORTALITY = f"""{STEPS}
SELECT country, count(*) FILTER (year < 2020) AS years_before,
       avg(adult_mortality) FILTER (year < 2020) AS avg_before,
       count(*) FILTER (year >= 2020) AS years_during,
       avg(adult_mortality) FILTER (year >= 2020) AS avg_during,
       avg_during / nullif(avg_before, 0) AS mortality_ratio,
       max(adult_mortality) FILTER (year = 2019) AS prior_year_mortality,
       avg_during > prior_year_mortality AS has_risen
FROM kept WHERE country IS NOT NULL AND year <= 2022 AND adult_mortality IS NOT NULL
GROUP BY country
"""

LIFE_OUTLIER_YEARS = f"""{STEPS},
known AS (FROM numbers WHERE year IS NOT NULL AND life <> 0),
medians AS (SELECT country, median(life) AS median_life FROM known GROUP BY 1 HAVING count(*) >= 3)
SELECT row_id, country, year, life AS life_expectancy, median_life
FROM known JOIN medians USING (country) WHERE round(abs(life - median_life), 9) > 10
"""
