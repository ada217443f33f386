"""The two views published for visualisation tools.

The catalog can only store a view as SQL text, so these queries are written in Spark SQL.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from vitalpanel.epidemic.layout import Layout
from vitalpanel.epidemic.panels import DAY_KEY
from vitalpanel.functions.arithmetic import rounded_percent_sql
from vitalpanel.functions.parsing import parse_count_sql
from vitalpanel.operators.pairing import TiledJoinPlan
from vitalpanel.sources.inputs import DEATHS, VACCINATIONS
from vitalpanel.sources.warehouse import Warehouse

ROLLING_DOSES_VIEW = "percent_population_vaccinated"
ROLLUP_VIEW = "pop_vs_vac"

_NON_NULL_KEY_FILTER = "location IS NOT NULL AND date IS NOT NULL"


def rolling_doses_query(
    deaths_table: str, vaccinations_table: str, position_expr: str, layout: Layout
) -> str:
    """Build the SQL for each country's running dose total.

    ``position_expr`` is a SQL expression that distinguishes the rows within each table.

    Both tables are shuffled once and joined last, so the join output is never shuffled. A
    non-skewed location has a null ``tile`` and is summed and joined in a single task. A skewed
    location is pre-aggregated per day. The row counts from that aggregation are used to split each
    day into tiles across tasks, and the day's running total is replicated to every tile.
    """
    join_plan = TiledJoinPlan(DAY_KEY, layout.partitions)
    doses_expr = parse_count_sql("new_vaccinations")
    return f"""
    WITH days AS (
        SELECT location, date, count(continent) * sum(doses) AS doses,
               count(continent) AS left_rows, count(*) - count(continent) AS right_rows
        FROM (
            SELECT location, date, continent, NULL AS doses
            FROM {deaths_table} WHERE continent IS NOT NULL
            UNION ALL
            SELECT location, date, NULL, {doses_expr} FROM {vaccinations_table}
        )
        WHERE {_NON_NULL_KEY_FILTER} AND {layout.is_crowded}
        GROUP BY location, date
        HAVING left_rows > 0 AND right_rows > 0
    ),
    totals AS (
        SELECT location, date, sum(doses) OVER (PARTITION BY location ORDER BY date) AS so_far
        FROM days
    ),
    crowded AS ({join_plan.crowded_keys("days", "doses")}),
    places AS (
        SELECT continent, location, date, population, {position_expr} AS position
        FROM {deaths_table} WHERE continent IS NOT NULL AND {_NON_NULL_KEY_FILTER}
    ),
    reports AS (
        SELECT location, date, new_vaccinations, {position_expr} AS position
        FROM {vaccinations_table} WHERE {_NON_NULL_KEY_FILTER}
    ),
    entries AS (
        SELECT {join_plan.tile}, continent, population,
               false AS is_report, NULL AS new_vaccinations, NULL AS so_far
        FROM ({join_plan.in_tiles("places", "left")})
        UNION ALL
        SELECT {join_plan.tile}, NULL, NULL, true, new_vaccinations, NULL
        FROM ({join_plan.in_tiles("reports", "right")})
        UNION ALL
        SELECT {join_plan.tile}, NULL, NULL, false, NULL, so_far
        FROM ({join_plan.in_tiles("totals", None)})
    ),
    dealt AS (
        SELECT /*+ REPARTITION({layout.partitions}, location, tile) */
               location, date, continent, population, is_report, new_vaccinations, so_far,
               if({layout.is_crowded}, struct(date, left_block, right_block), NULL) AS tile
        FROM entries
    ),
    matched AS (
        SELECT location, tile, date, is_report, new_vaccinations,
               max(so_far) OVER same_day AS so_far,
               collect_list(if(continent IS NULL, NULL, struct(continent, population)))
                   OVER same_day AS partners
        FROM dealt
        WINDOW same_day AS (PARTITION BY location, tile, date)
    ),
    accumulated AS (
        SELECT *, sum(if(tile IS NULL, size(partners) * {doses_expr}, NULL))
                      OVER (PARTITION BY location, tile ORDER BY date) AS in_place
        FROM matched WHERE is_report AND size(partners) > 0
    )
    SELECT continent, location, date, population, new_vaccinations,
           if(tile IS NULL, in_place, so_far) AS rolling_people_vaccinated
    FROM accumulated LATERAL VIEW inline(partners) AS continent, population
    """


def vaccinated_by_rollup_query(vaccinations_table: str) -> str:
    """Build the SQL for the maximum count and percentage vaccinated per rollup and population."""
    return f"""
    SELECT *, {rounded_percent_sql("total_vac", "population", 2)} AS percent_vaccinated
    FROM (
        SELECT location, population, max({parse_count_sql("people_vaccinated")}) AS total_vac
        FROM {vaccinations_table}
        WHERE continent IS NULL
        GROUP BY ALL
    )
    """


def publish_rolling_doses(
    warehouse: Warehouse, layout: Layout | None = None
) -> DataFrame:
    """Publish the running dose view over the mounted panels and return it as a DataFrame.

    The view stays correct when the panels change, but its partitioning and skew handling are based
    on their layout at publish time.
    """
    deaths_table, vaccinations_table = map(
        warehouse.mounted_name, (DEATHS, VACCINATIONS)
    )
    layout = layout or Layout.of(
        *map(warehouse.spark.table, (deaths_table, vaccinations_table))
    )
    # Unlike a generated ID, the file row index allows predicate pushdown through the view.
    query = rolling_doses_query(
        deaths_table, vaccinations_table, "_metadata.row_index", layout
    )
    return warehouse.publish_view(ROLLING_DOSES_VIEW, query)


def publish_vaccinated_by_rollup(warehouse: Warehouse) -> DataFrame:
    """Publish the view of people vaccinated per rollup and return it by descending total."""
    query = vaccinated_by_rollup_query(warehouse.mounted_name(VACCINATIONS))
    return warehouse.publish_view(ROLLUP_VIEW, query).orderBy(
        desc("total_vac"), "location"
    )
