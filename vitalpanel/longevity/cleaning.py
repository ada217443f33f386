"""Clean the yearly panel: deduplicate, fill missing statuses and interpolate life expectancy.

Every step takes a panel and returns a new one. The imputation steps expect a deduplicated panel
(one row per country and year) and share a single shuffle by country.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from vitalpanel.functions.columns import all_not_null
from vitalpanel.functions.parsing import parse_number
from vitalpanel.operators.duplicates import keep_first
from vitalpanel.operators.interpolation import fill_gaps_linearly, fill_isolated_gaps
from vitalpanel.operators.labels import fill_blank_labels

KEY_COLUMNS = ("country", "year")
LIFE_EXPECTANCY_COL = "life_expectancy"
LIFE_EXPECTANCY_DECIMALS = 1

DEVELOPING = "Developing"
DEVELOPED = "Developed"
# Precedence for filling blank statuses: if a country has both, the first is used.
STATUS_PRIORITY = (DEVELOPING, DEVELOPED)


def deduplicate(raw: DataFrame, unique_ids: bool = True) -> DataFrame:
    """Keep the row with the lowest id per (country, year), even if another is more complete.

    Pass ``unique_ids=False`` when ids can repeat, as in CSV loads. The remaining columns then break
    ties, so the result does not depend on row order.
    """
    tiebreakers = (
        []
        if unique_ids
        else [name for name in raw.columns if name not in ("row_id", *KEY_COLUMNS)]
    )
    return keep_first(raw, KEY_COLUMNS, ["row_id", *tiebreakers])


def fill_statuses(
    panel: DataFrame, priority: Sequence[str] = STATUS_PRIORITY
) -> DataFrame:
    """Fill null and empty statuses from the country's other years."""
    return fill_blank_labels(panel, "country", "status", priority)


def cast_life_expectancy(panel: DataFrame) -> DataFrame:
    """Cast life expectancy to a number. Anything but a plain decimal becomes null; 0 is preserved."""
    if not isinstance(panel.schema[LIFE_EXPECTANCY_COL].dataType, StringType):
        return panel
    return panel.withColumn(LIFE_EXPECTANCY_COL, parse_number(LIFE_EXPECTANCY_COL))


def interpolate_life(panel: DataFrame) -> DataFrame:
    """Cast life expectancy to a number and interpolate gaps with values in both adjacent years."""
    return fill_isolated_gaps(
        cast_life_expectancy(panel),
        *KEY_COLUMNS,
        LIFE_EXPECTANCY_COL,
        LIFE_EXPECTANCY_DECIMALS
    )


def fill(panel: DataFrame) -> DataFrame:
    """Impute life expectancy, then status, in a deduplicated panel. This order needs only one sort."""
    return fill_statuses(interpolate_life(panel))


def clean(raw: DataFrame, unique_ids: bool = True) -> DataFrame:
    """Run the full cleaning pipeline. The operation is idempotent."""
    return fill(deduplicate(cast_life_expectancy(raw), unique_ids))


def clean_life_expectancy_for_year(raw: DataFrame, year: int) -> DataFrame:
    """Return the output of ``clean`` for a single year, without the status column.

    Only status imputation needs every year. Interpolation needs just the two adjacent years, so the
    year filter is pushed down to the scan.
    """
    nearby_years = raw.filter(col("year").between(year - 1, year + 1)).drop("status")
    return interpolate_life(deduplicate(cast_life_expectancy(nearby_years))).filter(
        col("year") == year
    )


def interpolate_life_expectancy(panel: DataFrame) -> DataFrame:
    """Linearly interpolate life expectancy gaps of any length and flag the filled rows."""
    flagged = cast_life_expectancy(panel).withColumn(
        "was_gap", col(LIFE_EXPECTANCY_COL).isNull()
    )
    was_filled = col("was_gap") & col(LIFE_EXPECTANCY_COL).isNotNull()
    filled = fill_gaps_linearly(
        flagged, *KEY_COLUMNS, LIFE_EXPECTANCY_COL, LIFE_EXPECTANCY_DECIMALS
    )
    return filled.select(
        "row_id", *KEY_COLUMNS, LIFE_EXPECTANCY_COL, was_filled.alias("was_filled")
    )


def get_reported_records(raw: DataFrame) -> DataFrame:
    """Return one row per non-null (country, year), without imputation, for model training."""
    return deduplicate(cast_life_expectancy(raw.filter(all_not_null(*KEY_COLUMNS))))
