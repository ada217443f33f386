"""Cross-correlation estimates of the lag between cases and deaths."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    struct,
    unix_date,
    when,
)

from vitalpanel.epidemic.panels import filter_countries, deduplicate_daily_reports
from vitalpanel.functions.arithmetic import correlation, percent
from vitalpanel.operators.duplicates import keep_first

MAX_LAG_DAYS = 28
MIN_PAIRS = 60

_TIE_TOLERANCE = 1e-9


def estimate_case_death_lags(
    deaths: DataFrame, max_lag_days: int = MAX_LAG_DAYS, min_pairs: int = MIN_PAIRS
) -> DataFrame:
    """Find the lag that maximizes the correlation of weekly cases and deaths for each country.

    Rolling sums over seven fully reported days smooth out day-of-week effects. A lag requires at
    least ``min_pairs`` pairs of sums, and ties resolve to the shortest lag. Pairs are generated and
    aggregated within the country's partition, so they are never shuffled.
    """
    day_window = Window.partitionBy("location").orderBy("day")
    window_7d = day_window.rangeBetween(-6, 0)
    lookahead_window = day_window.rangeBetween(0, max_lag_days)
    rolling_sums = {
        name: when(
            count(f"new_{name}").over(window_7d) == 7,
            F.sum(f"new_{name}").over(window_7d),
        )
        for name in ("cases", "deaths")
    }
    dated_deaths = when(
        col("deaths").isNotNull(), struct(col("day").alias("later_day"), "deaths")
    )
    lags_df = (
        deduplicate_daily_reports(filter_countries(deaths), "new_cases", "new_deaths")
        .withColumn("day", unix_date("date"))
        .withColumns(rolling_sums)
        .withColumn("later", collect_list(dated_deaths).over(lookahead_window))
        .filter(col("cases").isNotNull())
        .select("location", "day", "cases", inline("later"))
        .groupBy("location", (col("later_day") - col("day")).alias("lag_days"))
        .agg(
            count("*").alias("pair_count"),
            correlation("cases", "deaths").alias("correlation"),
            percent(F.sum("deaths"), F.sum("cases")).alias("lagged_death_percentage"),
        )
        .filter((col("pair_count") >= min_pairs) & col("correlation").isNotNull())
    )
    diff_from_max = F.max("correlation").over(Window.partitionBy("location")) - col(
        "correlation"
    )
    best_lags_df = lags_df.withColumn("shortfall", diff_from_max).filter(
        col("shortfall") <= _TIE_TOLERANCE
    )
    return keep_first(best_lags_df.drop("shortfall"), ["location"], ["lag_days"])
