"""Queries across the yearly and daily panels, read from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from vitalpanel.epidemic.coverage import get_latest_metrics
from vitalpanel.longevity import cleaning, reports
from vitalpanel.places import comparison, linking, outcomes
from vitalpanel.places.usage import compute_name_usage
from vitalpanel.sources.inputs import (
    DEATHS,
    LIFE_PANEL,
    POPULATION_ESTIMATES,
    VACCINATIONS,
    InputTable,
)

_LINK = ("name", "canonical_name", "match_kind")
_ROW_COUNTS = ("life_rows", "death_rows", "vaccination_rows")


def country_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every place name in the three panels to its canonical name."""
    return linking.link_names(_load_name_usage(spark, data_dir)).select(
        *_LINK, *_ROW_COUNTS
    )


def population_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map place names in the panels and the external population estimates to canonical names."""
    usage_df = _load_name_usage(spark, data_dir, estimate=POPULATION_ESTIMATES)
    return linking.link_names(usage_df).select(*_LINK, *_ROW_COUNTS, "estimate_rows")


def place_name_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List similar but unlinked names in the panels and estimates, with the reason, for review."""
    return linking.find_ambiguous_pairs(
        _load_name_usage(spark, data_dir, estimate=POPULATION_ESTIMATES)
    )


def life_cross_source_comparison(
    spark: SparkSession, data_dir: str, year: int = reports.DEFAULT_YEAR
) -> DataFrame:
    """Compare each country's life expectancy and GDP between the yearly and vaccination panels."""
    life_df = LIFE_PANEL.read(spark, data_dir)
    vaccinations_df = VACCINATIONS.read(spark, data_dir)
    return comparison.compare_sources(life_df, vaccinations_df, year)


def life_cross_source_linked(
    spark: SparkSession, data_dir: str, year: int = reports.DEFAULT_YEAR
) -> DataFrame:
    """Compare the sources on canonical names, so that spelling variants do not split a country."""
    links_df = country_name_matching(spark, data_dir)
    life_df = linking.with_canonical_names(
        LIFE_PANEL.read(spark, data_dir), "country", links_df
    )
    vaccinations_df = linking.with_canonical_names(
        VACCINATIONS.read(spark, data_dir), "location", links_df
    )
    return comparison.compare_sources(life_df, vaccinations_df, year)


def covid_outcomes_by_development(
    spark: SparkSession,
    data_dir: str,
    year: int = reports.DEFAULT_YEAR,
    threshold: int = reports.GDP_THRESHOLD,
) -> DataFrame:
    """Compute per-capita case, death and vaccination rates by development status and GDP group."""
    latest_df = get_latest_metrics(
        DEATHS.read(spark, data_dir), VACCINATIONS.read(spark, data_dir)
    )
    cleaned_df = cleaning.clean(LIFE_PANEL.read(spark, data_dir))
    return outcomes.summarize_outcomes_by_development(
        latest_df, cleaned_df, year, threshold
    )


def _load_name_usage(
    spark: SparkSession, data_dir: str, **further: InputTable
) -> DataFrame:
    sources = {"death": DEATHS, "vaccination": VACCINATIONS, **further}
    dated_dfs = {
        table: source.read(spark, data_dir) for table, source in sources.items()
    }
    return compute_name_usage(LIFE_PANEL.read(spark, data_dir), dated_dfs)
