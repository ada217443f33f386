"""Data quality audits for the yearly panel: cleaning previews, change logs and remaining defects."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    left,
    length,
    lit,
    right,
    struct,
    try_divide,
    when,
)

from vitalpanel.functions.arithmetic import to_exact_decimal, rounded_midpoint
from vitalpanel.functions.columns import all_not_null, all_positive
from vitalpanel.functions.parsing import is_blank, parse_number
from vitalpanel.longevity.cleaning import (
    KEY_COLUMNS,
    LIFE_EXPECTANCY_COL,
    LIFE_EXPECTANCY_DECIMALS,
    STATUS_PRIORITY,
    cast_life_expectancy,
)
from vitalpanel.operators.duplicates import with_duplicate_rank, find_duplicate_keys
from vitalpanel.operators.interpolation import get_neighbour, neighbour_mean
from vitalpanel.operators.joins import join_null_safe, join_panels
from vitalpanel.operators.labels import resolve_entity_label

BMI_JUMP_FACTOR = 5.0
OUTLIER_THRESHOLD = 10.0
MIN_PLAUSIBLE_BMI = 10.0

SURPLUS_ROWS = "surplus_rows"
MISSING_STATUSES = "missing_statuses"
MISSING_LIFE_EXPECTANCIES = "missing_life_expectancies"
DEFECTS = (SURPLUS_ROWS, MISSING_STATUSES, MISSING_LIFE_EXPECTANCIES)


def duplicate_keys(raw: DataFrame) -> DataFrame:
    """Return the duplicated (country, year) keys with their row counts."""
    return find_duplicate_keys(raw, KEY_COLUMNS, "num_of_copies")


def numbered_rows(raw: DataFrame) -> DataFrame:
    """Number the rows of each (country, year) by id. ``country_year`` is for display only."""
    numbered = with_duplicate_rank(
        raw.select("row_id", *KEY_COLUMNS), KEY_COLUMNS, "row_id", "row_num"
    )
    display_key = concat("country", col("year").cast("string"))
    return numbered.select("row_id", display_key.alias("country_year"), "row_num")


def surplus_rows(numbered: DataFrame) -> DataFrame:
    """Filter the output of ``numbered_rows`` to the rows that deduplication removes."""
    return numbered.filter(col("row_num") > 1)


def blank_values(panel: DataFrame) -> DataFrame:
    """Return one row per blank status or life expectancy in a deduplicated panel.

    ``still_missing`` is true if cleaning will not fill the value.
    """
    fill_values = {
        LIFE_EXPECTANCY_COL: neighbour_mean(
            *KEY_COLUMNS, "number", LIFE_EXPECTANCY_DECIMALS
        ),
        "status": resolve_entity_label("country", "status", STATUS_PRIORITY),
    }
    findings = [
        when(
            is_blank(name),
            struct(lit(name).alias("column"), fill_value.isNull().alias("stays")),
        )
        for name, fill_value in fill_values.items()
    ]
    parsed = panel.withColumn("number", parse_number(LIFE_EXPECTANCY_COL))
    return _explode_findings(parsed, findings).select(
        col("finding.column").alias("missing_column"),
        *panel.columns,
        col("finding.stays").alias("still_missing"),
    )


def interpolation_preview(panel: DataFrame) -> DataFrame:
    """Preview interpolated values for gaps with rows in both adjacent years. Expects deduplicated input."""
    prev_row, next_row = (
        get_neighbour(*KEY_COLUMNS, "number", offset) for offset in (-1, 1)
    )
    with_neighbours = panel.withColumn(
        "number", parse_number(LIFE_EXPECTANCY_COL)
    ).select(
        "country",
        col("year").alias("curr_year"),
        col(LIFE_EXPECTANCY_COL).alias("curr_life_expectancy"),
        when(prev_row.exists, col("year") - 1).alias("prev_year"),
        prev_row.value.alias("prev_life_expectancy"),
        when(next_row.exists, col("year") + 1).alias("next_year"),
        next_row.value.alias("next_life_expectancy"),
        "number",
    )
    gaps = with_neighbours.filter(
        col("number").isNull() & all_not_null("prev_year", "next_year")
    ).drop("number")
    neighbour_values = col("prev_life_expectancy"), col("next_life_expectancy")
    return gaps.withColumn(
        "avg_life_expectancy",
        rounded_midpoint(*neighbour_values, LIFE_EXPECTANCY_DECIMALS),
    )


def find_bmi_jumps(panel: DataFrame, factor: float = BMI_JUMP_FACTOR) -> DataFrame:
    """Find year-over-year BMI changes by a factor of at least ``factor`` in a deduplicated panel."""
    larger = greatest("bmi", "prev_bmi")
    smaller = least("bmi", "prev_bmi")
    # Compare as doubles, but use exact decimals near the threshold to avoid floating-point error.
    margin = try_divide(larger, smaller) / factor - 1
    exact_check = when(
        F.abs(margin) < 1e-9,
        to_exact_decimal(larger) >= to_exact_decimal(smaller) * Decimal(str(factor)),
    )
    return (
        panel.select(
            *KEY_COLUMNS,
            get_neighbour(*KEY_COLUMNS, "bmi", -1).value.alias("prev_bmi"),
            "bmi",
        )
        .filter(all_positive("bmi", "prev_bmi") & coalesce(exact_check, margin >= 0))
        .withColumn("ratio", try_divide("bmi", "prev_bmi"))
    )


def suggest_bmi_repairs(panel: DataFrame) -> DataFrame:
    """Find implausibly low BMIs in a deduplicated panel and suggest corrections where possible.

    The usual cause is a misplaced decimal point. Ten times the value is suggested if the result
    is within 50% of the median of the country's plausible values.
    """
    bmi = col("bmi")
    median_bmi = col("typical_bmi")
    plausible_bmi = when(all_not_null("country") & (bmi >= MIN_PLAUSIBLE_BMI), bmi)
    scaled_bmi = (to_exact_decimal(bmi) * 10).cast("double")
    return (
        panel.select("row_id", *KEY_COLUMNS, "bmi")
        .withColumn(
            "typical_bmi", F.median(plausible_bmi).over(Window.partitionBy("country"))
        )
        .filter((bmi > 0) & (bmi < MIN_PLAUSIBLE_BMI))
        .withColumn(
            "repaired_bmi",
            when(F.abs(scaled_bmi - median_bmi) < median_bmi / 2, scaled_bmi),
        )
    )


def find_outlier_years(
    reported: DataFrame, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Find reported life expectancies more than ``threshold`` years from their country's median.

    These are data entry errors or disaster years, and both inflate a country's range. Zeros are
    excluded. A country needs at least three values, since two cannot identify an outlier.
    """
    window = Window.partitionBy("country")
    life_expectancy = col(LIFE_EXPECTANCY_COL)
    median = col("median_life")
    return (
        reported.filter(life_expectancy != 0)
        .withColumns(
            {
                "median_life": F.median(life_expectancy).over(window),
                "n": count("*").over(window),
            }
        )
        .filter(
            (col("n") >= 3) & (F.round(F.abs(life_expectancy - median), 9) > threshold)
        )
        .select("row_id", *KEY_COLUMNS, life_expectancy, median)
    )


def is_malformed_key() -> Column:
    """Check whether a row's key was split inside the year, e.g. (X20, 15) instead of (X, 2015)."""
    return col("year").between(0, 99) & col("country").rlike(r"(?s).(?:19|20)\z")


def find_malformed_keys(raw: DataFrame) -> DataFrame:
    """Return rows whose key was split inside the year, with the repaired key and its effect.

    ``effect`` is ``duplicate`` if the repaired key already exists, ``fills_year`` if only its
    country exists, and ``new_country`` otherwise.
    """
    century = right("country", lit(2)).try_cast("int")
    malformed = raw.filter(is_malformed_key()).select(
        "row_id",
        *KEY_COLUMNS,
        left("country", length("country") - 2).alias("repaired_country"),
        (century * 100 + col("year")).alias("repaired_year"),
    )
    # Year has low cardinality, so the sets stay small and are partially aggregated before the shuffle.
    years_by_country = raw.groupBy(col("country").alias("repaired_country")).agg(
        collect_set("year").alias("years")
    )
    effect = (
        when(col("years").isNull(), "new_country")
        .when(array_contains("years", col("repaired_year")), "duplicate")
        .otherwise("fills_year")
    )
    joined = join_null_safe(malformed, years_by_country, ["repaired_country"], "left")
    return joined.withColumn("effect", effect).drop("years")


def count_defects(panel: DataFrame, defects: Sequence[str] = DEFECTS) -> DataFrame:
    """Return a single row with the row count and defect counts of a panel at any cleaning stage."""
    counts = {
        SURPLUS_ROWS: count("*") - count_distinct(struct(*KEY_COLUMNS)),
        MISSING_STATUSES: count_if(is_blank("status")),
        MISSING_LIFE_EXPECTANCIES: count_if(col(LIFE_EXPECTANCY_COL).isNull()),
    }
    agg_exprs = [counts[defect].alias(defect) for defect in defects]
    return cast_life_expectancy(panel).agg(count("*").alias("row_count"), *agg_exprs)


def build_change_log(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Diff the raw and cleaned panels by id, returning one row per deleted row or filled value."""
    cleaned_values = cleaned.select(
        "row_id",
        lit(True).alias("kept"),
        col("status").alias("status_after"),
        col(LIFE_EXPECTANCY_COL).alias("life_after"),
    )
    findings = [
        when(col("kept").isNull(), "deleted"),
        when(is_blank("status") & ~is_blank("status_after"), "status_filled"),
        when(
            col(LIFE_EXPECTANCY_COL).isNull() & col("life_after").isNotNull(),
            "life_filled",
        ),
    ]
    change_kind = col("finding")
    joined = join_panels(cast_life_expectancy(raw), cleaned_values, ["row_id"], "left")
    return _explode_findings(joined, findings).select(
        "row_id",
        change_kind.alias("change_kind"),
        *KEY_COLUMNS,
        when(change_kind == "status_filled", col("status_after")).alias("new_status"),
        when(change_kind == "life_filled", col("life_after")).alias(
            "new_life_expectancy"
        ),
    )


def _explode_findings(df: DataFrame, findings: list[Column]) -> DataFrame:
    """Explode each row into one row per non-null finding, stored in the ``finding`` column."""
    with_findings = df.withColumn("finding", array(findings))
    return with_findings.withColumn("finding", explode("finding")).filter(
        col("finding").isNotNull()
    )
