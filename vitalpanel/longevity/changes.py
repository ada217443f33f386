"""Change data capture (CDC) for the raw yearly panel and incremental updates to the cleaned panel.

Each edit upserts or deletes one row by id. When several edits target the same row, the latest one
wins, with ties broken by the highest change id. Out-of-order and duplicate delivery are thus safe.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from vitalpanel.functions.columns import all_not_null
from vitalpanel.longevity.cleaning import clean
from vitalpanel.operators.joins import join_null_safe

UPSERT = "upsert"
DELETE = "delete"
PRECEDENCE_COLUMNS = ("issued_at", "change_id")


def filter_valid_edits(edits: DataFrame) -> DataFrame:
    """Return the edits that have a row id and a supported change kind."""
    return edits.filter(_is_valid())


def filter_invalid_edits(edits: DataFrame) -> DataFrame:
    """Return the edits that lack a row id or a supported change kind."""
    return edits.filter(~_is_valid())


def reclean_affected_countries(
    cleaned: DataFrame, updated_raw: DataFrame, latest_edits: DataFrame
) -> DataFrame:
    """Recompute cleaned rows from ``updated_raw`` for the countries affected by ``latest_edits``.

    Imputation is partitioned by country, so a country is affected only if it gains a row or loses
    one that survived deduplication. An upsert that moves a row between countries affects both.
    Each affected country also gets a marker row with only ``country`` set, so that it still appears
    as changed when all its rows were deleted.
    """
    superseded_rows = cleaned.join(latest_edits, "row_id", "left_semi")
    upserts = latest_edits.filter(col("change_kind") == UPSERT)
    affected_countries = (
        superseded_rows.select("country").union(upserts.select("country")).distinct()
    )
    recleaned = clean(
        join_null_safe(updated_raw, affected_countries, ["country"], "left_semi")
    )
    return recleaned.unionByName(affected_countries, allowMissingColumns=True)


def _is_valid() -> Column:
    return all_not_null("row_id", "change_kind") & col("change_kind").isin(
        UPSERT, DELETE
    )
