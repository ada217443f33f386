"""Entity resolution for place names, within and across tables.

A false match merges two countries' metrics, while a missed match only leaves them separate. Names
are therefore linked on supporting evidence, never on string similarity alone: Gambia is one edit
from Zambia. The match kinds are:

* ``spelling``: equal after normalizing case, accents, Unicode form, whitespace, punctuation, ``&``
  and title position, as in "Moldova, Republic of";
* ``miscut_key``: a malformed key, where the year's century digits are attached to the name on every
  row that has it;
* ``long_form``: another country's name with a generic title prefix or an "of ..." suffix;
* ``typo``: one edit from a name with more than twice as many rows, and with either a matching
  population or years that fill a gap in that name's series.

A ``long_form`` or ``typo`` pair that fails any check stays unlinked, as a *candidate* for manual
review. Pairs are generated by equi-joins on the distinct names; no step needs a cross join.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from vitalpanel.functions.names import (
    has_distinguishing_title,
    name_key,
    extract_short_name,
)
from vitalpanel.operators.duplicates import keep_first
from vitalpanel.operators.joins import join_null_safe
from vitalpanel.places.usage import aggregate_places
from vitalpanel.sources.folders import materialize

# Population ratio thresholds: a match up to the first, different places above the second.
_SAME_POPULATION, _OTHER_POPULATION = 1.1, 1.25
# Fewer overlapping periods than this in one table indicate a misspelling, not a separate place.
_MIN_OVERLAP_PERIODS = 5
_MIN_TYPO_NAME_LENGTH = 5

_OWN, _TARGET = "own", "target"


def link_names(usage_df: DataFrame) -> DataFrame:
    """Add ``canonical_name`` and ``match_kind`` to the output of ``compute_name_usage``.

    The canonical name is the most frequent spelling of the short form; its kind is ``canonical``.
    """
    names_df = materialize(usage_df)
    places_df = materialize(aggregate_places(names_df))
    links_df = _resolve_link_chains(
        _evaluate_candidate_pairs(places_df).filter(col("doubt").isNull())
    )
    targets_df = places_df.select("key", "spelling").join(links_df, "key", "left")
    default_kind = (
        when(col("name") == col("spelling"), "canonical")
        .when(col("is_miscut"), "miscut_key")
        .otherwise("spelling")
    )
    return join_null_safe(names_df, targets_df, ["key"]).select(
        *names_df.columns,
        coalesce("target_name", "spelling").alias("canonical_name"),
        coalesce("kind", default_kind).alias("match_kind"),
    )


def find_ambiguous_pairs(usage_df: DataFrame) -> DataFrame:
    """Return similar name pairs that ``link_names`` leaves unlinked, with the reason in ``doubt``."""
    pairs_df = _evaluate_candidate_pairs(materialize(aggregate_places(usage_df)))
    links_df = _resolve_link_chains(pairs_df.filter(col("doubt").isNull())).select(
        "key", "target_key"
    )
    ambiguous_df = pairs_df.filter(col("doubt").isNotNull())
    # Two typos of one name may resemble each other, but are not ambiguous once both link to it.
    for key_col in ("key", "target_key"):
        resolved_df = ambiguous_df.join(links_df.toDF(key_col, "end"), key_col, "left")
        ambiguous_df = resolved_df.withColumn(key_col, coalesce("end", key_col)).drop(
            "end"
        )
    return ambiguous_df.filter(col("key") != col("target_key")).select(
        "name",
        col("target_name").alias("candidate_name"),
        col("kind").alias("match_kind"),
        "doubt",
    )


def with_canonical_names(
    df: DataFrame, name_col: str, links_df: DataFrame
) -> DataFrame:
    """Replace the names in ``name_col`` with the canonical names from ``link_names``.

    The lookup table is filtered to the few names that change before it is joined.
    """
    changed_df = links_df.filter(col("name") != col("canonical_name"))
    lookup_df = changed_df.select(col("name").alias(name_col), "canonical_name")
    joined_df = join_null_safe(df, lookup_df, [name_col], "left")
    return joined_df.withColumn(name_col, coalesce("canonical_name", name_col)).drop(
        "canonical_name"
    )


def _resolve_link_chains(accepted_df: DataFrame) -> DataFrame:
    """Resolve links transitively to one final target per place, e.g. typo -> long -> short form.

    Links point to shorter or more frequent names, so every chain is short and terminates.
    """
    target_cols = ("target_key", "target_name")
    links_df = materialize(
        keep_first(accepted_df, ["key"], ["kind"]).select("key", "kind", *target_cols)
    )
    while True:
        next_hop_df = links_df.drop("kind").toDF(
            "target_key", *(f"next_{name}" for name in target_cols)
        )
        chained_df = links_df.join(next_hop_df, "target_key", "left")
        if chained_df.filter(col("next_target_key").isNotNull()).isEmpty():
            return links_df
        updated_targets = (
            coalesce(f"next_{name}", name).alias(name) for name in target_cols
        )
        links_df = materialize(chained_df.select("key", "kind", *updated_targets))


def _evaluate_candidate_pairs(places_df: DataFrame) -> DataFrame:
    """Generate candidate pairs, with the rejection reason in ``doubt`` (null if accepted)."""
    source = col(_OWN)
    target = col(_TARGET)
    is_typo = col("kind") == "typo"
    countries_df = places_df.filter("is_country")
    log_population_diff = F.abs(source["log_population"] - target["log_population"])
    populations_match = coalesce(
        log_population_diff <= math.log(_SAME_POPULATION), lit(False)
    )
    overlap_conditions = [
        _has_overlapping_periods(source["extents"][table], target["extents"][table])
        for table in places_df.schema["extents"].dataType.names
    ]
    conflict_reason = when(
        log_population_diff > math.log(_OTHER_POPULATION), "populations_differ"
    ).when(reduce(operator.or_, overlap_conditions), "reported_side_by_side")
    is_supported = when(
        is_typo, populations_match | _fills_series_gap(source, target)
    ).otherwise(~has_distinguishing_title(source["words"]))
    # If two names have similar row counts, either could be the typo, so the pair is not eligible.
    is_eligible = ~is_typo | (source["rows"] * 2 < target["rows"])
    # A short name can have only one long form, and a typo can map to only one name.
    uniqueness_key = concat(
        "kind", when(is_typo, source["key"]).otherwise(target["key"])
    )
    pairs_df = (
        _find_long_form_pairs(countries_df)
        .union(_find_typo_pairs(countries_df))
        .select(
            "kind",
            source["key"].alias("key"),
            source["spelling"].alias("name"),
            target["key"].alias("target_key"),
            target["spelling"].alias("target_name"),
            conflict_reason.alias("disproof"),
            is_supported.alias("is_supported"),
            is_eligible.alias("is_claim"),
            uniqueness_key.alias("contested"),
        )
    )
    is_viable = col("is_claim") & col("disproof").isNull()
    candidate_counts_df = pairs_df.groupBy("contested").agg(
        count_if(is_viable).alias("claims")
    )
    rejection_reason = coalesce(
        "disproof",
        when(col("claims") > 1, "rival_candidates"),
        when(~col("is_supported"), "no_evidence"),
        when(~col("is_claim"), "similar_row_counts"),
    )
    return join_null_safe(pairs_df, candidate_counts_df, ["contested"]).withColumn(
        "doubt", rejection_reason
    )


def _find_long_form_pairs(places_df: DataFrame) -> DataFrame:
    short_key = name_key(extract_short_name(col("words")))
    place = struct("*")
    long_forms_df = places_df.select(short_key.alias("key"), place.alias(_OWN))
    short_forms_df = places_df.filter(short_key.isNull()).select(
        "key", place.alias(_TARGET)
    )
    return long_forms_df.join(short_forms_df, "key").select(
        lit("long_form").alias("kind"), _OWN, _TARGET
    )


def _find_typo_pairs(places_df: DataFrame) -> DataFrame:
    """Find pairs of places whose keys are one edit apart; the target sorts last by rows, then key.

    An edit inserts, deletes or substitutes a letter, or transposes two. In each case the keys are
    equal after deleting at most one letter from each, so these deletion variants are the join key.
    """
    key = col("key")
    source = col(_OWN)
    target = col(_TARGET)
    deletion_hashes = transform(
        sequence(lit(0), length(key)),
        lambda prefix_length: xxhash64(
            concat(left(key, prefix_length), substr(key, prefix_length + 2)),
            regexp_replace(key, r"\D", ""),
        ),
    )
    variants_df = places_df.filter(length(key) >= _MIN_TYPO_NAME_LENGTH).select(
        struct("*").alias(_OWN),
        explode(array_distinct(deletion_hashes)).alias("variant"),
    )
    sorted_chars = [sort_array(split(side["key"], "")) for side in (source, target)]
    sort_keys = [struct(side["rows"], side["key"]) for side in (source, target)]
    return (
        variants_df.join(
            variants_df.withColumnRenamed(_OWN, _TARGET).hint("merge"), "variant"
        )
        .filter(sort_keys[0] < sort_keys[1])
        .filter(
            (levenshtein(source["key"], target["key"], 1) == 1)
            | (sorted_chars[0] == sorted_chars[1])
        )
        .select(lit("typo").alias("kind"), _OWN, _TARGET)
        .distinct()
    )


def _has_overlapping_periods(source: Column, target: Column) -> Column:
    """Check whether two places have enough overlapping periods and comparable row counts in a table."""
    overlap = (
        least(source["last"], target["last"])
        - greatest(source["first"], target["first"])
        + 1
    )
    min_rows = least(source["rows"], target["rows"])
    max_rows = greatest(source["rows"], target["rows"])
    return (least(overlap, min_rows) >= _MIN_OVERLAP_PERIODS) & (
        min_rows * 4 >= max_rows
    )


def _fills_series_gap(source: Column, target: Column) -> Column:
    """Check whether the source has only yearly rows, all within gaps in the target's series."""
    source_extent = source["extents"]["life"]
    target_extent = target["extents"]["life"]
    is_contained = (target_extent["first"] < source_extent["first"]) & (
        source_extent["last"] < target_extent["last"]
    )
    has_disjoint_years = source["years"].bitwiseAND(target["years"]) == 0
    return coalesce(
        (source["rows"] == source_extent["rows"]) & is_contained & has_disjoint_years,
        lit(False),
    )
