"""Test the generic operators against brute force, with a hot key holding a third of the rows."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import islice

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.support import assert_same_rows, settings, collect_tuples
from vitalpanel.operators import duplicates, ranking, running, skew
from vitalpanel.operators.joins import join_null_safe
from vitalpanel.operators.profile import profile_columns
from vitalpanel.sources.literals import create_literal_df

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module", params=["hot", None])
def skewed(request):
    """Return (id, entity, period, value) rows with ids dense in one range and sparse elsewhere."""
    rng = random.Random(5)
    ids = list(range(18_000)) + [rng.randrange(-(2**63), 2**63) for _ in range(18_000)]
    rng.shuffle(ids)
    return [
        (
            row_id,
            request.param if i % 3 == 0 else f"e{rng.randrange(2000)}",
            rng.choice([None, 1, 2, 3, 5]),
            rng.choice([None, -3, 1, 10]),
        )
        for i, row_id in enumerate(ids)
    ]


@pytest.fixture
def panel(spark, skewed):
    return create_literal_df(
        spark, skewed, "id bigint, entity string, period int, value bigint"
    )


def test_detects_hot_key_with_few_false_positives(panel, skewed):
    hot_key_counts = Counter(
        collect_tuples(panel.filter(skew.crowded_keys(panel, ["entity"])), "entity")
    )
    assert hot_key_counts[(skewed[0][1],)] == len(skewed) / 3
    assert hot_key_counts.total() < len(skewed) * 0.36
    assert skew.crowded_keys(panel, ["id"]) is None


def test_duplicates_are_ranked_by_id(panel, skewed):
    key_counts, expected = Counter(), []
    for row in sorted(skewed):
        key_counts[row[1]] += 1
        expected.append((*row, key_counts[row[1]]))
    assert (
        sorted(
            collect_tuples(duplicates.with_duplicate_rank(panel, ["entity"], "id", "n"))
        )
        == expected
    )


def test_rows_in_same_period_share_running_total(panel, skewed):
    cumulative_values = defaultdict(list)
    for _, entity, period, value in skewed:
        if value is not None:
            for end_period in range(period or 0, 6):
                cumulative_values[entity, end_period].append(value)
    totals = {key: sum(values) for key, values in cumulative_values.items()}
    result_df = panel.select("*", running.running_total("entity", "period", "value"))
    assert sorted(collect_tuples(result_df)) == [
        (*r, totals.get((r[1], r[2] or 0))) for r in sorted(skewed)
    ]


def test_salted_sort_spreads_ties_across_partitions(spark):
    df = spark.range(0, 48_000, numPartitions=16).select((col("id") % 3).alias("key"))
    with settings(spark, NO_COALESCE_CONF):
        result = collect_tuples(
            skew.sort_with_salt(df, "key").select("*", spark_partition_id())
        )
    assert [key for key, _ in result] == [0] * 16_000 + [1] * 16_000 + [2] * 16_000
    assert max(Counter(partition for _, partition in result).values()) < 9_000


def test_salted_sort_is_correct_after_shuffle_output_loss(spark):
    df = spark.range(0, 24_000, numPartitions=16).withColumn("key", col("id") % 3)
    tracker = spark._jsc.sc().env().mapOutputTracker()
    with settings(spark, NO_COALESCE_CONF):
        row_iterator = skew.sort_with_salt(
            df.repartition("id"), "key"
        ).toLocalIterator()
        first_half = list(islice(row_iterator, 12_000))
        tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))
        rows = [*first_half, *row_iterator]
    assert sorted(row.id for row in rows) == list(range(24_000))
    assert [row.key for row in rows] == sorted(row.key for row in rows)


@pytest.mark.parametrize("top", [None, 7])
def test_top_and_bottom_rankings_use_same_tiebreaker(spark, top):
    rows = [(f"n{i}", 0.0 if i % 3 == 0 else i % 50 / 10) for i in range(600)] + [
        (None, 0.0)
    ]
    ascending = sorted(rows, key=lambda row: (row[1], row[0] or ""))
    descending = sorted(rows, key=lambda row: (-row[1], row[0] or ""))
    expected = [
        (i + 1, *high, *low) for i, (high, low) in enumerate(zip(descending, ascending))
    ]
    with settings(spark, NO_COALESCE_CONF):
        scores_df = create_literal_df(spark, rows, "name string, score double")
        assert (
            sorted(
                collect_tuples(
                    ranking.pair_top_and_bottom(scores_df, "score", "name", top)
                )
            )
            == expected[:top]
        )


def test_medians_are_exact_across_buckets(spark):
    rng = random.Random(7)
    groups = {
        g: [rng.randrange(-9000, 30_000) for _ in range(g)] for g in (1, 2, 3, 500, 501)
    }
    groups |= {4: [5, 5, 5, 9], 5: [2**31 - 1, 2**31 - 2], None: [1, 2]}
    rows = [(g, value) for g, values in groups.items() for value in values] + [
        (1, None)
    ]
    medians_df = ranking.compute_exact_medians(
        create_literal_df(spark, rows, "g int, v int"), ["g"], "v", "m"
    )
    assert dict(collect_tuples(medians_df)) == {
        g: statistics.median(values) for g, values in groups.items()
    }


def test_null_safe_join_matches_null_keys(spark):
    left_df = create_literal_df(
        spark, [(None, 1), ("", 2), ("a", 3)], "key string, n int"
    )
    right_df = create_literal_df(
        spark, [(None, "null"), ("", "empty")], "key string, label string"
    )
    expected = [(None, 1, "null"), ("", 2, "empty"), ("a", 3, None)]
    assert_same_rows(
        collect_tuples(join_null_safe(left_df, right_df, ["key"], "left")), expected
    )


def test_profile_of_empty_table_includes_every_column(spark):
    profile_df = profile_columns(create_literal_df(spark, [], "a int, b string"))
    assert sorted(collect_tuples(profile_df)) == [
        ("a", 0, 0, 0, 0, 0, 0),
        ("b", 0, 0, 0, 0, 0, 0),
    ]
