"""K-means from a fixed start, one aggregation per iteration.

MLlib's k-means starts at random, so its groups depend on how the rows are partitioned, and it can
leave a group empty. This one starts from equal-sized groups along the first feature. No iteration
raises the summed squared distance, so the result is never worse than that simple grouping.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count_if,
    element_at,
    equal_null,
    floor,
    from_json,
    get,
    lit,
    struct,
)

from vitalpanel.models.linear import standardise_features
from vitalpanel.operators.ranking import with_global_row_number

Centroids = list[list[float]]
_CENTROIDS_TYPE = "array<array<double>>"

_MAX_ITERATIONS = 300
# The grouping has settled when at most this share of the points would change group.
_CONVERGENCE_TOLERANCE = 0.008
# Points closer than this, in squared standard deviations, are the same point.
_SAME_POINT_TOLERANCE = 1e-20


def assign_clusters(
    rows: DataFrame, features: Sequence[str], key: str, k: int, name: str
) -> DataFrame:
    """Add each row's group, numbered from 1 by the group's mean of the first feature.

    Features are scaled to unit variance, and constant ones are ignored. There are ``k`` groups
    unless there are fewer distinct points. ``key`` is a unique column that settles ties.
    """
    ranked = with_global_row_number(rows, [features[0], key], "_position")
    scaled = standardise_features(ranked, features)
    if not scaled:
        return ranked.select(*rows.columns, lit(1).alias(name))

    points = _PointSet(ranked, scaled, k)
    count = ranked.count()
    start = points.group_means(floor((col("_position") - 1) * k / count))
    centres, means = _iterate_until_converged(
        points, start, k, _CONVERGENCE_TOLERANCE * count
    )
    order = sorted(range(len(centres)), key=means.__getitem__)
    numbers = lit([order.index(group) + 1 for group in range(len(centres))])
    number = element_at(numbers, col("_group"))
    return points.assigned(centres).select(*rows.columns, number.alias(name))


class _PointSet:
    """The points, with the queries that an iteration asks of them.

    The expressions are built once and read the centres from a column of constants.
    """

    def __init__(self, rows: DataFrame, coordinates: Sequence[Column], k: int):
        point = col("_point")
        axes = range(len(coordinates))
        centres = [get("_centres", number) for number in range(k)]
        self._rows = rows.withColumn("_point", array(*coordinates))
        self._mean = array([avg(point[axis]) for axis in axes])
        self._distances = array(
            [
                sum((point[axis] - centre[axis]) ** 2 for axis in axes)
                for centre in centres
            ]
        )
        self._nearest = array_position("_distances", array_min("_distances")).cast(
            "int"
        )

    def assigned(self, centres: Centroids) -> DataFrame:
        """The rows with their squared ``_distances`` and their nearest ``_group``, from 1."""
        return self._assign(self._rows, centres)

    def group_means(self, group: Column) -> Centroids:
        return [
            mean
            for _, mean in sorted(self._rows.groupBy(group).agg(self._mean).collect())
        ]

    def regroup(self, centres: Centroids, previous: Centroids) -> tuple[Centroids, int]:
        """The means of the non-empty groups, and how many points ``previous`` put elsewhere."""
        before = self.assigned(previous).withColumnRenamed("_group", "_before")
        moved = count_if(~equal_null("_group", "_before"))
        groups = self._assign(before, centres).groupBy("_group").agg(self._mean, moved)
        _, means, moves = zip(*sorted(groups.collect()))
        return list(means), sum(moves)

    def farthest_from(self, centres: Centroids) -> list[float] | None:
        """The point that lies farthest from all centres; none if every point lies on one."""
        farthest = F.max(struct(array_min("_distances"), "_point"))
        distance, point = self.assigned(centres).agg(farthest).first()[0]
        return point if distance > _SAME_POINT_TOLERANCE else None

    def _assign(self, rows: DataFrame, centres: Centroids) -> DataFrame:
        return (
            rows.withColumn(
                "_centres", from_json(lit(json.dumps(centres)), _CENTROIDS_TYPE)
            )
            .withColumn("_distances", self._distances)
            .withColumn("_group", self._nearest)
        )


def _iterate_until_converged(
    points: _PointSet, centres: Centroids, k: int, may_move: float
) -> tuple[Centroids, Centroids]:
    """The centres that define the settled grouping, and the means of its groups."""
    previous = []
    for _ in range(_MAX_ITERATIONS):
        if len(centres) < k and (outsider := points.farthest_from(centres)):
            previous, centres = [], [*centres, outsider]
            continue
        means, moved = points.regroup(centres, previous)
        if moved <= may_move:
            return previous, centres
        # A group that ran empty renumbers the others, so the next grouping is compared with none.
        previous = centres if len(means) == len(centres) else []
        centres = means
    raise ArithmeticError(f"K-means did not settle in {_MAX_ITERATIONS} iterations")
