"""K-means from many starts at once, with a result that does not depend on partitioning.

MLlib runs one start per fit and samples partition by partition, so a rerun on another cluster can
regroup the points. Here all starts share each pass over the rows, every pass is an aggregate of
fixed-point sums, and every random draw is a hash of the row. Only the centres are collected.
Features are double columns of modest values, such as shares between 0 and 1.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import batched, chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightbook.functions.amounts import deterministic_means, deterministic_sum
from nightbook.functions.constants import array_literal

log = logging.getLogger(__name__)

Centroids = list[list[float]]


class KMeans:
    """Finds and applies up to ``k`` centres; fewer if there are fewer distinct points."""

    def __init__(self, id_column: str, features: Sequence[str], k: int):
        self._k, self._coordinates = k, k * len(features)
        squares = [
            f"pow(`{name}` - centres[{place}], 2)"
            for place, name in enumerate(list(features) * k)
        ]
        self._distances = F.array(
            *(F.expr(" + ".join(terms)) for terms in batched(squares, len(features)))
        )
        least = F.array_min("distances")
        self._closest = {
            "distance": least,
            "cluster": (F.array_position("distances", least) - 1).cast("int"),
        }
        # The highest ticket is drawn, with odds by squared distance. A point on a centre has none.
        row_hash = F.xxhash64(id_column, "start", "distances")
        uniform = (F.shiftrightunsigned(row_hash, 12) + 0.5) / float(2**52)
        self._ticket = F.try_divide(F.log(uniform), F.coalesce("distance", F.lit(1.0)))
        self._drawn_point = F.array(*(F.max_by(name, "ticket") for name in features))
        self._cost_and_mean = deterministic_sum(F.col("distance")), deterministic_means(
            list(map(F.col, features))
        )

    def fit(
        self,
        points: DataFrame,
        starts: int = 24,
        tolerance: float = 1e-3,
        max_passes: int = 50,
    ) -> Centroids:
        """The sorted centres of the best of several k-means++ starts.

        Passes end when the best start improves by less than ``tolerance``. ``points`` is read in
        every pass and should be cheap to read.
        """
        attempts: list[Centroids] = [[] for _ in range(starts)]
        for _ in range(self._k):
            tickets = self._measure(points, attempts).withColumn("ticket", self._ticket)
            for start, point in (
                tickets.groupBy("start").agg(self._drawn_point).collect()
            ):
                if None not in point:
                    attempts[start].append(point)
        if not attempts[0]:
            return []
        best_cost = math.inf
        for _ in range(max_passes):
            costs, attempts = self._move_centres(points, attempts)
            if min(costs) >= best_cost * (1 - tolerance):
                break
            best_cost = min(costs)
        else:
            log.warning(
                "k-means: the centres were still improving after %d passes", max_passes
            )
        return sorted(attempts[costs.index(min(costs))])

    def assign(self, points: DataFrame, centres: Centroids, output: str) -> DataFrame:
        """Add the index of the centre closest to each point."""
        return self._measure(points, [centres]).select(
            *points.columns, F.col("cluster").alias(output)
        )

    def _move_centres(
        self, points: DataFrame, attempts: list[Centroids]
    ) -> tuple[list[float], list[Centroids]]:
        """One pass of Lloyd's algorithm: each start's present cost and its new centres."""
        clusters = (
            self._measure(points, attempts)
            .groupBy("start", "cluster")
            .agg(*self._cost_and_mean)
        )
        costs = defaultdict(float)
        centres = defaultdict(list)
        for start, _, cost, centre in sorted(clusters.collect()):
            costs[start] += cost
            centres[start].append(centre)
        return list(costs.values()), list(centres.values())

    def _measure(self, points: DataFrame, attempts: list[Centroids]) -> DataFrame:
        """Each point once per ``start``, with its closest ``cluster`` and the squared ``distance``."""
        repeated = points.select(
            "*", F.posexplode(self._packed(attempts)).alias("start", "centres")
        )
        return repeated.withColumn("distances", self._distances).withColumns(
            self._closest
        )

    def _packed(self, attempts: list[Centroids]) -> Column:
        """Each start's centres as one flat array of coordinates, padded with nulls to ``k`` centres."""
        flat = (list(chain.from_iterable(centres)) for centres in attempts)
        padded = [row + [None] * (self._coordinates - len(row)) for row in flat]
        return array_literal(padded, "array<array<double>>")
