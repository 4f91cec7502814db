"""K-Means implemented with Spark aggregations.

Spark ML's estimator supports neither custom initial centres nor multiple initialisations. Here each iteration is a
single aggregation over the points, shared by any number of sets of centres. Points are deduplicated and weighted
by their number of occurrences.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from itertools import chain, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmill.functions.literals import typed_literal
from salesmill.ml import FEATURE_COLUMNS, SEED
from salesmill.ml.points import coordinates, distinct_points

log = logging.getLogger(__name__)

UNCLUSTERED = -1
NUM_STARTS = 10
MAX_ITERATIONS = 300

_CANDIDATES_PER_CENTRE = 3

# A fit has converged when updating its centres would reduce its cost by less than this fraction.
_CONVERGENCE_TOLERANCE = 1e-4

# A gain this small is floating-point noise caused by a different summation order.
_CENTRE_SHIFT_EPSILON = 1e-24

# Values summed per cluster: point count, coordinates and squared distances.
_SUM_COLUMNS = ("size", *FEATURE_COLUMNS, "within_ss")


class Clustering(NamedTuple):
    """Cluster centres, with the size, mean and within-cluster sum of squares of each cluster."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    within_ss: np.ndarray

    @property
    def cost(self) -> float:
        """The sum of squared distances of all points to their centres."""
        return float(self.within_ss.sum())

    @property
    def gain(self) -> float:
        """The cost reduction from moving each centre to the mean of its points."""
        return float(self.sizes @ ((self.means - self.centres) ** 2).sum(axis=1))

    def is_moving(self, tolerance: float) -> bool:
        """Return True if the fit has not converged: its gain exceeds ``tolerance`` relative to its cost."""
        return self.gain > max(tolerance * self.cost, _CENTRE_SHIFT_EPSILON)


def assign(rows: DataFrame, centres: ArrayLike) -> DataFrame:
    """Add the index of the nearest centre as ``cluster``, and the ``distance`` to it.

    Ties go to the lowest index. Rows with a null feature are assigned ``UNCLUSTERED``.
    """
    centres = np.asarray(centres, dtype=float)
    assigned_df = _with_nearest_centre(
        rows.withColumn(
            "centres", typed_literal(centres.ravel().tolist(), "array<double>")
        ),
        len(centres),
    )
    return assigned_df.select(
        *rows.columns, "cluster", F.sqrt("squared_distance").alias("distance")
    )


def fit(
    points: DataFrame,
    k_values: Iterable[int],
    *,
    starts: int = NUM_STARTS,
    seed: int = SEED,
    max_iterations: int = MAX_ITERATIONS,
) -> dict[int, Clustering]:
    """Return the best of ``starts`` runs for each ``k`` in ``k_values``. ``points`` must not contain nulls.

    Each run is initialised with greedy k-means++ and iterated over all points until it converges; a warning is logged
    if it has not after ``max_iterations``. Clusters are sorted by their coordinates, so cluster 0 holds the smallest
    sales. With fewer than ``k`` distinct points, each point becomes a centre.
    """
    with _cached_distinct_points(points) as weighted_points:
        return _fit_best_per_k(
            weighted_points, sorted(k_values), starts, seed, max_iterations
        )


def refit(
    points: DataFrame, centres: ArrayLike, max_iterations: int = 20
) -> Clustering:
    """Warm-start from ``centres``. Cluster indices are preserved, and an empty cluster keeps its centre."""
    with _cached_distinct_points(points) as weighted_points:
        return _lloyd(
            weighted_points,
            _evaluate_centres(weighted_points, [np.asarray(centres, dtype=float)]),
            max_iterations,
            _CENTRE_SHIFT_EPSILON,
        )[0]


@contextmanager
def _cached_distinct_points(points: DataFrame) -> Iterator[DataFrame]:
    """Cache the result of ``distinct_points`` for the duration of a fit."""
    weighted_points = distinct_points(points).persist()
    try:
        yield weighted_points
    finally:
        weighted_points.unpersist()


def _fit_best_per_k(
    points: DataFrame, k_values: list[int], starts: int, seed: int, max_iterations: int
) -> dict[int, Clustering]:
    def add_centres(centre_sets: list[np.ndarray], count: int) -> list[np.ndarray]:
        return reduce(
            lambda acc, _: _add_centre(points, acc, seed), range(count), centre_sets
        )

    def run_to_convergence(centre_sets: Sequence[np.ndarray]) -> list[Clustering]:
        fits = _lloyd(
            points,
            _evaluate_centres(points, centre_sets),
            max_iterations,
            _CONVERGENCE_TOLERANCE,
        )
        if num_unconverged := sum(
            clustering.is_moving(_CONVERGENCE_TOLERANCE) for clustering in fits
        ):
            log.warning(
                "%d K-Means starts had not settled after %d iterations.",
                num_unconverged,
                max_iterations,
            )
        return fits

    centre_sets = add_centres(
        [np.empty((0, len(FEATURE_COLUMNS)))] * starts, k_values[-1]
    )
    if not len(centre_sets[0]):
        return dict.fromkeys(k_values, _empty_clustering(centre_sets[0]))
    results = iter(
        run_to_convergence([centres[:k] for k in k_values for centres in centre_sets])
    )
    best = {k: _select_best_fit(islice(results, starts)) for k in k_values}

    # Extend each best fit into an extra initialisation for the next k, so that cost never increases with k.
    k_pairs = list(pairwise(k_values))
    for _ in range(len(k_pairs)):
        centre_sets = add_centres(
            [best[prev_k].centres for prev_k, _ in k_pairs],
            max(k - prev_k for prev_k, k in k_pairs),
        )
        for (_, k), extended_fit in zip(
            k_pairs,
            run_to_convergence(
                [centres[:k] for (_, k), centres in zip(k_pairs, centre_sets)]
            ),
        ):
            best[k] = _select_best_fit([best[k], extended_fit])
        if not (
            k_pairs := [
                (prev_k, k)
                for prev_k, k in pairwise(k_values)
                if best[k].cost > best[prev_k].cost
            ]
        ):
            break
    return {k: _sort_clusters(clustering) for k, clustering in best.items()}


def _add_centre(
    points: DataFrame, centre_sets: Sequence[np.ndarray], seed: int
) -> list[np.ndarray]:
    """For each set of centres, sample candidates weighted by squared distance and add the one with the lowest cost.

    Weighted sampling picks the point with the smallest exponential variate divided by its weight. The variates come
    from hashes of the coordinates, so they are independent of row order and partitioning.
    """
    candidates = range(_CANDIDATES_PER_CENTRE)

    def sampling_key_sql(candidate: int) -> str:
        hash_sql = f"xxhash64({seed}, size(centres), {candidate}, number, {', '.join(FEATURE_COLUMNS)})"
        uniform_sql = f"(shiftrightunsigned({hash_sql}, 12) + 0.5D) / {2**52}D"
        return f"try_divide(-ln({uniform_sql}), nvl(squared_distance, 1)) AS draw_{candidate}"

    sample_aggs = (
        F.min_by(name, f"draw_{candidate}")
        for candidate in candidates
        for name in FEATURE_COLUMNS
    )
    sampled_df = (
        _assign_per_candidate(points, centre_sets)
        .selectExpr("*", *map(sampling_key_sql, candidates))
        .groupBy("number")
        .agg(*sample_aggs)
    )
    candidates_by_run = [[centres] for centres in centre_sets]
    for run_index, *values in sampled_df.dropna().collect():
        candidates_by_run[run_index] = [
            np.vstack([centre_sets[run_index], point])
            for point in np.reshape(values, (-1, len(FEATURE_COLUMNS)))
        ]
    if not len(centre_sets[0]):
        return [first for first, *_ in candidates_by_run]
    candidate_fits = iter(_evaluate_centres(points, list(chain(*candidates_by_run))))
    return [
        _select_best_fit(islice(candidate_fits, len(run_candidates))).centres
        for run_candidates in candidates_by_run
    ]


def _select_best_fit(fits: Iterable[Clustering]) -> Clustering:
    return min(
        fits, key=lambda clustering: (not clustering.sizes.all(), clustering.cost)
    )


def _sort_clusters(clustering: Clustering) -> Clustering:
    order = np.lexsort(clustering.centres.T[::-1])
    return Clustering(*(values[order] for values in clustering))


def _lloyd(
    points: DataFrame,
    starts: Sequence[Clustering],
    max_iterations: int,
    tolerance: float,
) -> list[Clustering]:
    fits = list(starts)
    for _ in range(max_iterations):
        next_centres = {
            run_index: clustering.means
            for run_index, clustering in enumerate(fits)
            if clustering.is_moving(tolerance)
        }
        if not next_centres:
            break
        for run_index, updated_fit in zip(
            next_centres, _evaluate_centres(points, list(next_centres.values()))
        ):
            fits[run_index] = updated_fit
    return fits


def _evaluate_centres(
    points: DataFrame, centre_sets: Sequence[np.ndarray]
) -> list[Clustering]:
    """Compute cluster statistics for every set of centres in a single pass, collecting one row per set and cluster."""
    schema = f"number bigint, cluster bigint, {', '.join(f'{name} double' for name in _SUM_COLUMNS)}"
    sums_df = (
        points.mapInArrow(partial(_compute_partial_sums, centre_sets), schema)
        .groupBy("number", "cluster")
        .sum(*_SUM_COLUMNS)
    )
    fits = [_empty_clustering(centres) for centres in centre_sets]
    for set_index, cluster, size, *feature_sums, within_ss in sums_df.collect():
        clustering = fits[set_index]
        mean = np.divide(feature_sums, size)
        (
            clustering.sizes[cluster],
            clustering.within_ss[cluster],
            clustering.means[cluster],
        ) = (size, within_ss, mean)
    return fits


def _compute_partial_sums(
    centre_sets: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial sums of ``_SUM_COLUMNS`` for each set of centres and non-empty cluster."""
    sums = np.zeros((len(centre_sets), max(map(len, centre_sets)), len(_SUM_COLUMNS)))
    for batch in batches:
        features = coordinates(batch)
        weights = batch["copies"].to_numpy().astype(float)
        terms = np.vstack([weights, features * weights, np.empty_like(weights)])
        for set_sums, centres in zip(sums, centre_sets):
            is_nearest, squared_distance = _find_nearest_centres(features, centres)
            np.multiply(squared_distance, weights, out=terms[-1])
            set_sums[: len(centres)] += is_nearest.astype(float) @ terms.T
    set_indices, clusters = sums[:, :, 0].nonzero()
    yield pa.record_batch(
        [set_indices, clusters, *sums[set_indices, clusters].T],
        names=["number", "cluster", *_SUM_COLUMNS],
    )


def _find_nearest_centres(
    features: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a membership mask per centre and each point's minimum squared distance. Ties go to the lowest index."""
    squared_distances = np.zeros((len(centres), features.shape[1]))
    diffs = np.empty(features.shape[1])
    for centre_distances, centre in zip(squared_distances, centres):
        for feature_values, centre_value in zip(features, centre):
            centre_distances += np.square(
                np.subtract(feature_values, centre_value, out=diffs), out=diffs
            )
    min_squared_distances = squared_distances.min(axis=0)
    is_nearest = squared_distances == min_squared_distances
    for cluster in range(1, len(centres)):
        is_nearest[cluster:] &= ~is_nearest[cluster - 1]
    return is_nearest, min_squared_distances


def _assign_per_candidate(
    points: DataFrame, centre_sets: Sequence[np.ndarray]
) -> DataFrame:
    """Return one row per point and set of centres, with the set's index as ``number`` and its nearest centre."""
    centre_sets_literal = typed_literal(
        [centres.ravel().tolist() for centres in centre_sets], "array<array<double>>"
    )
    exploded_df = points.select(
        *FEATURE_COLUMNS, F.posexplode(centre_sets_literal).alias("number", "centres")
    )
    return _with_nearest_centre(exploded_df, max(map(len, centre_sets)))


def _empty_clustering(centres: np.ndarray) -> Clustering:
    return Clustering(
        centres,
        np.zeros(len(centres), dtype=np.int64),
        centres.copy(),
        np.zeros(len(centres)),
    )


def _with_nearest_centre(rows: DataFrame, k: int) -> DataFrame:
    """Add ``cluster`` and ``squared_distance``, given the coordinates of up to ``k`` centres in ``centres``.

    The centres are passed as data rather than inlined in the expressions, so every iteration reuses the compiled code.
    """
    clusters = range(max(k, 2))

    def squared_distance_sql(cluster: int) -> str:
        diffs = (
            f"({name} - get(centres, {cluster * len(FEATURE_COLUMNS) + axis}))"
            for axis, name in enumerate(FEATURE_COLUMNS)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    min_distance_sql = f"least({', '.join(f'to_{cluster}' for cluster in clusters)})"
    when_clauses = " ".join(f"WHEN to_{cluster} THEN {cluster}" for cluster in clusters)
    return rows.selectExpr(
        "*",
        *(f"{squared_distance_sql(cluster)} AS to_{cluster}" for cluster in clusters),
    ).selectExpr(
        "*",
        f"{min_distance_sql} AS squared_distance",
        f"CASE {min_distance_sql} {when_clauses} ELSE {UNCLUSTERED} END AS cluster",
    )
