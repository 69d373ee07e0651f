"""K-means over integer vectors, with lower bounds from Ptolemy's inequality.

Each vector keeps its distances to a few fixed pivots. For any two pivots p and s,
Ptolemy's inequality bounds the distance of a vector v to a centroid c from below:

    d(v, c) * d(p, s) >= | d(v, p) * d(c, s) - d(v, s) * d(c, p) |

Each round measures the distance to the centroid with the least bound exactly, and then to
those alone whose bound doesn't exceed it. Bounds are rounded down by more than the
error of their floating-point terms, so the result is exactly that of a full search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import combinations
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.tables import settled, stored

PIVOTS = 6
#: Share of a bound's terms that is taken off for rounding, far above their error.
ROUNDING = 2.0 ** -40
_ROWS = 4_096


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distance of each point to each of ``others``; the squares are exact."""
    return np.sqrt(np.stack([((points - other) ** 2).sum(1) for other in others], 1).astype(float))


def lower_bounds(to_pivots: np.ndarray, centres_to_pivots: np.ndarray, between: np.ndarray
                 ) -> np.ndarray:
    """A lower bound of each vector's distance to each centre, the best over all pairs of pivots."""
    bound = np.zeros((len(to_pivots), len(centres_to_pivots)))
    for p, s in combinations(range(len(between)), 2):
        if between[p, s] > 0:
            one = to_pivots[:, p, None] * centres_to_pivots[None, :, s]
            other = to_pivots[:, s, None] * centres_to_pivots[None, :, p]
            np.maximum(bound, (np.abs(one - other) - ROUNDING * (one + other)) / between[p, s], out=bound)
    return bound * (1 - ROUNDING)


def nearest_centres(points: np.ndarray, to_pivots: np.ndarray, centres: np.ndarray, pivots: np.ndarray
                    ) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each point's nearest centre; ties go to the smaller number."""
    bound = lower_bounds(to_pivots, _distances(centres, pivots), _distances(pivots, pivots))
    cluster = bound.argmin(1)
    best = ((points - centres[cluster]) ** 2).sum(1)
    first = cluster.copy()
    for number, centre in enumerate(centres):
        left = np.flatnonzero((first != number) & (bound[:, number] ** 2 * (1 - ROUNDING) <= best))
        far = ((points[left] - centre) ** 2).sum(1)
        nearer = (far < best[left]) | (far == best[left]) & (number < cluster[left])
        cluster[left[nearer]], best[left[nearer]] = number, far[nearer]
    return cluster, best


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """``vec_id, point`` of vectors with ``size`` finite components, each scaled and rounded down."""
    most = isqrt((1 << 62) // size) // 2  # squared distances then fit into 63 bits
    good = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).filter(
        (F.size("embedding") == size)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))

    def component(x):
        return F.when(F.abs(x * scale) < most, F.floor(x * scale)).otherwise(
            F.raise_error(F.lit(f"a component exceeds {most // scale}: no exact distances")).cast("long"))

    return good.select("vec_id", F.transform("embedding", component).alias("point"))


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64,
                    scale: int = 1024, seed: str = "3") -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of each vector.

    Reads ``vec_id`` and ``embedding``. Vectors that are NULL, of another length than ``size``
    or hold a NULL or a number that isn't finite take no part; if none is left, the result is
    empty. Components become ``floor(scale * x)``, and all sums and squared distances are
    exact; the job fails if a component is too large for that. The first centroids are the
    vectors whose ``seed:vec_id`` has the smallest SHA-256 (fewer, if there are fewer vectors).
    After each of ``rounds`` assignments, a centroid moves to the mean of its vectors, rounded
    down; one without vectors stays. Repeated rows count each time.
    """
    spark = vectors.sparkSession
    points = whole_vectors(vectors, size, scale)
    order = F.sha2(F.concat_ws(":", F.lit(seed), F.col("vec_id").cast("string")), 256)
    starts = [row["point"] for row in points.orderBy(order, "point").limit(clusters).collect()]
    kind = vectors.schema["vec_id"].dataType.simpleString()
    if not starts:
        return spark.createDataFrame([], f"vec_id {kind}, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid_sha256 string")
    centres = np.array(starts, np.int64)
    pivots = centres[:PIVOTS].copy()

    def batches_of(make: Callable[..., pa.RecordBatch]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for since in range(0, len(batch), _ROWS):
                    yield make(batch.slice(since, _ROWS))
        return run

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        far = _distances(_matrix(batch.column("point"), np.int64), pivots)
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(far), pa.list_(pa.float64()))],
                                          names=["vec_id", "point", "to_pivots"])

    held = stored(points.mapInArrow(batches_of(measure),
                                    f"vec_id {kind}, point array<long>, to_pivots array<double>"))

    def assigned(batch: pa.RecordBatch, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        matrix = _matrix(batch.column("point"), np.int64)
        return matrix, *nearest_centres(matrix, _matrix(batch.column("to_pivots"), float), centres, pivots)

    for _ in range(rounds):
        def add_up(batch: pa.RecordBatch, centres: np.ndarray = centres) -> pa.RecordBatch:
            matrix, cluster, _ = assigned(batch, centres)
            present, counts = np.unique(cluster, return_counts=True)
            sums = [matrix[cluster == number].sum(0) for number in present]
            return pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(present, size)), pa.array(np.tile(np.arange(size), len(present))),
                 pa.array(np.concatenate(sums)), pa.array(np.repeat(counts, size))],
                names=["cluster", "place", "total", "members"])

        sums = (held.mapInArrow(batches_of(add_up), "cluster long, place long, total long, members long")
                .groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("members").alias("members")))
        centres = centres.copy()
        for row in sums.collect():  # clusters x components
            centres[row["cluster"], row["place"]] = row["total"] // row["members"]

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, cluster, far = assigned(batch, centres)
        return pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(far)],
                                          names=["vec_id", "cluster", "distance"])

    placed = settled(held.mapInArrow(batches_of(place), f"vec_id {kind}, cluster int, distance long"))
    inertia = {row["cluster"]: row["inertia"] for row in placed.groupBy("cluster").agg(
        F.sum("distance").alias("inertia")).collect()}  # a row per cluster
    about = spark.createDataFrame(
        [(number, inertia.get(number, 0), sum(inertia.values()),
          hashlib.sha256(",".join(map(str, centre.tolist())).encode()).hexdigest())
         for number, centre in enumerate(centres)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
