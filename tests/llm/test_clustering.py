"""K-means with pivots against a plain one. All vectors are made up for these tests."""

import hashlib

import numpy as np
import pytest

from campaignlens.llm.clustering import cluster_vectors, lower_bounds

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def expected(rows, clusters, rounds):
    rows = sorted(rows, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [list(v) for _, v in rows[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centres))

    for _ in range(rounds):
        held = [nearest(v)[1] for _, v in rows]
        for i in range(len(centres)):
            own = [v for (_, v), c in zip(rows, held) if c == i]
            if own:
                centres[i] = [sum(x) // len(own) for x in zip(*own)]
    found = [(i, *nearest(v)) for i, v in rows]
    sha = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted((i, c, d, sum(x[1] for x in found if x[2] == c), sum(x[1] for x in found), sha[c])
                  for i, d, c in found)


@pytest.mark.parametrize("scale,clusters", [(1024, 8), (2, 8), (1024, 1)])
def test_clusters_match_a_plain_search(spark, scale, clusters):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 6)).astype("float32") + rng.integers(0, 4, (300, 1))
    good = [(i, v.tolist()) for i, v in enumerate(vectors)]
    good += [(1000 + i, good[0][1]) for i in range(40)] + good[:9] + [(2000, [0.0] * 6)]
    odd = [(3000, None), (3001, []), (3002, [1.0] * 5), (3003, [None] * 6), (3004, [float("nan")] * 6),
           (3005, [float("inf")] * 6)]
    table = spark.createDataFrame([(*r, "x") for r in good + odd], SCHEMA).repartition(5)
    found = cluster_vectors(table, clusters=clusters, rounds=4, size=6, scale=scale)
    whole = [(i, [int(np.floor(scale * float(x))) for x in v]) for i, v in good]
    assert sorted(map(tuple, found.collect())) == expected(whole, clusters, 4)


def test_few_vectors_none_and_too_large_ones(spark):
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    one = cluster_vectors(spark.createDataFrame([(None, [1.0] * 64, "")], SCHEMA)).collect()
    assert [tuple(r)[:5] for r in one] == [(None, 0, 0, 0, 0)]
    with pytest.raises(Exception, match="no exact distances"):
        cluster_vectors(spark.createDataFrame([(1, [1e30] * 64, "")], SCHEMA)).count()


def test_bounds_never_exceed_distances():
    rng = np.random.default_rng(6)
    points = rng.normal(size=(500, 8)) * 10.0 ** rng.integers(-3, 6, (500, 1))
    centres, pivots = points[:20], points[20:26]

    def far(a, b):
        return np.sqrt(((a[:, None] - b[None]) ** 2).sum(2))

    bound = lower_bounds(far(points, pivots), far(centres, pivots), far(pivots, pivots))
    assert (bound <= far(points, centres)).all() and (bound > 0.5 * far(points, centres)).any()
