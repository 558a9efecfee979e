"""Clusters against a plain integer k-means, on stored and on odd vectors."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from skylag.llm import clustering
from skylag.llm.queries import vector_clusters


def _plain(rows: list[tuple], clusters: int, rounds: int) -> tuple[list, np.ndarray]:
    """Every vector against every centroid, in integers."""
    rows = [(i, [math.floor(256 * x) for x in v]) for i, v in rows]
    first = sorted(rows, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r))[:clusters]
    values, centroids = np.array([v for _, v in rows]), np.array([v for _, v in first])
    for left in range(rounds, -1, -1):
        distances = ((values[:, None] - centroids[None]) ** 2).sum(axis=2)
        found = distances.argmin(axis=1)
        for k in set(found.tolist()) if left else ():
            centroids[k] = values[found == k].sum(axis=0) // (found == k).sum()
    return sorted((i, int(k), int(d[k])) for (i, _), k, d in zip(rows, found, distances)), centroids


def test_query_equals_plain_clustering(spark, small):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{small}/embeddings.parquet").collect()]
    expected, centroids = _plain(rows, 40, 5)
    found = sorted(vector_clusters(spark, small).collect())
    assert [(r.vec_id, r.cluster, r.distance) for r in found] == expected
    assert {r.inertia for r in found} == {sum(d for *_, d in expected)}
    for r in found[:50]:
        assert r.cluster_inertia == sum(d for _, k, d in expected if k == r.cluster)
        text = ",".join(map(str, centroids[r.cluster].tolist()))
        assert r.centroid_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_odd_ties_and_large_vectors(spark):
    draw = np.random.default_rng(3)
    good = [(n, draw.integers(-2, 3, 4).astype(float).tolist()) for n in range(60)]
    good += [(60, [5e5, -5e5, 0.0, 1e-9]), (61, [-5e5, 5e5, 0.25, -1e-9])] + good[:7]
    odd = [(70, None), (71, []), (72, [1.0] * 5), (73, [1.0, None, 1.0, 1.0]), (74, [math.nan] * 4),
           (75, [math.inf, 0.0, 0.0, 0.0]), (76, [1e300, 0.0, 0.0, 0.0])]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in good + odd],
                                  "vec_id long, embedding array<double>, id string, cluster int")

    def shuffled(i):
        return clustering.F.sha2(clustering.F.concat(clustering.F.lit("2:"), i.cast("string")), 256)

    labels, _ = clustering.cluster_vectors(table, shuffled, clusters=9, rounds=3, dimensions=4)
    assert sorted(map(tuple, labels.collect())) == _plain(good, 9, 3)[0]
    labels, centroids = clustering.cluster_vectors(table.where("vec_id > 69"), shuffled, dimensions=4)
    assert labels.count() == centroids.count() == 0


@pytest.mark.parametrize("spread", [1, 10_000])
def test_bounds_never_rule_out_the_nearest_centroid(spread):
    draw = np.random.default_rng(spread)
    values = draw.integers(-spread, spread + 1, (500, 24))
    axes, _ = np.linalg.qr(draw.normal(size=(24, 24)))
    rotation = clustering.Rotation(values.mean(axis=0), axes)
    found, distances = clustering.nearest(values, *rotation.project(values), values[:50], rotation)
    every = ((values[:, None] - values[None, :50]) ** 2).sum(axis=2)
    assert (found == every.argmin(axis=1)).all() and (distances == every.min(axis=1)).all()
