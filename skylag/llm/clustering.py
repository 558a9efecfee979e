"""K-means over integer vectors, with most centroids ruled out by a few rotated coordinates.

A rotation onto the principal axes of all vectors is computed once.  Each vector
is stored with its leading rotated coordinates and the length of the rest.  The
distance between those coordinates, plus the squared difference between those
lengths, is never more than the distance to a centroid.  So only centroids whose
bound is no larger than one exact distance are left, and these are compared in
integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.session import work_folder

DIMENSIONS, CLUSTERS, ROUNDS, SCALE = 64, 40, 5, 256
#: Rotated coordinates kept for each vector.
LEADING = 16
#: Components beyond this size could make a squared distance exceed 64 bits.
LARGEST = (1 << 27) // SCALE
#: Rounding moves a computed length by far less than this share of the lengths involved.
ROUNDING = 1e-6
#: Vectors compared at once.
_SLICE = 2048


@dataclass
class Rotation:
    """The centre of all vectors and their principal axes, one a column, the widest first."""

    centre: np.ndarray
    axes: np.ndarray

    def project(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leading coordinates of each vector and the length of what they leave out."""
        turned = (values - self.centre) @ self.axes
        return turned[:, :LEADING], np.sqrt((turned[:, LEADING:] ** 2).sum(axis=1))


def nearest(values: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray,
            rotation: Rotation) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid and the squared distance to it; of equal ones the first."""
    own_leading, own_rest = rotation.project(centroids)
    lengths = np.sqrt((leading ** 2).sum(axis=1) + rest ** 2)
    own_lengths = np.sqrt((own_leading ** 2).sum(axis=1) + own_rest ** 2)
    squares = (lengths[:, None] ** 2 + own_lengths ** 2
               - 2 * (leading @ own_leading.T + rest[:, None] * own_rest))
    slack = ROUNDING * (lengths[:, None] + own_lengths + 1)
    bounds = np.maximum(np.sqrt(np.maximum(squares, 0)) - slack, 0) ** 2
    guess = bounds.argmin(axis=1)
    reached = ((values - centroids[guess]) ** 2).sum(axis=1)
    rows, numbers = np.nonzero(bounds <= reached[:, None])
    distances = np.full(bounds.shape, np.iinfo(np.int64).max)
    distances[rows, numbers] = ((values[rows] - centroids[numbers]) ** 2).sum(axis=1)
    found = distances.argmin(axis=1)
    return found, distances[np.arange(len(values)), found]


def _matrix(column: pa.Array, width: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(-1, width)


def _added_up(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, int],
              kind: str) -> np.ndarray:
    """Sum of the matrices that ``part`` gives for batches; tasks send one matrix each, and Spark adds them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((part(batch) for batch in batches if len(batch)), np.zeros(shape, kind)).ravel()
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "value"])

    result = np.zeros(shape, kind)
    sums = rows.mapInArrow(run, f"cell long, value {'long' if kind == 'int64' else 'double'}").groupBy("cell")
    for cell, value in sums.agg(F.sum("value")).collect():
        result.flat[cell] = value
    return result


def find_rotation(vectors: DataFrame, dimensions: int) -> Rotation:
    """Principal axes from the products of all components, summed over every vector."""
    def products(batch: pa.RecordBatch) -> np.ndarray:
        values = np.pad(_matrix(batch["values"], dimensions, float), ((0, 0), (0, 1)), constant_values=1)
        return values.T @ values

    total = _added_up(vectors.select("values"), products, (dimensions + 1, dimensions + 1), "float64")
    count = max(total[-1, -1], 1)
    centre = total[-1, :-1] / count
    _, axes = np.linalg.eigh(total[:-1, :-1] / count - np.outer(centre, centre))
    return Rotation(centre, axes[:, ::-1])


def _assigned(centroids: np.ndarray, rotation: Rotation) -> Callable:
    """A function from a batch of stored vectors to their values, centroids and distances."""
    def assign(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        values = _matrix(batch["values"], centroids.shape[1], np.int64)
        leading = _matrix(batch["leading"], min(LEADING, centroids.shape[1]), float)
        rest = batch["rest"].to_numpy()
        parts = [nearest(values[i:i + _SLICE], leading[i:i + _SLICE], rest[i:i + _SLICE], centroids, rotation)
                 for i in range(0, len(values), _SLICE)]
        return values, *(np.concatenate(found) for found in zip(*parts))
    return assign


def cluster_vectors(vectors: DataFrame, order: Callable[[Column], Column], clusters: int = CLUSTERS,
                    rounds: int = ROUNDS, dimensions: int = DIMENSIONS, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """``(id, cluster, distance)`` of every vector, and ``(cluster, centroid)``.

    Components are multiplied by 256 and rounded down.  The first centroids are
    the vectors that come first by ``order`` of their id (then by id and
    components); fewer vectors than ``clusters`` give fewer centroids.  A round
    assigns every vector and moves each centroid that has vectors to their mean,
    rounded down.  Distances are squared.

    Left out are vectors that are null, have another number of components, or
    have one that is null, not finite or beyond ``LARGEST``.  Repeated rows
    count each time.
    """
    spark, folder = vectors.sparkSession, work_folder(vectors.sparkSession, "clusters")
    vector = F.col(vector_col)
    usable = (F.size(vector) == dimensions) & F.forall(vector, lambda x: F.abs(x) <= LARGEST)
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    (vectors.where(F.coalesce(usable, F.lit(False))).select(F.col(id_col).alias("id"), whole.alias("values"))
     .write.parquet(f"{folder}/vectors"))
    stored = spark.read.parquet(f"{folder}/vectors")
    first = stored.orderBy(order(F.col("id")), "id", "values").limit(clusters).collect()
    centroids = np.array([row["values"] for row in first], np.int64).reshape(-1, dimensions)
    rotation = find_rotation(stored, dimensions)

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leading, rest = rotation.project(_matrix(batch["values"], dimensions, float))
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * leading.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["values"], pa.ListArray.from_arrays(offsets, leading.ravel()), pa.array(rest)],
                ["id", "values", "leading", "rest"])

    id_type = stored.schema["id"].dataType.simpleString()
    stored.mapInArrow(rotate, f"id {id_type}, values array<int>, leading array<double>, rest double") \
        .write.parquet(f"{folder}/rotated")
    rotated = spark.read.parquet(f"{folder}/rotated")

    for _ in range(rounds if len(centroids) else 0):
        assign = _assigned(centroids, rotation)

        def sums(batch: pa.RecordBatch) -> np.ndarray:
            values, found, _ = assign(batch)
            total = np.zeros((len(centroids), dimensions + 1), np.int64)
            np.add.at(total, found, np.pad(values, ((0, 0), (0, 1)), constant_values=1))
            return total

        total = _added_up(rotated, sums, (len(centroids), dimensions + 1), "int64")
        filled = total[:, -1] > 0
        centroids = centroids.copy()
        centroids[filled] = total[filled, :-1] // total[filled, -1:]

    assign = _assigned(centroids, rotation)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                _, found, distances = assign(batch)
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found.astype(np.int32)), pa.array(distances)],
                                                 [id_col, "cluster", "distance"])

    rotated.mapInArrow(label, f"`{id_col}` {id_type}, cluster int, distance long").write.parquet(f"{folder}/labels")
    return (spark.read.parquet(f"{folder}/labels"),
            spark.createDataFrame(list(enumerate(centroids.tolist())), "cluster int, centroid array<long>"))
