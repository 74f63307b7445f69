"""Exact k-means over integer vectors, with a bounded search for the nearest centroid.

Vectors are scaled and rounded down to integers, so distances and centroids are
exact, and results do not depend on how rows are dealt to tasks.

From round to round each vector remembers its nearest and its second-nearest
centroid, with an upper bound of the distance to the one and a lower bound of
the distance to all others. Centroids move, and the bounds are moved with them:

1. While the upper bound stays below the lower one, nothing is compared.
2. Otherwise the two remembered centroids are measured, and the closer one
   becomes the middle of a ball. The other centroids are taken in order of their
   distance from it. One at distance D cannot be among the two nearest if D
   exceeds the vector's distance to the middle plus that to its second-nearest
   centroid. The ball shrinks with each closer second-nearest that turns up, and
   the search ends at its edge.
3. Whatever lies in the ball is compared by whole squared distances, in integers.
   Of equally near centroids the one with the smaller number wins.

All vectors of a batch take each step together. Only the centroids, a number of
rows given by a parameter, pass through the driver.

Vectors of another length, or with null, NaN or infinite components, are left
out. Repeated rows are clustered each for itself. Fewer vectors than ``k`` give
as many clusters as there are vectors; an empty table gives an empty result. A
vector without an id is clustered, but becomes a starting centroid only if there
are not enough others. A scaled component beyond 2**27 stops the job, since
squared distances would no longer be exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.tables import stored

CLUSTERS = 16
ROUNDS = 3
DIMENSIONS = 64
SCALE = 64
SEED = 1
LARGEST = 1 << 27
# Bounds are floating-point numbers; they count as apart only if they differ by more than this share.
SLACK = 1e-9


class Bounds(NamedTuple):
    """Per vector: its nearest and second-nearest centroid, and bounds of the distance to them."""

    nearest: np.ndarray
    second: np.ndarray
    upper: np.ndarray
    lower: np.ndarray


class Centroids:
    """Centroids as integers, with their distances from each other and their neighbours in order."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.apart = np.sqrt(((values[:, None] - values[None]) ** 2).sum(axis=2))
        # The first place is the centroid itself, whatever else lies at distance 0.
        ranked = self.apart - np.diag(np.ones(len(values)))
        self.neighbours = np.argsort(ranked, axis=1, kind="stable")

    def squared(self, vectors: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Whole squared distance of each vector to the centroid whose number stands beside it."""
        steps = vectors - self.values[numbers]
        return np.einsum("ij,ij->i", steps, steps)


def moved(bounds: Bounds, before: np.ndarray, after: np.ndarray) -> Bounds:
    """Bounds that still hold after the centroids moved from ``before`` to ``after``."""
    steps = np.sqrt(((after - before) ** 2).sum(axis=1))
    farthest = int(np.argmax(steps))
    others = np.full(len(steps), steps[farthest])
    others[farthest] = np.delete(steps, farthest).max(initial=0.0)
    return bounds._replace(upper=bounds.upper + steps[bounds.nearest], lower=bounds.lower - others[bounds.nearest])


def search(vectors: np.ndarray, bounds: Bounds, centroids: Centroids) -> Bounds:
    """The two nearest centroids of every vector, with new bounds where the old ones did not decide."""
    nearest, second, upper, lower = (x.copy() for x in bounds)
    if len(centroids.values) == 1:
        return Bounds(nearest, second, np.sqrt(centroids.squared(vectors, nearest)), lower)

    open_ = np.flatnonzero(upper * (1 + SLACK) >= lower * (1 - SLACK))
    first = centroids.squared(vectors[open_], nearest[open_])
    upper[open_] = np.sqrt(first)
    undecided = upper[open_] * (1 + SLACK) >= lower[open_] * (1 - SLACK)
    open_, first = open_[undecided], first[undecided]

    near, far = nearest[open_], second[open_]
    near_squared, far_squared = first, centroids.squared(vectors[open_], far)
    _order(near, near_squared, far, far_squared)
    middle, known = near.copy(), far.copy()
    to_middle = np.sqrt(near_squared)
    searching = np.arange(len(open_))
    for place in range(1, len(centroids.values)):
        number = centroids.neighbours[middle[searching], place]
        edge = to_middle[searching] + np.sqrt(far_squared[searching])
        inside = centroids.apart[middle[searching], number] * (1 - SLACK) <= edge * (1 + SLACK)
        searching, number = searching[inside], number[inside]
        if not len(searching):
            break
        unseen = number != known[searching]
        at, number = searching[unseen], number[unseen]
        squared = centroids.squared(vectors[open_[at]], number)
        closer = (squared < far_squared[at]) | ((squared == far_squared[at]) & (number < far[at]))
        at = at[closer]
        far[at], far_squared[at] = number[closer], squared[closer]
        _order(near, near_squared, far, far_squared)
    nearest[open_], second[open_] = near, far
    upper[open_], lower[open_] = np.sqrt(near_squared), np.sqrt(far_squared)
    return Bounds(nearest, second, upper, lower)


def _order(near: np.ndarray, near_squared: np.ndarray, far: np.ndarray, far_squared: np.ndarray) -> None:
    """Swap the two centroids of a vector where the second is nearer, or as near with a smaller number."""
    swap = (far_squared < near_squared) | ((far_squared == near_squared) & (far < near))
    near[swap], far[swap] = far[swap], near[swap]
    near_squared[swap], far_squared[swap] = far_squared[swap], near_squared[swap]


def integer_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector``, the embedding times ``scale`` rounded down, of all usable vectors."""
    values = F.transform("embedding", lambda x: x.cast("double"))
    usable = (F.size("embedding") == dimensions) & F.forall(
        values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    )
    small = F.forall(values, lambda x: F.abs(x * scale) <= LARGEST)
    checked = F.when(small, F.transform(values, lambda x: F.floor(x * scale).cast("int"))).otherwise(
        F.raise_error(F.lit(f"a scaled vector component exceeds {LARGEST}")).cast("array<int>")
    )
    return vectors.select("vec_id", F.when(usable, checked).alias("vector")).where(F.col("vector").isNotNull())


def first_centroids(vectors: DataFrame, k: int = CLUSTERS, seed: int = SEED) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest seeded hashes, in that order."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(drawn.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    return np.array([r.vector for r in rows], np.int64)


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def assigned(table: DataFrame, before: np.ndarray | None, after: np.ndarray) -> DataFrame:
    """Every vector of ``table`` with its bounds for the centroids ``after``.

    ``before`` are the centroids that the table's own bounds belong to; without
    it, the vectors have no bounds yet. Each partition adds one row per cluster
    with the number and the sum of its vectors (``members``, ``total``).
    """
    centroids = Centroids(after)
    kind = table.schema["vec_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = np.zeros(len(after), np.int64)
        total = np.zeros_like(after)
        schema = None
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column("vector"))
            if before is None:
                n = len(vectors)
                start = Bounds(np.zeros(n, np.int64), np.full(n, min(1, len(after) - 1)), np.full(n, np.inf), np.zeros(n))
            else:
                names = ("nearest", "second", "upper", "lower")
                start = moved(Bounds(*(batch.column(c).to_numpy() for c in names)), before, after)
            found = search(vectors, start, centroids)
            order = np.argsort(found.nearest)
            numbers, starts, counts = np.unique(found.nearest[order], return_index=True, return_counts=True)
            members[numbers] += counts
            total[numbers] += np.add.reduceat(vectors[order], starts)
            empty = pa.nulls(len(vectors), pa.int64()), pa.nulls(len(vectors), pa.list_(pa.int64()))
            columns = [batch.column("vec_id"), batch.column("vector"), *map(pa.array, found), *empty]
            made = pa.RecordBatch.from_arrays(columns, [*NAMES])
            schema = made.schema
            yield made
        if schema is not None:
            sums = {"nearest": np.arange(len(after)), "members": members, "total": total.tolist()}
            yield pa.RecordBatch.from_arrays(
                [pa.array(sums[f.name], f.type) if f.name in sums else pa.nulls(len(after), f.type) for f in schema], schema=schema
            )

    return stored(
        table.mapInArrow(
            run,
            f"vec_id {kind}, vector array<int>, nearest long, second long, upper double, lower double, members long, total array<long>",
        )
    )


NAMES = ("vec_id", "vector", "nearest", "second", "upper", "lower", "members", "total")


def next_centroids(table: DataFrame, before: np.ndarray) -> np.ndarray:
    """The mean of each cluster, rounded down; an empty cluster keeps its centroid."""
    parts = table.where("members > 0").select("nearest", "members", F.posexplode("total").alias("place", "part"))
    sums = parts.groupBy("nearest", "place").agg(F.sum("part").alias("total"), F.sum("members").alias("members"))
    after = before.copy()
    for row in sums.collect():  # one number per centroid and dimension
        after[row.nearest, row.place] = row.total // row.members
    return after


def centroid_clusters(
    vectors: DataFrame,
    k: int = CLUSTERS,
    rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS,
    scale: int = SCALE,
    seed: int = SEED,
) -> DataFrame:
    """Cluster the ``embedding`` of every vector.

    Per usable vector: ``vec_id``, ``cluster``, its squared ``distance``, the sum
    of distances in its cluster (``cluster_inertia``) and overall (``inertia``),
    and ``centroid_sha256``, a digest of the centroid's components.
    """
    table = integer_vectors(vectors, dimensions, scale)
    after = first_centroids(table, k, seed)
    names = "cluster long, centroid array<long>, centroid_sha256 string"
    before = None
    if len(after):
        for _ in range(rounds):
            table = assigned(table, before, after)
            before, after = after, next_centroids(table, after)
            table = table.where("members IS NULL")
        table = assigned(table, before, after).where("members IS NULL")
    else:
        table = table.withColumn("nearest", F.lit(0).cast("long"))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in after.tolist()]
    final = table.sparkSession.createDataFrame(list(zip(range(len(after)), after.tolist(), digests, strict=True)), names)
    steps = F.zip_with("vector", "centroid", lambda a, b: (a.cast("long") - b) * (a.cast("long") - b))
    placed = table.select("vec_id", "vector", F.col("nearest").alias("cluster")).join(F.broadcast(final), "cluster")
    placed = placed.select(
        "vec_id", "cluster", F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b).alias("distance"), "centroid_sha256"
    )
    sums = stored(placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")))  # one row per cluster
    return placed.join(F.broadcast(sums), "cluster").select(
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        sums.agg(F.sum("cluster_inertia")).scalar().alias("inertia"),
        "centroid_sha256",
    )
