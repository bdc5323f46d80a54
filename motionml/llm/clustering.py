"""Group embeddings around centroids, with exact whole-number distances.

Vectors and centroids are compared by their Walsh-Hadamard coefficients, coarse ones
first. The squared differences add up to the squared distance (times the vector's
size), so a centroid whose sum has passed the full distance of another one is worse
whatever follows, and is left out. Those that remain are summed to the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionml.llm.vectors import coarse_to_fine, hadamard, lists, matrix, usable, whole
from motionml.session import fresh_dir, ship_package
from motionml.sources.folder import read_table

DIMENSIONS = 64
SCALE = 1024
#: Coefficients are compared up to each of these places in turn.
STEPS = (8, 16, 32, 64)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (of equally near ones the first) and squared distance.

    Both are given by their coefficients, in order from coarse to fine.
    """
    def apart(rows, others, begin, end):
        return ((vectors[rows, begin:end] - centroids[others, begin:end]) ** 2).sum(axis=-1)

    every, size = np.arange(len(vectors)), vectors.shape[1]
    sums = apart(every[:, None], np.arange(len(centroids)), 0, STEPS[0])
    # The full distance of one good centroid bounds that of the best.
    leader = sums.argmin(axis=1)
    bound = sums[every, leader] + apart(every, leader, STEPS[0], size)
    rows, others = np.nonzero(sums <= bound[:, None])
    left = sums[rows, others]
    for begin, end in zip(STEPS, STEPS[1:]):
        left = left + apart(rows, others, begin, end)
        near = left <= bound[rows]
        rows, others, left = rows[near], others[near], left[near]
    total = np.full(sums.shape, np.iinfo(np.int64).max)
    total[rows, others] = left
    best = total.argmin(axis=1)
    return best, total[every, best] // size


def _transformed(batches):
    order = coarse_to_fine(DIMENSIONS)
    for batch in batches:
        coefficients = hadamard(matrix(batch.column(1), DIMENSIONS))[:, order]
        yield pa.RecordBatch.from_arrays([batch.column(0), lists(coefficients.astype(np.int32))],
                                         names=["vec_id", "coefficients"])


def _components(coefficients: np.ndarray) -> np.ndarray:
    """Vectors (or sums of them) from their coefficients."""
    natural = np.empty_like(coefficients)
    natural[:, coarse_to_fine(DIMENSIONS)] = coefficients
    return hadamard(natural) // DIMENSIONS


def _tally(vectors: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, np.ndarray]]:
    """For each centroid with vectors: their count, summed distance and summed coefficients."""
    def tallied(batches):
        count = np.zeros(len(centroids), np.int64)
        figures = np.zeros((len(centroids), 1 + DIMENSIONS), np.int64)
        for batch in batches:
            rows = matrix(batch.column(1), DIMENSIONS)
            best, distance = nearest(rows, centroids)
            count += np.bincount(best, minlength=len(count))
            np.add.at(figures, best, np.column_stack([distance, rows]))
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used]), lists(figures[used])],
                                         names=["cluster", "n", "figures"])

    parts = vectors.mapInArrow(tallied, "cluster long, n long, figures array<long>")
    # Decimals, because the sums of very many vectors may not fit a long.
    sums = (parts.select("cluster", "n", F.posexplode("figures").alias("place", "figure"))
            .groupBy("cluster", "place")
            .agg(F.sum("n").alias("n"), F.sum(F.col("figure").cast("decimal(38,0)")).alias("figure")))
    tally: dict[int, tuple] = {}
    for row in sums.orderBy("cluster", "place").collect():
        tally.setdefault(row.cluster, (row.n, []))[1].append(int(row.figure))
    return {k: (n, figures[0], np.array(figures[1:], object)) for k, (n, figures) in tally.items()}


def cluster(rows: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """Each vector with its cluster, after ``rounds`` rounds of moving the centroids.

    ``rows`` needs ``vec_id`` and ``embedding``; other columns are ignored. Only vectors
    of 64 components take part, and none with a null, infinite or undefined one (or one
    of 16,384 or more). Components count as ``floor(1024 * x)``. The first centroids are
    the vectors whose seeded ids have the least hashes; with fewer vectors there are
    fewer clusters, and without any the result is empty. A centroid moves to its vectors'
    mean, rounded down; one without vectors stays. Repeated rows count each time, and
    rows without an id are the last to start a cluster.

    Returns ``vec_id, cluster, distance`` (squared), the summed distances of its cluster
    and of all (``cluster_inertia``, ``inertia``), the cluster's size ``n_vectors`` and
    its ``centroid``. Only centroids and sums for each pass through Spark's driver.
    """
    spark = rows.sparkSession
    ship_package(spark)
    path = fresh_dir(spark, "clustering/coefficients")
    (rows.select(F.col("vec_id").cast("long"), "embedding")
     .filter((F.size("embedding") == DIMENSIONS) & usable(F.col("embedding"), SCALE))
     .select("vec_id", whole(F.col("embedding"), SCALE).alias("embedding"))
     .mapInArrow(_transformed, "vec_id long, coefficients array<int>").write.parquet(path))
    vectors = spark.read.parquet(path)
    first = vectors.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
                            .asc_nulls_last(), "coefficients").limit(clusters).collect()
    schema = ("vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
              "n_vectors long, centroid array<long>")
    if not first:
        return spark.createDataFrame([], schema)
    centroids = np.array([row.coefficients for row in first], np.int64)
    order = coarse_to_fine(DIMENSIONS)
    for _ in range(rounds):
        moved = centroids.copy()
        for k, (count, _, sums) in _tally(vectors, centroids).items():
            mean = (_components(sums[None]) // count).astype(np.int64)
            moved[k] = hadamard(mean)[0, order]
        if (moved == centroids).all():
            break  # further rounds would change nothing
        centroids = moved
    tally = _tally(vectors, centroids)
    count, inertia = (np.array([tally.get(k, (0, 0))[i] for k in range(len(centroids))], np.int64) for i in (0, 1))
    components = _components(centroids)

    def assigned(batches):
        for batch in batches:
            best, distance = nearest(matrix(batch.column(1), DIMENSIONS), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(best.astype(np.int32)), pa.array(distance), pa.array(inertia[best]),
                 pa.array(np.full(len(best), inertia.sum())), pa.array(count[best]), lists(components[best])],
                names=["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "n_vectors", "centroid"])
    return vectors.mapInArrow(assigned, schema)


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster, with a digest of the cluster's centroid."""
    found = cluster(read_table(spark, folder, "embeddings"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
                        .alias("centroid_sha256"), "n_vectors")
