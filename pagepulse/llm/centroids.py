"""Clusters of vectors around centroids, in whole numbers.

Components are integers, so sums and distances are exact and a rerun gives the
same clusters, however the rows are spread over tasks.  A round computes the
distances to all centroids inside Spark's own expressions and adds up each
cluster's components; only one row of sums per cluster reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepulse.session import stored

CLUSTERS = 40
ROUNDS = 5
DIMENSIONS = 64
SCALE = 256
SEED = 2
#: Components stop here, so that no squared distance of up to 64 of them leaves the range of a long.
LARGEST = 1 << 27


def whole_components(vector: Column) -> Column:
    """Each component times 256, rounded down, at most 2**27 from zero."""
    scaled = lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(float(-LARGEST))))
    return F.transform(vector, scaled)


def usable(vector: Column, dimensions: int = DIMENSIONS) -> Column:
    """Whether a vector has the right length and only finite components."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce((F.size(vector) == dimensions) & ~F.exists(vector, odd), F.lit(False))


def nearest(components: Column, centroids: list[list[int]]) -> Column:
    """(distance, cluster) of the nearest centroid by squared distance; of equal ones, the first."""
    numbers = lambda values: F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")

    def measured(centroid: Column, cluster: Column) -> Column:
        squares = F.zip_with(components, centroid, lambda a, b: (a - b) * (a - b))
        return F.struct(F.aggregate(squares, F.lit(0).cast("long"), lambda total, x: total + x).alias("distance"), cluster.alias("cluster"))

    return F.array_min(F.transform(F.array(*map(numbers, centroids)), measured))


def _first_centroids(vectors: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The vectors whose ids have the smallest hashes."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.select(drawn.alias("drawn"), "components").orderBy(F.col("drawn").asc_nulls_last(), "components").limit(clusters)
    return [r["components"] for r in rows.collect()]


def _moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Every centroid as the mean of the vectors nearest to it, rounded down; one without vectors stays."""
    sums = [F.sum(F.get("components", F.lit(i))) for i in range(len(centroids[0]))]
    near = vectors.select("components", nearest(F.col("components"), centroids)["cluster"].alias("cluster"))
    moved = list(centroids)
    for cluster, count, *totals in near.groupBy("cluster").agg(F.count(F.lit(1)), *sums).collect():
        moved[cluster] = [total // count for total in totals]
    return moved


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """The cluster of every vector, and the clusters.

    ``vectors`` has the columns vec_id and embedding.  The first result has
    vec_id, cluster and distance (squared, of whole components); vectors of
    another length or with a null or non-finite component are left out, repeated
    rows all stay.  The second has cluster, centroid, size and inertia (the sum
    of its distances), also for clusters without vectors.  With fewer vectors
    than ``clusters`` each is a centroid; an empty table has no clusters.
    """
    spark = vectors.sparkSession
    embedding = F.col("embedding")
    kept = vectors.filter(usable(embedding, dimensions)).select("vec_id", whole_components(embedding).alias("components"))
    kept = stored(kept, "vectors")
    centroids = _first_centroids(kept, clusters, seed)
    for _ in range(rounds if centroids else 0):
        centroids = _moved(kept, centroids)
    found = nearest(F.col("components"), centroids) if centroids else F.lit(None).cast("struct<distance:long,cluster:int>")
    members = stored(kept.select("vec_id", found.alias("found")).select("vec_id", "found.cluster", "found.distance"), "clusters")
    totals = {r[0]: r[1:] for r in members.groupBy("cluster").agg(F.count(F.lit(1)), F.sum("distance")).collect()}
    rows = [(i, c, *totals.get(i, (0, 0))) for i, c in enumerate(centroids)]
    return members, spark.createDataFrame(rows, "cluster int, centroid array<long>, size long, inertia long")


def cluster_report(vectors: DataFrame) -> DataFrame:
    """Cluster and distance of every usable vector, with its cluster's and all distances summed and a digest of its centroid."""
    members, clusters = cluster_vectors(vectors)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    whole = clusters.agg(F.sum("inertia")).first()[0]
    each = clusters.select("cluster", F.col("inertia").alias("cluster_inertia"), F.lit(whole).cast("long").alias("inertia"), digest.alias("centroid_sha256"))
    return members.join(F.broadcast(each), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
