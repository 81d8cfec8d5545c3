"""Centroid clustering of vectors by dictionaries of their parts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellscope.session import materialize

# Steps of a component in 1; greatest size of a component in steps, below which squared distances fit in 64 bits.
SCALE = 64
LARGEST = 1 << 27
# Components in a part, and vectors that share dictionaries.
PART_SIZE = 2
CHUNK_ROWS = 1 << 15


class Coded:
    """Vectors whose parts are codes into dictionaries: every distinct part is stored, and compared with a centroid, once."""

    def __init__(self, codes: np.ndarray, entries: np.ndarray, ends: np.ndarray):
        self.codes, self.entries, self.ends = codes, entries, ends
        self.spans = list(zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True))

    @classmethod
    def of(cls, vectors: np.ndarray) -> Coded:
        """Find the distinct parts of whole-number vectors."""
        codes, entries, end = [], [], 0
        vectors = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % PART_SIZE)))
        for start in range(0, vectors.shape[1], PART_SIZE):
            distinct, code = np.unique(vectors[:, start:start + PART_SIZE], axis=0, return_inverse=True)
            codes.append((code.ravel() + end).astype(np.int32))
            entries.append(distinct)
            end += len(distinct)
        return cls(np.array(codes), np.concatenate(entries), np.cumsum([len(x) for x in entries]))

    def packed(self) -> list[bytes]:
        return [self.codes.tobytes(), self.entries.tobytes(), self.ends.tobytes()]

    @classmethod
    def unpacked(cls, codes: bytes, entries: bytes, ends: bytes) -> Coded:
        bounds = np.frombuffer(ends, np.int64)
        return cls(np.frombuffer(codes, np.int32).reshape(len(bounds), -1), np.frombuffer(entries, np.int64).reshape(-1, PART_SIZE), bounds)

    def vectors(self, rows: np.ndarray) -> np.ndarray:
        """Some vectors in full."""
        return np.concatenate([self.entries[codes[rows]] for codes in self.codes], axis=1)

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector, the first of equals, and its squared distance."""
        partial = np.concatenate([((self.entries[a:b, None, :] - centroids[None, :, i * PART_SIZE:(i + 1) * PART_SIZE]) ** 2).sum(axis=2)
                                  for i, (a, b) in enumerate(self.spans)])
        distance = np.zeros((self.codes.shape[1], len(centroids)), np.int64)
        for codes in self.codes:
            distance += partial[codes]
        cluster = distance.argmin(axis=1)
        return cluster, distance[np.arange(len(cluster)), cluster]

    def sums(self, cluster: np.ndarray, n_clusters: int) -> np.ndarray:
        """The sum of each cluster's vectors, from how often each part occurs in it."""
        parts = []
        for codes, (a, b) in zip(self.codes, self.spans, strict=True):
            times = np.bincount(cluster * (b - a) + codes - a, minlength=n_clusters * (b - a)).reshape(n_clusters, -1)
            parts.append(times @ self.entries[a:b])
        return np.concatenate(parts, axis=1)


def whole_vectors(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold ``size`` finite components, and their components in whole steps."""
    right = pc.fill_null(pc.equal(pc.list_value_length(column), size), False)
    values = column.filter(right).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
    finite, kept = np.isfinite(values).all(axis=1), right.to_numpy(zero_copy_only=False).copy()
    kept[kept] = finite
    return kept, np.clip(np.floor(SCALE * values[finite]), -LARGEST, LARGEST).astype(np.int64)


def coded_chunks(vectors: DataFrame, id_column: str, vector_column: str, size: int) -> DataFrame:
    """The valid vectors in chunks with their own dictionaries, so memory stays bounded whatever values they hold."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, values, rows = [], [], 0

        def chunk() -> pa.RecordBatch:
            joined = pa.concat_arrays(ids)
            listed = pa.ListArray.from_arrays(pa.array([0, len(joined)], pa.int32()), joined)
            return pa.RecordBatch.from_arrays([listed, *(pa.array([x]) for x in Coded.of(np.concatenate(values)).packed())],
                                              names=["ids", "codes", "entries", "ends"])

        for batch in batches:
            kept, whole = whole_vectors(batch.column(1), size)
            ids.append(batch.column(0).filter(pa.array(kept)))
            values.append(whole)
            rows += len(whole)
            if rows >= CHUNK_ROWS:
                yield chunk()
                ids, values, rows = [], [], 0
        if rows:
            yield chunk()

    kind = vectors.schema[id_column].dataType.simpleString()
    return vectors.select(id_column, vector_column).mapInArrow(encode, f"ids array<{kind}>, codes binary, entries binary, ends binary")


def chunks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Coded]]:
    """The ids and coded vectors of each chunk."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.column(0).slice(i, 1).flatten(), Coded.unpacked(*(batch.column(j)[i].as_py() for j in (1, 2, 3)))


def first_centroids(chunks: DataFrame, n_clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest SHA-256 with the seed before them; equal ids go by their components."""

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, coded in chunks_of(batches):
            hashes = np.array([hashlib.sha256(f"{seed}:{x}".encode()).hexdigest() for x in ids.to_pylist()])
            least = hashes <= np.sort(hashes)[:n_clusters][-1]
            yield pa.RecordBatch.from_arrays([pa.array(hashes[least]), pa.array(coded.vectors(np.flatnonzero(least)).tolist(), pa.list_(pa.int64()))],
                                             names=["hash", "vector"])

    rows = chunks.mapInArrow(smallest, "hash string, vector array<long>").orderBy("hash", "vector").limit(n_clusters).collect()
    return np.array([r.vector for r in rows], np.int64) if rows else np.zeros((0, 0), np.int64)


def moved_centroids(chunks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's vectors' mean, rounded down; a centroid without vectors stays."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for _, coded in chunks_of(batches):
            cluster, _ = coded.nearest(centroids)
            n += np.bincount(cluster, minlength=len(centroids))
            sums += coded.sums(cluster, len(centroids))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(n), dtype=np.int32)), pa.array(n), pa.array(sums.tolist(), pa.list_(pa.int64()))],
                                         names=["cluster", "n", "sums"])

    exact = [F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(centroids.shape[1])]
    moved = centroids.copy()
    for cluster, n, *sums in chunks.mapInArrow(add_up, "cluster int, n long, sums array<long>").groupBy("cluster").agg(F.sum("n"), *exact).collect():
        if n:
            moved[cluster] = [int(x) // n for x in sums]
    return moved


def cluster_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", size: int = 64,
                    n_clusters: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Cluster vectors around centroids that move ``rounds`` times, in exact whole numbers.

    Returns the id, cluster, distance (squared, to the final centroid), cluster_inertia and inertia (distances
    summed over the cluster and over all), and centroid_sha256, the hash of the centroid's components.

    Components count in steps of 1/SCALE. Vectors are written once as codes into dictionaries of the distinct pairs of components; each
    round compares dictionary entries with the centroids and adds up distances by code. Only centroids pass through the driver.

    Null vectors, those of another size, and those with null or infinite components or NaN are left out. Components beyond LARGEST steps count as
    that many. Rows with one id, or none, are vectors of their own. With fewer vectors than ``n_clusters`` each starts a cluster;
    an empty table gives no rows. Sums too large for a long are null. Other columns are left out.
    """
    spark, kind = vectors.sparkSession, vectors.schema[id_column].dataType.simpleString()
    chunks = materialize(coded_chunks(vectors, id_column, vector_column, size), "coded_vectors")
    centroids = first_centroids(chunks, n_clusters, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(chunks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, coded in chunks_of(batches):
            cluster, distance = coded.nearest(centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], names=[id_column, "cluster", "distance"])

    assigned = materialize(chunks.mapInArrow(assign, f"{id_column} {kind}, cluster int, distance long"), "clusters")
    sums = {r.cluster: int(r.total) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    hashes = [hashlib.sha256(",".join(map(str, x)).encode()).hexdigest() for x in centroids[:, :size].tolist()]
    inertia = sum(sums.values())
    rows = [(i, *(x if x < 1 << 63 else None for x in (sums[i], inertia)), hashes[i]) for i in sums]
    figures = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(figures), "cluster").select(id_column, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
