"""Group vectors around centroids, rescanning only vectors whose nearest centroid may have changed.

A vector stays with its centroid as long as the distance to the second nearest is larger.  Each
cluster keeps its vectors in a heap ordered by that gap.  When centroids move, a gap can shrink by the
cluster's own move and the largest move of another at most; the cluster adds these up as its drift, and a
gap is stored with the drift at that time added.  So a round pops only vectors whose stored gap
the drift has reached, measures their distances to all centroids exactly, and puts them back.

Vectors are stored once in blocks, bucketed by block.  The heaps of a block are rewritten in
each round, bucketed alike, so vectors never move between machines.  A round returns
one sum for each centroid and component.
"""

from __future__ import annotations

import hashlib
import heapq
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.llm.text import slices
from forumlens.sources.sinks import fresh_dir, write_new

BLOCK_ROWS = 2048
LARGEST = 2**27  # components beyond this count as this, so that squared distances fit 64 bits
HEAPS = "block bigint, gaps binary, members binary, sizes binary, moved array<bigint>"


class Bounds:
    """The centroids of one round and how far each cluster's gaps have shrunk so far."""

    def __init__(self, centroids: np.ndarray):
        self.centroids, self.drift = centroids, np.zeros(len(centroids))

    def moved_to(self, centroids: np.ndarray) -> Bounds:
        moves = np.sqrt(((centroids - self.centroids) ** 2).sum(axis=1).astype(float)) * (1 + 1e-9)
        order = np.argsort(moves)
        others = np.full(len(moves), moves[order[-1]])
        others[order[-1]] = moves[order[-2]] if len(moves) > 1 else 0.0
        after = Bounds(centroids)
        after.drift = self.drift + moves + others
        return after

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector, the lowest number among equals, and the gap to the second."""
        squared = (vectors ** 2).sum(axis=1)[:, None] - 2 * (vectors @ self.centroids.T) + (self.centroids ** 2).sum(axis=1)
        first = squared.argmin(axis=1)
        if len(self.centroids) == 1:
            return first, np.full(len(vectors), np.inf)
        least, second = np.sqrt(np.partition(squared, 1, axis=1)[:, :2].astype(float)).T
        return first, second - least - 1e-9 * (1 + second + least)  # never more than the true gap


def reassign(vectors: np.ndarray, heaps: list[list[tuple[float, int]]] | None, bounds: Bounds):
    """The heaps of a block after a round, and ``(member, old cluster, new cluster)`` of the rescanned (old -1 at first)."""
    if heaps is None:
        heaps = [[] for _ in bounds.centroids]
        expired = [(member, -1) for member in range(len(vectors))]
    else:
        expired = []
        for cluster, (heap, drift) in enumerate(zip(heaps, bounds.drift.tolist())):
            while heap and heap[0][0] <= drift:
                expired.append((heapq.heappop(heap)[1], cluster))
    if not expired:
        return heaps, np.empty((0, 3), dtype=np.int64)
    members, before = np.array(expired).T
    after, gaps = bounds.nearest(vectors[members])
    for member, cluster, stored in zip(members.tolist(), after.tolist(), (gaps + bounds.drift[after]).tolist()):
        heapq.heappush(heaps[cluster], (stored, member))
    return heaps, np.column_stack([members, before, after])


def _blocks(components: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in slices(batches, BLOCK_ROWS):
            values = batch.column("values").flatten().to_numpy().astype("<i4").reshape(-1, components)
            ids = pa.ListArray.from_arrays([0, batch.num_rows], batch.column("vec_id"))
            yield pa.RecordBatch.from_arrays([pa.array([block]), ids, pa.array([values.tobytes()])], ["block", "ids", "vectors"])
            block += 1
    return pack


def _vectors(row: dict, components: int) -> np.ndarray:
    return np.frombuffer(row["vectors"], dtype="<i4").reshape(-1, components).astype(np.int64)


def _read_heaps(row: dict) -> list[list[tuple[float, int]]] | None:
    if row.get("sizes") is None:
        return None
    entries = list(zip(np.frombuffer(row["gaps"]).tolist(), np.frombuffer(row["members"], dtype=np.int32).tolist()))
    ends = np.cumsum(np.frombuffer(row["sizes"], dtype=np.int32)).tolist()
    return [entries[start:end] for start, end in zip([0, *ends], ends)]  # a stored heap is still one


def _round(bounds: Bounds, components: int):
    """Heaps after a round; the last row of each task holds what all its moved vectors change in the sums and counts."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moved = np.zeros((len(bounds.centroids), components + 1), dtype=np.int64)
        last = None
        for batch in slices(batches, 1):
            if last is not None:
                yield pa.RecordBatch.from_pylist([last], schema)
            row = batch.to_pylist()[0]
            vectors = _vectors(row, components)
            heaps, changes = reassign(vectors, _read_heaps(row), bounds)
            members, before, after = changes[changes[:, 1] != changes[:, 2]].T
            counted = np.column_stack([vectors[members], np.ones(len(members), dtype=np.int64)])
            np.add.at(moved, after, counted)
            np.subtract.at(moved, before[before >= 0], counted[before >= 0])
            gaps, kept = zip(*[entry for heap in heaps for entry in heap])
            last = {"block": row["block"], "gaps": np.array(gaps).tobytes(), "members": np.array(kept, dtype=np.int32).tobytes(),
                    "sizes": np.array([len(heap) for heap in heaps], dtype=np.int32).tobytes(), "moved": None}
        if last is not None:
            yield pa.RecordBatch.from_pylist([last | {"moved": moved.ravel().tolist()}], schema)

    schema = pa.schema([("block", pa.int64()), ("gaps", pa.binary()), ("members", pa.binary()), ("sizes", pa.binary()),
                        ("moved", pa.list_(pa.int64()))])
    return step


def _members(bounds: Bounds, components: int):
    """Id, cluster and squared distance of every vector after a last round."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            row = batch.select(["vectors", "gaps", "members", "sizes"]).to_pylist()[0]
            vectors = _vectors(row, components)
            heaps, _ = reassign(vectors, _read_heaps(row), bounds)
            cluster = np.empty(len(vectors), dtype=np.int32)
            for number, heap in enumerate(heaps):
                cluster[[member for _, member in heap]] = number
            distance = ((vectors - bounds.centroids[cluster]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("ids").flatten(), pa.array(cluster), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])
    return assign


class _Bucketed:
    """Tables bucketed by block for the time of one run; their files stay in the shared folder."""

    def __init__(self, spark: SparkSession):
        self._spark, self._names = spark, []
        self._buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def store(self, df: DataFrame, label: str) -> DataFrame:
        name = f"{label}_{uuid.uuid4().hex}"
        df.write.bucketBy(self._buckets, "block").option("path", fresh_dir(self._spark, label)).saveAsTable(name)
        self._names.append(name)
        return self._spark.table(name)

    def spread(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._buckets, "block")

    def forget(self) -> None:
        for name in self._names:
            self._spark.sql(f"DROP TABLE {name}")


def whole_components(vectors: DataFrame, components: int, scale: int) -> DataFrame:
    """``vec_id, values``: floor(scale * x) of each component x, for vectors of that many finite components."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v.cast("double")) & (F.abs(v.cast("double")) < float("inf")))
    kept = vectors.where((F.size("embedding") == components) & F.coalesce(finite, F.lit(False)))
    return kept.select("vec_id", F.transform(x, lambda v: F.floor(
        F.greatest(F.least(v * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int")).alias("values"))


def first_centroids(values: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids hash lowest, so the same on every run."""
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([r["values"] for r in values.orderBy(hashed, "values").limit(clusters).select("values").collect()], dtype=np.int64)


def cluster(vectors: DataFrame, clusters: int = 40, rounds: int = 5, components: int = 64, scale: int = 256, seed: int = 2) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of every vector that takes part.

    Vectors that are null, hold a null, NaN or infinite component, or have another number of components get
    no row.  Ids may be null or repeated; each row is a vector of its own.  With fewer vectors than
    ``clusters``, each starts a cluster.  Centroids are rounded down to whole numbers after each round, and
    one without vectors stays where it is.  Other columns are ignored; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    values = whole_components(vectors, components, scale)
    start = first_centroids(values, clusters, seed)
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, cluster int, distance bigint"
    if not len(start):
        empty = spark.createDataFrame([], schema)
        return empty.select("*", *[F.lit(None).cast(t).alias(c) for c, t in
                                   (("cluster_inertia", "bigint"), ("inertia", "bigint"), ("centroid_sha256", "string"))])
    tables = _Bucketed(spark)
    try:
        packed = values.mapInArrow(_blocks(components), f"block bigint, ids array<{id_type}>, vectors binary")
        blocks = tables.store(tables.spread(packed), "vector_blocks")
        bounds, heaps = Bounds(start), None
        totals = [0] * (len(start) * (components + 1))
        for _ in range(rounds):
            rows = blocks if heaps is None else blocks.join(heaps.drop("moved"), "block")
            heaps = tables.store(rows.drop("ids").mapInArrow(_round(bounds, components), HEAPS), "vector_heaps")
            # One number for each centroid and component.
            changes = (heaps.where("moved is not null").select(F.posexplode("moved"))
                       .groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("change")))
            for change in changes.collect():
                totals[change.pos] += int(change.change)
            sums = [totals[at:at + components + 1] for at in range(0, len(totals), components + 1)]
            bounds = bounds.moved_to(np.array([[s // count for s in total] if count else old.tolist()
                                               for (*total, count), old in zip(sums, bounds.centroids)], dtype=np.int64))
        rows = blocks.join(heaps.drop("moved"), "block") if heaps is not None else blocks.select(
            "*", *[F.lit(None).cast("binary").alias(c) for c in ("gaps", "members", "sizes")])
        members = write_new(rows.mapInArrow(_members(bounds, components), schema), fresh_dir(spark, "clusters"))
    finally:
        tables.forget()
    digests = spark.createDataFrame([(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
                                     for i, c in enumerate(bounds.centroids.tolist())], "cluster int, centroid_sha256 string")
    # One row for each cluster.
    facts = (members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
             .withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0)))).join(digests, "cluster"))
    return members.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
