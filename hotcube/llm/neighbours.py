"""Nearest neighbours of vectors through learned partitions.

The neighbour graph of a bounded sample is cut into balanced parts, and a small
classifier learns to tell a vector's part from the vector. Every vector is stored
under its most probable part; a query is sent to as many of its most probable parts
as its neighbours are likely to be in, and compared there with every vector, exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hotcube.session import stored
from hotcube.sources.tables import read_table

#: Vectors in a partition, as long as that makes no more partitions than can be learned at once.
PART_ROWS, MOST_PARTS = 1000, 128
#: Vectors of each partition, on average, that the partitions are learned from.
SAMPLE = 300
#: How sure the classifier must be that a neighbour is in the partitions a query is sent to.
SURE = 0.95
#: Vectors, and queries, compared in one task.
BLOCK = 20_000


def _graph(x: np.ndarray, k: int = 10) -> np.ndarray:
    """Neighbours (rows) of each vector among the others."""
    k = min(k, len(x) - 1)
    found = []  # of copies: a view would keep a row's order of all vectors
    norms = (x * x).sum(1)
    # So many distances at a time that they take some 16 MB, however many vectors there are.
    rows = max(1, (1 << 21) // max(1, len(x)))
    for i in range(0, len(x), rows):
        d = norms - 2 * x[i : i + rows] @ x.T
        d[np.arange(len(d)), np.arange(i, i + len(d))] = np.inf
        found.append(np.argpartition(d, k - 1, axis=1)[:, :k].copy() if k else np.zeros((len(d), 0), int))
    return np.concatenate(found)


def _balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """Parts of about equal size that cut few edges of the neighbour graph.

    Starts from halves along the widest direction, then moves vectors to the part
    most of their neighbours are in, as long as it has room.
    """
    part = np.zeros(len(x), int)
    count = 1
    while count < parts:
        for p in range(count):
            mine = np.flatnonzero(part == p)
            centred = x[mine] - x[mine].mean(0)
            axis = np.linalg.svd(centred, full_matrices=False)[2][0]
            order = mine[np.argsort(centred @ axis, kind="stable")]
            part[order[len(order) // 2 :]] = p + count
        count *= 2
    room = math.ceil(1.1 * len(x) / count)
    size = np.bincount(part, minlength=count)
    for _ in range(8):
        for i in rng.permutation(len(x)):
            votes = np.bincount(part[graph[i]], minlength=count)
            votes[(size >= room) & (np.arange(count) != part[i])] = -1
            best = int(np.argmax(votes))
            if votes[best] > votes[part[i]]:
                size[part[i]] -= 1
                size[best] += 1
                part[i] = best
    return part


class Router:
    """Softmax network with one hidden layer: where a vector and its neighbours are likely to be."""

    def __init__(self, x: np.ndarray, graph: np.ndarray, part: np.ndarray, rng: np.random.Generator, hidden: int = 64, passes: int = 40):
        self.mean, self.scale = x.mean(0), x.std() + 1e-12
        z, parts = self._scaled(x), part.max() + 1
        w = [rng.normal(0, s, shape) for s, shape in ((z.shape[1] ** -0.5, (z.shape[1], hidden)), (hidden**-0.5, (hidden, parts)))]
        self.w = [w[0], np.zeros(hidden), w[1], np.zeros(parts)]
        # Parts of each vector and its neighbours: the classifier learns how they are spread.
        around = np.concatenate([part[:, None], part[graph]], axis=1)
        m, v, t = [0.0] * 4, [0.0] * 4, 0
        for _ in range(passes):
            order = rng.permutation(len(z))
            for i in range(0, len(z), 256):
                rows = order[i : i + 256]
                h = np.maximum(z[rows] @ self.w[0] + self.w[1], 0)
                p = self._softmax(h @ self.w[2] + self.w[3])
                cells = around[rows] + parts * np.arange(len(rows))[:, None]
                spread = np.bincount(cells.ravel(), minlength=p.size).reshape(p.shape) / around.shape[1]
                p = (p - spread) / len(rows)
                back = (p @ self.w[2].T) * (h > 0)
                t += 1
                for j, g in enumerate((z[rows].T @ back, back.sum(0), h.T @ p, p.sum(0))):
                    m[j], v[j] = 0.9 * m[j] + 0.1 * g, 0.999 * v[j] + 0.001 * g * g
                    self.w[j] -= 0.005 * (m[j] / (1 - 0.9**t)) / (np.sqrt(v[j] / (1 - 0.999**t)) + 1e-8)

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) / self.scale

    @staticmethod
    def _softmax(x: np.ndarray) -> np.ndarray:
        e = np.exp(x - x.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    def parts(self, x: np.ndarray, sure: float) -> tuple[np.ndarray, np.ndarray]:
        """All parts for each vector, most probable first, and how many of them make up a probability of ``sure``."""
        h = np.maximum(self._scaled(x) @ self.w[0] + self.w[1], 0)
        p = self._softmax(h @ self.w[2] + self.w[3])
        order = np.argsort(-p, axis=1, kind="stable")
        reached = np.cumsum(np.take_along_axis(p, order, 1), axis=1)
        return order, np.minimum((reached < sure).sum(1) + 1, p.shape[1])


def part_count(rows: int) -> int:
    """Partitions for a table of so many vectors: a power of two from 16 to ``MOST_PARTS``."""
    return min(MOST_PARTS, 1 << max(4, math.ceil(math.log2(max(1, rows) / PART_ROWS))))


def _matrix(col) -> np.ndarray:
    return np.stack(col.to_numpy()).astype(np.float64)


def nearest_neighbours(
    vectors: DataFrame, is_query, k: int = 10, parts: int | None = None, sure: float = SURE, block: int = BLOCK
) -> DataFrame:
    """The ``k`` nearest found of each query: ``(query_id, rank, vec_id, score)``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on it.
    ``score`` is the Euclidean distance in double precision, ties go to the smaller
    ``vec_id``, and a query is not its own neighbour. Vectors that are NULL, zero,
    hold a NULL or non-finite value, or differ in length from most, take no part.
    A repeated ``vec_id`` counts once. A query whose parts hold fewer than ``k`` others
    is sent to all parts. Other columns are ignored; no vectors give no rows.

    ``parts`` is the number of partitions, by default as the table's size asks for. A higher
    ``sure`` finds more of the true neighbours and compares more vectors; 1 compares all.
    A task compares at most about ``block`` queries with as many vectors.
    """
    x = F.col("embedding").cast("array<double>")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    rows = vectors.where(sound & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), x.alias("embedding"), F.coalesce(is_query, F.lit(False)).alias("query")
    )
    rows = stored(rows.dropDuplicates(["vec_id"]))
    sizes = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("embedding") == sizes.n)
    parts = parts or part_count(sizes["count"])
    share = min(1.0, SAMPLE * parts / sizes["count"])
    drawn = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_003)) / 1_000_003 <= share).select("vec_id", "embedding")
    drawn = drawn.toPandas().sort_values("vec_id")
    router = None
    if len(drawn) >= 20 * parts:
        rng = np.random.default_rng(0)
        known = np.unique(_matrix(drawn.embedding), axis=0)
        if len(known) >= 20 * parts:
            graph = _graph(known)
            router = Router(known, graph, _balanced_parts(known, graph, parts, rng), rng)

    def route(batches):
        for batch in batches:
            n = len(batch)
            if not n:
                continue
            flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False)
            found, near = router.parts(flat.reshape(n, -1), sure) if router else (np.zeros((n, 1), int), np.ones(n, int))
            order = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * found.shape[1], pa.array(found.ravel(), pa.int32()))
            yield batch.append_column("parts", order).append_column("near", pa.array(near, pa.int32()))

    routed = rows.mapInArrow(route, "vec_id long, embedding array<double>, query boolean, parts array<int>, near int")
    routed = stored(routed)
    part = F.col("parts")[0]
    held = {r.part: r["count"] for r in routed.groupBy(part.alias("part")).count().collect()}
    # A crowded part is dealt to as many tasks as it fills, and so are the queries sent to it.
    blocks = F.create_map(*(F.lit(v) for p, n in held.items() for v in (p, math.ceil(n / block))))
    turns = math.ceil(routed.where("query").count() / block)
    turn = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(turns, 1) - 1).cast("long")))
    stock = routed.select(part.alias("part"), F.pmod(F.xxhash64("vec_id"), blocks[part]).alias("block"), turn.alias("turn"), "vec_id", "embedding")

    counts = F.create_map(*(F.lit(v) for p, n in held.items() for v in (p, n)))
    near = F.slice("parts", F.lit(1), F.col("near"))
    reached = F.aggregate(near, F.lit(0).cast("long"), lambda s, p: s + F.coalesce(counts[p], F.lit(0)))
    asked = routed.where("query").select(
        F.col("vec_id").alias("query_id"),
        "embedding",
        F.pmod(F.xxhash64("vec_id"), F.lit(max(turns, 1))).alias("turn"),
        F.explode(F.when(reached > k, near).otherwise(F.col("parts"))).alias("part"),
    )
    asked = asked.where(blocks[F.col("part")].isNotNull())
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks[F.col("part")].cast("long") - 1)))

    def search(queries: pd.DataFrame, stock: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(stock):
            stock = stock.sort_values("vec_id")
            ids, x = stock.vec_id.to_numpy(), _matrix(stock.embedding)
            for query, q in zip(queries.query_id, queries.embedding):
                d = np.sqrt(((x - np.asarray(q, np.float64)) ** 2).sum(1))
                d[ids == query] = np.inf
                best = np.argsort(d, kind="stable")[: k + 1]
                out += [(query, i, s) for i, s in zip(ids[best], d[best]) if i != query][:k]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    found = (
        asked.groupBy("part", "block", "turn")
        .cogroup(stock.groupBy("part", "block", "turn"))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all embeddings."""
    return nearest_neighbours(read_table(spark, tables, "embeddings"), F.col("vec_id") % 100 == 0)
