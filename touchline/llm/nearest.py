"""Exact top-k search by inner product, as a Voronoi join of queries and data.

One more coordinate gives all data vectors the same length, which turns the highest inner
product into the smallest distance. Both sides then go to their nearest pivot. Small
summaries of these cells bound how far the k-th neighbour of any query in a cell can lie,
and a data vector travels only to those groups of queries that it may serve. Groups and
slices of data are solved apart, and the best of each are merged.

Vectors that are null, hold a null or a non-finite number, or differ in length from most
others take no part, nor do rows without an id. A query never finds rows with its own id.
Repeated data rows each count; repeated queries are answered once. Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.sampling import stored

PIVOTS = 64
GROUP_QUERIES = 2048
SLICE_ROWS = 32_768


def usable_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows that can take part, as `id` (long) and `vector` (doubles)."""
    fine = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    fine = rows.where(F.col(key).isNotNull() & fine & (F.size(vector) > 0))
    fine = fine.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    usual = fine.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return fine.where(F.size("vector") == (usual.n if usual else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _distances(vectors: np.ndarray, pivots: np.ndarray, radius: float, is_data: bool) -> np.ndarray:
    """Distances to the pivots after the extra coordinate, which is 0 for queries."""
    own = (vectors**2).sum(axis=1)[:, None]
    lift = np.sqrt(np.maximum(0, radius**2 - (pivots**2).sum(axis=1)))
    extra = np.sqrt(np.maximum(0, radius**2 - own)) if is_data else np.zeros_like(own)
    return np.sqrt(np.maximum(0, own + extra**2 + radius**2 - 2 * (vectors @ pivots.T + extra * lift)))


def _cells(rows: DataFrame, pivots: np.ndarray, radius: float, is_data: bool) -> DataFrame:
    """Each row's nearest pivot (`cell`) and its distance."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                away = _distances(_matrix(batch.column("vector")), pivots, radius, is_data)
                yield pa.record_batch({"id": batch.column("id"), "cell": away.argmin(axis=1), "away": away.min(axis=1)})

    return rows.mapInArrow(run, "id long, cell long, away double")


def group_cells(sizes: np.ndarray, between: np.ndarray, limit: int) -> list[tuple[np.ndarray, int]]:
    """Neighbouring query cells together, up to `limit` queries, and the number of blocks a larger cell needs."""
    groups, free = [], [i for i in np.argsort(-sizes).tolist() if sizes[i]]
    while free:
        first, total, members = free[0], 0, []
        for i in sorted(free, key=lambda i: between[first, i]):
            if members and total + sizes[i] > limit:
                break
            members.append(i)
            total += int(sizes[i])
        free = [i for i in free if i not in members]
        groups.append((np.array(members), -(-total // limit)))
    return groups


def _best(queries: pa.Table, data: pa.Table, k: int) -> pa.Table:
    """The k best of `data` for each query; ties to the smaller id."""
    schema = pa.schema([("query", pa.int64()), ("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])
    if not queries.num_rows or not data.num_rows:
        return schema.empty_table()
    data = data.sort_by("id")
    ids, vectors = data["id"].to_numpy(), _matrix(data["vector"].combine_chunks())
    own, asked = queries["id"].to_numpy(), _matrix(queries["vector"].combine_chunks())
    found = []
    for at in range(0, len(own), 128):
        scores = asked[at : at + 128] @ vectors.T
        scores[own[at : at + 128, None] == ids] = -np.inf
        least = np.partition(scores, -min(k, ids.size), axis=1)[:, -min(k, ids.size)]
        for row, low in enumerate(least):
            near = np.flatnonzero((scores[row] >= low) & (scores[row] > -np.inf))
            near = near[np.argsort(-scores[row, near], kind="stable")[:k]]
            found.append((np.full(near.size, at + row), near, scores[row, near]))
    row, near, score = map(np.concatenate, zip(*found, strict=True))
    return pa.table([queries["query"].to_numpy()[row], own[row], ids[near], score], schema=schema)


def top_k(data: DataFrame, queries: DataFrame, k: int, key: str = "id", vector: str = "vector") -> DataFrame:
    """The `k` data rows with the highest inner product for each query: `query_id`, `rank` (from 1), `id`, `score`."""
    data = stored(usable_vectors(data, key, vector), "vectors")
    queries = usable_vectors(queries, key, vector).dropDuplicates(["id", "vector"]).withColumn("query", F.xxhash64("id", "vector"))
    queries = stored(queries, "queries")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    n, longest = data.agg(F.count("*"), F.max(length)).first()
    chosen = data.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("vector").collect()
    if not chosen or queries.isEmpty():
        return data.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    pivots, radius = np.unique(np.array([r.vector for r in chosen]), axis=0), longest * (1 + 1e-9)
    between = _distances(pivots, pivots, radius, is_data=True)

    closest = Window.partitionBy("cell").orderBy("away")
    near = _cells(data, pivots, radius, True).withColumn("place", F.row_number().over(closest)).where(F.col("place") <= k + 1)
    near = np.array([(r.cell, r.away) for r in near.select("cell", "away").collect()])
    asked = stored(_cells(queries.select("id", "vector"), pivots, radius, False), "query-cells")
    sizes, reach = np.zeros(len(pivots), np.int64), np.zeros(len(pivots))
    for cell, count, away in asked.groupBy("cell").agg(F.count("*"), F.max("away")).collect():
        sizes[cell], reach[cell] = count, away
    # A query's own row may be among the nearest, hence one more than k.
    to_query_pivot = between[:, near[:, 0].astype(int)] + near[:, 1]
    bound = np.sort(to_query_pivot, axis=1)[:, k] if len(near) > k else np.full(len(pivots), np.inf)
    limit = (2 * reach + bound) * (1 + 1e-6) + 1e-6 * radius  # farthest from the pivot that any needed vector lies

    groups = group_cells(sizes, between, GROUP_QUERIES)
    slices = -(-n // SLICE_ROWS)
    first_block = np.cumsum([0] + [blocks for _, blocks in groups])

    def send_data(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                needed = _distances(_matrix(batch.column("vector")), pivots, radius, True) <= limit
                part = np.random.default_rng(batch.num_rows).integers(slices, size=batch.num_rows)
                for number, (members, blocks) in enumerate(groups):
                    rows = np.flatnonzero(needed[:, members].any(axis=1))
                    some = batch.take(pa.array(rows))
                    for block in range(first_block[number], first_block[number] + blocks):
                        yield pa.record_batch({"block": np.full(rows.size, block), "slice": part[rows], "id": some.column("id"), "vector": some.column("vector")})

    def send_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group_of = np.zeros(len(pivots), np.int64)
        for number, (members, _) in enumerate(groups):
            group_of[members] = number
        for batch in batches:
            if batch.num_rows:
                cell = _distances(_matrix(batch.column("vector")), pivots, radius, False).argmin(axis=1)
                blocks = np.array([blocks for _, blocks in groups])[group_of[cell]]
                block = first_block[group_of[cell]] + batch.column("query").to_numpy() % blocks
                for part in range(slices):
                    yield pa.record_batch({"block": block, "slice": np.full(block.size, part), "query": batch.column("query"), "id": batch.column("id"), "vector": batch.column("vector")})

    sent = data.mapInArrow(send_data, "block long, slice long, id long, vector array<double>").groupBy("block", "slice")
    asking = queries.select("query", "id", "vector").mapInArrow(send_queries, "block long, slice long, query long, id long, vector array<double>")
    found = asking.groupBy("block", "slice").cogroup(sent).applyInArrow(lambda q, d: _best(q, d, k), "query long, query_id long, id long, score double")
    order = Window.partitionBy("query", "query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the highest inner product of their components in 1/256ths."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    fine = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    data = rows.select("vec_id", F.when(fine, whole).alias("vector"))
    found = top_k(data, data.where(F.col("vec_id") % 50 == 0), 5, "vec_id")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))
