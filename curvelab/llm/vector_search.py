"""Exact nearest vectors by inner product, without sorting all scores.

Every vector is scored against every query of a block.  Histograms of the
scores, summed over the cluster, show which interval holds a query's k-th best
score; the next pass divides that interval again, until it is a single value.
A last pass keeps what reaches it, and ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curvelab.session import scratch_path

#: Queries scored in one pass; the driver and each task hold this many vectors.
QUERY_BLOCK = 4096
BINS = 2048
_ROWS = 512


def usable_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``v`` of the rows that have both and whose components are all
    finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    v = F.col(vector_col).cast("array<double>")
    return vectors.select(F.col(id_col).cast("bigint").alias("id"), v.alias("v")).where(
        F.col("id").isNotNull() & F.coalesce(F.size("v") > 0, F.lit(False)) & F.coalesce(F.forall("v", finite), F.lit(False))
    )


class Queries:
    """Queries of one block with the interval that holds their k-th score."""

    def __init__(self, rows: list, scale: int, k: int, reach: float):
        self.k, self.scale = k, scale
        self.ids = np.array([r.id for r in rows], np.int64)
        vectors = [np.floor(np.array(r.v) * scale) for r in rows]
        sizes = np.array([len(v) for v in vectors])
        self.groups = {int(n): (at := np.flatnonzero(sizes == n), np.stack([vectors[i] for i in at])) for n in np.unique(sizes)}
        bound = np.array([np.sqrt((v * v).sum()) for v in vectors]) * reach
        self.low = -np.ceil(bound).astype(np.int64) - 1
        self.width = max(1, int(-(-(1 - 2 * self.low.min()) // BINS)))

    def scores(self, batches: Iterator[pa.RecordBatch]):
        """(positions of queries, ids of vectors, scores) piece by piece."""
        for batch in batches:
            lists = batch["v"]
            edge = lists.offsets.to_numpy().astype(np.int64)
            flat = np.floor(lists.values.to_numpy() * self.scale)
            ids, sizes = batch["id"].to_numpy(), np.diff(edge)
            for size, (at, queries) in self.groups.items():
                rows = np.flatnonzero(sizes == size)
                for piece in np.array_split(rows, -(-len(rows) // _ROWS)) if len(rows) else []:
                    x = flat[edge[piece][:, None] + np.arange(size)]
                    if size * np.abs(x).max() * np.abs(queries).max() < 2**53:
                        score = (x @ queries.T).astype(np.int64)
                    else:
                        score = x.astype(np.int64) @ queries.astype(np.int64).T
                    own = ids[piece][:, None] == self.ids[at][None]
                    yield at, ids[piece], np.where(own, np.iinfo(np.int64).min, score)

    def histogram(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """``query``, ``bin`` and ``n``; only bins that can matter: below the
        k-th best score of any piece, the k-th best of all cannot lie."""
        count = np.zeros((len(self.ids), BINS + 1), np.int64)
        floor = self.low.copy()
        for at, _, score in self.scores(batches):
            if len(score) >= self.k:
                floor[at] = np.maximum(floor[at], np.partition(score, -self.k, axis=0)[-self.k])
            row, query = np.nonzero(score >= floor[at][None])
            bin_ = np.minimum((score[row, query] - self.low[at[query]]) // self.width, BINS)
            np.add.at(count, (at[query], bin_), 1)
        above = np.cumsum(count[:, ::-1], axis=1)[:, ::-1] - count
        query, bin_ = np.nonzero((count > 0) & (above < self.k))
        yield pa.record_batch([pa.array(query.astype(np.int32)), pa.array(bin_.astype(np.int32)), pa.array(count[query, bin_])], names=["query", "bin", "n"])

    def best(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What reaches the k-th score; of ties in a piece the k smallest ids."""
        for at, ids, score in self.scores(batches):
            row, query = np.nonzero(score >= self.low[at][None])
            order = np.lexsort((ids[row], -score[row, query], query))
            row, query = row[order], query[order]
            place = np.arange(len(query)) - np.searchsorted(query, query, "left")
            row, query = row[place < self.k], query[place < self.k]
            yield pa.record_batch([pa.array(self.ids[at[query]]), pa.array(ids[row]), pa.array(score[row, query])], names=["query_id", "vec_id", "score"])


def top_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest score for each query.

    Both tables hold ``id`` and ``v`` (see :func:`usable_vectors`).  The score
    is the inner product of the components times ``scale``, rounded down.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; all other
    rows if there are fewer than ``k``.  Rows with the id of a query are not
    among its results, repeated rows each take a rank, vectors of another
    length are not compared, and a query id that repeats is asked once.

    Queries and results are written below the checkpoint folder, one part per
    block of queries, so the driver holds the vectors of one block at a time.
    """
    spark = vectors.sparkSession
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + F.floor(x * scale).cast("double") * F.floor(x * scale)))
    reach = vectors.agg(F.max(length)).first()[0] or 0.0
    asked_at, found_at = scratch_path(spark, "queries"), scratch_path(spark, "best_vectors")
    blocks = max(1, -(-queries.select("id").distinct().count() // (query_block * 3 // 4)))
    queries = queries.groupBy("id").agg(F.min("v").alias("v")).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    queries.repartition("block").write.partitionBy("block").parquet(asked_at)
    result = "query_id bigint, vec_id bigint, score bigint"
    spark.createDataFrame([], result).write.parquet(f"{found_at}/block=-1")
    for block in range(blocks):
        rows = spark.read.schema("id bigint, v array<double>, block bigint").parquet(asked_at).where(F.col("block") == block).orderBy("id").collect()
        if rows:
            _search(vectors, Queries(rows, scale, k, reach)).write.parquet(f"{found_at}/block={block}")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    found = spark.read.schema(result).parquet(found_at)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(vectors: DataFrame, asked: Queries) -> DataFrame:
    """Narrow the interval of every query's k-th score to one value, and find
    what reaches it."""
    while True:
        order = Window.partitionBy("query").orderBy(F.col("bin").desc())
        counts = vectors.mapInArrow(asked.histogram, "query int, bin int, n bigint").groupBy("query", "bin").agg(F.sum("n").alias("n"))
        reached = counts.withColumn("above", F.sum("n").over(order) - F.col("n")).where(F.col("above") < asked.k)
        for r in reached.groupBy("query").agg(F.min("bin").alias("bin")).collect():
            # scores above the interval lie in the last bin and stay there
            asked.low[r.query] += min(r.bin, BINS - 1) * asked.width
        if asked.width == 1:
            return vectors.mapInArrow(asked.best, "query_id bigint, vec_id bigint, score bigint")
        asked.width = -(-asked.width // BINS)
