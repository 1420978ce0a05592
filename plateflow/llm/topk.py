"""Exact top-k search by inner product, aggregated from sorted lists without random access.

For every dimension a block of vectors is a list sorted by value. The lists are read from the end that
favours the query, all to the same depth. What has been read gives each vector a lower and an upper
bound of its score; reading stops once no outsider's upper bound reaches the k-th lower bound, and only
the vectors still in question get their final score.

The value at depth d of a list is a level that every unread value lies beyond, so the bounds of all
queries and vectors of a block are two matrix products per depth.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateflow.session import fresh_dir

# Queries that go to every task at once (their whole numbers take about 0.5 KB each at 64 dimensions).
QUERY_BLOCK = 16_384
# Vectors whose lists are read together, and queries whose bounds are held at once.
VECTOR_ROWS, QUERY_ROWS = 4096, 256
DEPTHS = (0.5, 0.75, 0.9)
EXACT = 2.0 ** 53


def whole_numbers(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``floor(scale * x)`` of each component, for the vectors that are complete and finite."""
    value = F.col(vector)
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)))
    return vectors.where(value.isNotNull() & finite).select(
        F.col(key).alias("vec_id"), F.transform(value, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"))


def block_top(queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, names: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each query, the rows of a block that can be among its k best. Rows with the query's own key take no place."""
    k = min(k, len(rows))
    lists = np.sort(rows, axis=0)
    lowest, highest = lists[0], lists[-1]
    for first in range(0, len(queries), QUERY_ROWS):
        part = queries[first:first + QUERY_ROWS]
        up, down = np.maximum(part, 0), np.minimum(part, 0)
        own = ids[first:first + QUERY_ROWS, None] == names
        open_queries = np.arange(len(part))
        for depth in DEPTHS:
            read = int(depth * (len(rows) - 1))
            above, below = lists[len(rows) - 1 - read], lists[read]
            most = up[open_queries] @ np.maximum(rows, above).T + down[open_queries] @ np.minimum(rows, below).T
            least = (up[open_queries] @ np.where(rows >= above, rows, lowest).T
                     + down[open_queries] @ np.where(rows <= below, rows, highest).T)
            least[own[open_queries]] = -np.inf
            bar = np.partition(least, -k, axis=1)[:, -k]
            inside = (most >= bar[:, None]) & ~own[open_queries]
            # Few enough are left for their final scores to cost less than reading on.
            done = inside.sum(1) <= max(4 * k, len(rows) // 16)
            for q, who in zip(open_queries[done], inside[done]):
                yield first + int(q), np.flatnonzero(who)
            open_queries = open_queries[~done]
            if not len(open_queries):
                break
        for q in open_queries:  # the lists end here: every score is known
            yield first + int(q), np.flatnonzero(~own[q])


def scores(query: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products as exact whole numbers (plain Python numbers where 64 bits might not do)."""
    if np.abs(query).max(initial=0) * np.abs(rows).max(initial=0) * len(query) < EXACT:
        return (rows @ query).astype(np.int64)
    total = [sum(int(a) * int(b) for a, b in zip(query, row)) for row in rows]
    return np.array([min(max(t, -2 ** 63), 2 ** 63 - 1) for t in total], np.int64)


def exact_top_k(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256,
                key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both tables hold the ``key`` and ``vector`` columns; components count as ``floor(scale * x)``. A row
    with the query's own key is no candidate, and equal scores go to the smaller key. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; fewer than ``k`` rows if there are fewer
    candidates.

    Vectors that are null, hold a null or non-finite component, or have no key take no part. Vectors of
    different lengths are compared over the components both have. Rows that repeat an earlier key and
    vector count once; a key with several vectors keeps them all. Scores beyond 64 bits are held at the
    limit. Other columns are not read.

    Queries are taken in blocks of bounded size, each block in one pass over all vectors; the driver
    holds one block at a time.
    """
    rows = whole_numbers(vectors.where(F.col(key).isNotNull()), key, vector, scale)
    asked = whole_numbers(queries.where(F.col(key).isNotNull()), key, vector, scale).distinct()
    target = fresh_dir(spark, "top-k")
    blocks = -(-asked.count() // QUERY_BLOCK)
    # Rows that repeat a key and vector have the same mark; they are merged in each block and again at the end.
    rows = rows.withColumn("mark", F.xxhash64("v"))
    shape = "query_id long, vec_id long, score long, mark long"
    spark.createDataFrame([], shape).write.parquet(target)
    for block in range(blocks):
        table = asked.where(F.pmod(F.xxhash64("vec_id", "v"), F.lit(blocks)) == block).toArrow()
        ids = table["vec_id"].to_numpy()
        lists = table["v"].to_pylist()
        width = max(map(len, lists), default=0)
        wanted = np.array([x + [0.0] * (width - len(x)) for x in lists])

        def search(batches: Iterator[pa.RecordBatch], ids=ids, wanted=wanted, width=width) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, VECTOR_ROWS):
                    part = batch.slice(start, VECTOR_ROWS)
                    pairs = np.column_stack([part["vec_id"].to_numpy(), part["mark"].to_numpy()])
                    _, once = np.unique(pairs, axis=0, return_index=True)
                    names, marks = pairs[once].T
                    values = part["v"].take(pa.array(once)).to_pylist()
                    body = np.array([(x + [0.0] * (width - len(x)))[:width] for x in values])
                    found = []
                    for q, who in block_top(wanted, ids, body, names, k):
                        score = scores(wanted[q], body[who])
                        best = np.lexsort((names[who], -score))[:k]
                        found.append((np.full(len(best), ids[q]), names[who][best], score[best], marks[who][best]))
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*found)],
                                                     ["query_id", "vec_id", "score", "mark"])

        if len(ids):
            rows.mapInArrow(search, shape).write.mode("append").parquet(target)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (spark.read.schema(shape).parquet(target).distinct()
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
