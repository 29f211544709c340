"""Exact search for the vectors with the greatest inner products, with buckets of vectors of similar length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ebbtide.llm.storage import prepare_workers, stored

BUCKET_VECTORS = 4096
QUERY_BLOCK = 512
#: From this local cosine threshold on, lengths alone prune a bucket well; below it, the leading coordinates are tried.
LENGTH_COSINE = 0.9
_LEAD = 16
_EXACT = 2.0 ** 53
_BLOCK = "dim int, longest double, needed double, floors binary, ids binary, lengths binary, matrix binary"


def _blocks(size: int):
    """Pack sorted vectors of one task into blocks of one dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, dims, lengths = (batch.column(i).to_numpy() for i in (0, 1, 2))
            values, floors = batch.column(3), batch.column(4).to_numpy()
            needed = np.where(floors > 0, floors / np.maximum(lengths, 1e-300), -np.inf) * (1 - 1e-9)
            for dim in np.unique(dims):
                rows = np.flatnonzero(dims == dim)
                for at in range(0, len(rows), size):
                    own = rows[at:at + size]
                    matrix = values.take(pa.array(own)).flatten().to_numpy()
                    yield pa.record_batch({
                        "dim": pa.array([dim], pa.int32()), "longest": pa.array([lengths[own].max()]), "needed": pa.array([needed[own].min()]),
                        "floors": pa.array([floors[own].tobytes()], pa.binary()), "ids": pa.array([ids[own].tobytes()], pa.binary()),
                        "lengths": pa.array([lengths[own].tobytes()], pa.binary()), "matrix": pa.array([matrix.tobytes()], pa.binary())})

    return run


def best_products(queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, matrix: np.ndarray, ids: np.ndarray,
                  lengths: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query number, ids, products): for each query the k best of a bucket that reach its floor, ties to smaller ids.

    The floor over the lengths of the query and of the longest vector is the bucket's local cosine threshold. Above 1
    nothing can reach it. If it is high, only the longer vectors are multiplied; else a bound from the leading
    coordinates and the length of the rest picks the vectors to verify.
    """
    own = np.sqrt((queries * queries).sum(axis=1))
    top = lengths.max(initial=0) * (1 + 1e-9)
    possible = np.flatnonzero(own * top >= floor)
    exact = own.max(initial=0) * top < _EXACT
    rest = np.sqrt(np.maximum((matrix[:, _LEAD:] ** 2).sum(axis=1), 0))
    lead = queries[possible, :_LEAD] @ matrix[:, :_LEAD].T if matrix.shape[1] > _LEAD else None
    for row, i in enumerate(possible):
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = floor[i] / (own[i] * top)
        if cosine >= LENGTH_COSINE or lead is None:
            keep = lengths * own[i] * (1 + 1e-9) >= floor[i]
        else:
            own_rest = np.sqrt((queries[i, _LEAD:] ** 2).sum())
            bound = lead[row] + own_rest * rest
            keep = bound + 1e-9 * (np.abs(bound) + own[i] * lengths) >= floor[i]
        keep = np.flatnonzero(keep & (ids != query_ids[i]))
        if not len(keep):
            continue
        if exact:
            products = matrix[keep] @ queries[i]
        else:
            whole = [int(x) for x in queries[i]]
            limit = 2 ** 63 - 1
            products = np.array([max(-limit, min(limit, sum(int(a) * b for a, b in zip(v, whole)))) for v in matrix[keep]], object)
        if len(keep) > k and exact:
            least = np.partition(products, len(keep) - k)[len(keep) - k]
            chosen = products >= least
            keep, products = keep[chosen], products[chosen]
        order = np.lexsort((ids[keep], -products.astype(np.int64)))[:k]
        yield i, ids[keep[order]], products[order].astype(np.int64)


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                dim = row["dim"]
                read = lambda name, kind=np.float64: np.frombuffer(row[name], kind)
                query_ids = read("query_ids", np.int64)
                found = list(best_products(read("queries").reshape(-1, dim), query_ids, read("floors"), read("matrix").reshape(-1, dim),
                                           read("ids", np.int64), read("lengths"), k))
                yield pa.record_batch({
                    "query_id": pa.array(np.repeat(query_ids[[i for i, _, _ in found]], [len(v) for _, v, _ in found]) if found else [], pa.int64()),
                    "vec_id": pa.array(np.concatenate([v for _, v, _ in found]) if found else [], pa.int64()),
                    "score": pa.array(np.concatenate([s for _, _, s in found]) if found else [], pa.int64())})

    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the k vectors with the greatest inner products, exactly.

    Both tables have ``vec_id`` and ``vector`` (an array of whole numbers as doubles). A vector is no neighbour of its own
    id. Ties go to the smaller id; with fewer than k vectors all are returned. Nulls, vectors that hold nulls or
    non-finite numbers, and empty vectors take no part. Vectors of different dimension are not compared. A score beyond
    64 bits is returned as the greatest or least long.

    Vectors are sorted by length into buckets. The bucket of the longest gives every query a first score to beat; a
    query then visits only buckets whose longest vector could reach it. Products run as matrix blocks, a pair of
    blocks at a time.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)

    def usable(df: DataFrame) -> DataFrame:
        good = df.select("vec_id", F.col("vector").cast("array<double>").alias("vector")).where(
            "vec_id is not null and size(vector) > 0 and not exists(vector, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
        length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
        return good.select("vec_id", F.size("vector").alias("dim"), length.alias("length"), "vector", F.lit(float("-inf")).alias("floor"))

    def packed(rows: DataFrame, size: int, number: str) -> DataFrame:
        # Equal lengths are split by id, so a frequent vector fills several buckets.
        ordered = rows.repartitionByRange(F.desc("length"), "vec_id").sortWithinPartitions(F.desc("length"))
        return stored(ordered.mapInArrow(_blocks(size), _BLOCK).withColumn(number, F.monotonically_increasing_id()))

    buckets = packed(usable(vectors), BUCKET_VECTORS, "bucket")
    asked = stored(usable(queries.dropDuplicates(["vec_id"])))

    def visit(blocks: DataFrame, bounds: DataFrame) -> DataFrame:
        """Search every bucket of ``bounds`` that a block of queries needs. Only numbers of blocks are paired up."""
        pairs = blocks.select("block", "dim", "needed").join(bounds, "dim").where("longest >= needed").select("block", "bucket")
        rows = (pairs.join(blocks.select("block", "dim", F.col("ids").alias("query_ids"), F.col("matrix").alias("queries"), "floors"), "block")
                .join(buckets.select("bucket", "ids", "lengths", "matrix"), "bucket"))
        return (rows.select("dim", "query_ids", "queries", "floors", "ids", "lengths", "matrix")
                .mapInArrow(_search(k), "query_id long, vec_id long, score long"))

    longest = buckets.groupBy("dim").agg(F.max("longest").alias("longest"), F.max_by("bucket", "longest").alias("bucket"))
    first = _best(visit(packed(asked, QUERY_BLOCK, "block"), longest), k).where(F.col("rank") == k)
    floors = first.select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("known"))
    raised = asked.join(floors, "vec_id", "left").select("vec_id", "dim", "length", "vector", F.coalesce("known", "floor").alias("floor"))
    found = visit(packed(raised, QUERY_BLOCK, "block"), buckets.select("dim", "bucket", "longest"))
    return _best(found, k).select("query_id", "rank", "vec_id", "score")
