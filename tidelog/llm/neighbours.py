"""Nearest vectors by largest inner product, with cross-polytope hashing and exact reranking.

Each table rotates all vectors with signs and fast Hadamard transforms and puts each into
the bucket of the signed axis nearest to it. A query looks into the buckets of its nearest
axes in every table, and what it finds there is ranked by the exact inner product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.llm.tables import map_batches, read_corpus
from tidelog.operators.joins import saved

NEAREST = 20
TABLES = 8
#: Of the buckets of a table, a query looks into one in so many.
PROBE_SHARE = 8
#: Vectors and queries compared by one call at most; fuller buckets are cut into parts.
VECTORS_AT_ONCE, QUERIES_AT_ONCE = 20_000, 2_000


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of every row; their length is a power of two."""
    (count, length), half = rows.shape, 1
    # Turned, so that each step adds long runs of numbers.
    turned = np.ascontiguousarray(rows.T)
    while half < length:
        pairs = turned.reshape(length // (2 * half), 2, half * count)
        turned = np.stack([pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], axis=1)
        half *= 2
    return turned.reshape(length, count).T / np.sqrt(length)


def rotations(rows: np.ndarray, tables: int):
    """``rows`` after a pseudo-random rotation for each table; the same in every task."""
    for table in range(tables):
        signs, turned = np.random.default_rng(table), rows
        for _ in range(3):
            turned = hadamard(turned * signs.choice([-1.0, 1.0], rows.shape[1]))
        yield turned


def buckets(vectors: np.ndarray, longest: float, tables: int, probes: int) -> np.ndarray:
    """The ``probes`` nearest signed axes of every vector in every table: rows x tables x probes.

    An extra coordinate brings vectors to the same length, so that the nearest direction is
    that of the largest inner product. With several probes the vectors are queries, for which it is 0.
    """
    size = 1 << vectors.shape[1].bit_length()
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    padded = np.zeros((len(vectors), size))
    padded[:, : vectors.shape[1]] = vectors / (length if probes > 1 else longest)
    if probes == 1:
        padded[:, vectors.shape[1]] = np.sqrt(np.maximum(0, 1 - (length[:, 0] / longest) ** 2))
    found = np.empty((len(vectors), tables, probes), dtype=np.int32)
    for table, turned in enumerate(rotations(padded, tables)):
        far = -np.concatenate([turned, -turned], axis=1)
        found[:, table] = far.argmin(axis=1)[:, None] if probes == 1 else np.argpartition(far, probes - 1, axis=1)[:, :probes]
    return found


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """All inner products, each summed in the same order so that equal vectors tie exactly."""
    total = np.zeros((len(queries), len(vectors)))
    product = np.empty_like(total)
    for q, v in zip(queries.T, vectors.T):
        total += np.multiply(q[:, None], v, out=product)
    return total


def _usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, vector)`` of doubles, without vectors that can't be compared."""
    ok = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(F.col("vector").isNotNull() & ok)


def _hashed(rows: DataFrame, longest: float, tables: int, probes: int) -> DataFrame:
    """``rows`` once for each of their buckets."""

    def run(batches):
        for batch in batches:
            if len(batch):
                vectors = np.array(batch.column(1).flatten()).reshape(len(batch), -1)
                found = buckets(vectors, longest, tables, probes)
                keys = (found + np.arange(tables)[None, :, None] * (1 << 20)).reshape(len(batch), -1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(keys), pa.list_(pa.int32()))], names=["vec_id", "vector", "buckets"])

    kind = dict(rows.dtypes)["vec_id"]
    return map_batches(rows, run, f"vec_id {kind}, vector array<double>, buckets array<int>").select(
        F.explode("buckets").alias("bucket"), "vec_id", "vector")


def _search(queries: DataFrame, vectors: DataFrame, nearest: int) -> DataFrame:
    """The ``nearest`` vectors of every query among those in its buckets.

    Rows are ``(bucket, vec_id, vector)``. Each bucket is cut into parts by its counts, of
    which there is one row per bucket; every part of its queries meets every part of its vectors.
    """
    counts = (
        queries.groupBy("bucket").agg(F.count("*").alias("queries"))
        .join(vectors.groupBy("bucket").agg(F.count("*").alias("vectors")), "bucket")
        .select("bucket", F.ceil(F.col("queries") / QUERIES_AT_ONCE).cast("int").alias("query_parts"),
                F.ceil(F.col("vectors") / VECTORS_AT_ONCE).cast("int").alias("vector_parts"))
    )
    counts = F.broadcast(saved(counts))

    def part(parts):
        return F.pmod(F.xxhash64("vec_id"), F.col(parts)).cast("int")

    def every(parts):
        return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))

    asked = queries.join(counts, "bucket").select("bucket", part("query_parts").alias("q"), every("vector_parts").alias("v"), "vec_id", "vector")
    kept = vectors.join(counts, "bucket").select("bucket", every("query_parts").alias("q"), part("vector_parts").alias("v"), "vec_id", "vector")

    def rank(q: pa.Table, v: pa.Table) -> pa.Table:
        out = [pa.table({"query_id": q["vec_id"][:0], "vec_id": v["vec_id"][:0], "score": pa.array([], pa.float64())})]
        if len(q) and len(v):
            v = v.sort_by("vec_id")
            asking, ids = q["vec_id"].to_numpy(), v["vec_id"].to_numpy()
            wanted, matrix = _matrix(q), np.asfortranarray(_matrix(v))
            for start in range(0, len(q), 50):
                scores = inner_products(wanted[start : start + 50], matrix)
                scores[asking[start : start + 50, None] == ids] = -np.inf
                rows, places = _top(scores, nearest)
                real = scores[rows, places] > -np.inf
                rows, places = rows[real], places[real]
                out.append(pa.table({"query_id": q["vec_id"].take(pa.array(start + rows)), "vec_id": v["vec_id"].take(pa.array(places)), "score": scores[rows, places]}))
        return pa.concat_tables(out)

    key = ["bucket", "q", "v"]
    kind = dict(vectors.dtypes)["vec_id"]
    found = asked.groupBy(*key).cogroup(kept.groupBy(*key)).applyInArrow(rank, f"query_id {kind}, vec_id {kind}, score double")
    # A pair found in several buckets has one dense rank, so tasks can drop far pairs before the shuffle and copies can be merged last.
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= nearest).distinct()


def _matrix(rows: pa.Table) -> np.ndarray:
    """The vectors of ``rows``, one below the other."""
    return rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _top(scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and places of the ``n`` largest values of every row, the first ones of equal values."""
    if scores.shape[1] <= 4 * n:
        places = np.argsort(-scores, axis=1, kind="stable")[:, :n]
        return np.repeat(np.arange(len(scores)), places.shape[1]), places.ravel()
    least = np.partition(scores, -n, axis=1)[:, [-n]]
    above, level = scores > least, scores == least
    room = n - above.sum(axis=1, keepdims=True)
    return np.nonzero(above | level & (np.cumsum(level, axis=1, dtype=np.int32) <= room))


def nearest_neighbours(
    vectors: DataFrame, is_query, nearest: int = NEAREST, tables: int = TABLES, probe_share: int = PROBE_SHARE
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row where ``is_query`` holds its nearest other rows.

    ``vectors`` has ``vec_id`` and ``embedding``, all of one length; other columns are ignored.
    Vectors that are null, zero or hold a null or non-finite component take no part. Equal
    scores go by ``vec_id``. Hashing may miss some neighbours; queries that find fewer than
    they should are compared with every vector. A vector isn't compared with rows of its own id.
    Repeated rows count once.
    """
    # Spread again by number: few distinct rows would end up in one task, which then hashes them all.
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    usable = saved(_usable(vectors).distinct().repartition(parts, "vec_id"))
    facts = usable.agg(
        F.count("*").alias("n"), F.max(F.size("vector")).alias("size"),
        F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).alias("longest"),
    ).first()
    asked = usable.where(is_query)
    probes = max(2, (2 << (facts.size or 1).bit_length()) // probe_share)
    found = saved(_search(
        _hashed(asked, facts.longest, tables, probes), _hashed(usable, facts.longest, tables, 1), nearest))
    complete = found.groupBy("query_id").count().where(F.col("count") >= min(nearest, facts.n - 1)).select(F.col("query_id").alias("vec_id"))
    short = saved(asked.join(complete, "vec_id", "left_anti"))
    if not short.isEmpty():
        whole = F.lit(0).alias("bucket")
        exact = _search(short.select(whole, "vec_id", "vector"), usable.select(whole, "vec_id", "vector"), nearest)
        found = found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(exact)
    return found.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest ``embeddings`` of every one whose id is divisible by 20."""
    return nearest_neighbours(read_corpus(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
