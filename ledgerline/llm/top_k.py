"""Exact top-k inner product search over buckets of vectors of similar length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.shared import durable

TOP = 10
SCALE = 1024
QUERY_EVERY = 100
#: Vectors in a bucket, and queries in a block; they bound a task's memory.
BUCKET_ROWS, BLOCK_ROWS = 2048, 1024
#: Above this local cosine threshold one coordinate prunes better than the length does.
COORDINATE_FROM = 0.6
#: Sorts after every real id, as a null id must.
NO_ID = 2**63 - 1

_PACKED = "bucket long, n int, ids binary, vectors binary, longest double"
_BLOCK = "query_n int, query_ids binary, query_buckets binary, query_places binary, query_vectors binary, least binary"
_FOUND = "query_bucket long, query_place int, query_id long, bucket long, place int, vec_id long, score long"


def scaled(embedding: Column) -> Column:
    """Whole-number components, floor(1024 * x); null if the vector or a component is null or not finite."""
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(embedding, lambda x: F.floor(x.cast("double") * SCALE)))


def _matrix(blob: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(blob, np.int64).reshape(rows, -1)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors.astype(float) ** 2).sum(1))


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turns a partition, sorted by falling length, into buckets of one row each."""
    base, made = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        for at in range(0, len(batch), BUCKET_ROWS):
            rows = batch.iloc[at : at + BUCKET_ROWS]
            vectors = np.zeros((len(rows), max(map(len, rows["vector"]))), np.int64)
            for i, vector in enumerate(rows["vector"]):
                vectors[i, : len(vector)] = vector
            ids = rows["vec_id"].to_numpy(np.int64)
            row = (base + made, len(rows), ids.tobytes(), vectors.tobytes(), _lengths(vectors).max())
            yield pd.DataFrame([row], columns=["bucket", "n", "ids", "vectors", "longest"])
            made += 1


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer products, in floating point where that is exact too."""
    width = min(queries.shape[1], vectors.shape[1])
    a, b = queries[:, :width], vectors[:, :width]
    if width and len(a) and len(b) and float(np.abs(a).max()) * float(np.abs(b).max()) * width < 2**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def _candidates(query: np.ndarray, least: float, vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Rows of a bucket that may still score ``least`` with a query."""
    own = float(np.sqrt((query.astype(float) ** 2).sum()))
    everything = np.arange(len(vectors))
    if least <= 0 or not own:
        return everything
    cosine = least / (own * max(lengths.max(), 1e-300)) * (1 - 1e-9)
    if cosine > 1:
        return everything[:0]
    if cosine < COORDINATE_FROM:
        return np.flatnonzero(lengths * own >= least * (1 - 1e-9))
    focus = int(np.abs(query).argmax())
    at = query[focus] / own
    spread = np.sqrt(max(0.0, (1 - at * at) * (1 - cosine * cosine)))
    if focus >= vectors.shape[1]:
        return everything
    part = vectors[:, focus] / np.maximum(lengths, 1e-300)
    # beyond the cap around the query, a coordinate shows that the angle is too wide; inside it nothing is ruled out
    low = at * cosine - spread if -at < cosine else -1.0
    high = at * cosine + spread if at < cosine else 1.0
    return np.flatnonzero((part >= low - 1e-9) & (part <= high + 1e-9))


def _search(pairs: pd.DataFrame, top: int) -> pd.DataFrame:
    """The best of one bucket for each query of one block, by score and then id."""
    found = []
    for x in pairs.itertuples():
        vectors, ids = _matrix(x.vectors, x.n), np.frombuffer(x.ids, np.int64)
        queries, query_ids = _matrix(x.query_vectors, x.query_n), np.frombuffer(x.query_ids, np.int64)
        places, least = np.frombuffer(x.query_places, np.int64), np.frombuffer(x.least, float)
        lengths, buckets = _lengths(vectors), np.frombuffer(x.query_buckets, np.int64)
        rows = [_candidates(q, t, vectors, lengths) for q, t in zip(queries, least)]
        full = [i for i, r in enumerate(rows) if len(r) > len(vectors) // 4]
        dense = dict(zip(full, _products(queries[full], vectors)))
        for i, near in enumerate(rows):
            if not len(near):
                continue
            scores = dense[i][near] if i in dense else _products(queries[i : i + 1], vectors[near])[0]
            own = (buckets[i] == x.bucket) & (near == places[i])
            near, scores = near[~own], scores[~own]
            best = np.lexsort((ids[near], -scores))[:top]
            found += [(buckets[i], places[i], query_ids[i], x.bucket, p, ids[p], s) for p, s in zip(near[best], scores[best])]
    return pd.DataFrame(found, columns=[c.split()[0] for c in _FOUND.split(", ")])


def _queries(buckets: Iterator[pd.DataFrame], every: int) -> Iterator[pd.DataFrame]:
    """The rows of each bucket whose id is divisible by ``every``."""
    for x in (x for batch in buckets for x in batch.itertuples()):
        ids = np.frombuffer(x.ids, np.int64)
        places = np.flatnonzero((ids % every == 0) & (ids != NO_ID))
        vectors = _matrix(x.vectors, x.n)[places]
        columns = {"bucket": x.bucket, "place": places, "vec_id": ids[places], "vector": [v.tobytes() for v in vectors]}
        yield pd.DataFrame(columns)


def _block(rows: pd.DataFrame) -> pd.DataFrame:
    """Packs query rows into one row."""
    rows = rows.sort_values(["bucket", "place"])
    width = max(map(len, rows["vector"]))
    vectors = b"".join(v.ljust(width, b"\0") for v in rows["vector"])
    whole = lambda c: rows[c].to_numpy(np.int64).tobytes()
    row = (len(rows), whole("vec_id"), whole("bucket"), whole("place"), vectors, np.zeros(len(rows)).tobytes())
    return pd.DataFrame([row], columns=[c.split()[0] for c in _BLOCK.split(", ")])


def _seed(pairs: Iterator[pd.DataFrame], top: int) -> Iterator[pd.DataFrame]:
    """Sets each query's score to beat: its last place among the longest vectors, if these fill all places."""
    for x in (batch.iloc[i : i + 1] for batch in pairs for i in range(len(batch))):
        found = _search(x, top).groupby(["query_bucket", "query_place"])["score"].agg(["min", "size"])
        queries = zip(np.frombuffer(x["query_buckets"].iloc[0], np.int64), np.frombuffer(x["query_places"].iloc[0], np.int64))
        known = {key: float(low) for key, low, n in found.itertuples() if n == top}
        least = np.array([known.get(key, 0.0) for key in queries])
        yield x[[c.split()[0] for c in _BLOCK.split(", ")]].assign(least=[least.tobytes()])


def top_products(embeddings: DataFrame, top: int = TOP, every: int = QUERY_EVERY) -> DataFrame:
    """The ``top`` other rows with the highest inner product for each query row.

    Queries are the rows whose ``vec_id`` is divisible by ``every``; each is compared
    with every other row, in blocks. Vectors are sorted by length and cut into
    buckets. The longest bucket gives each query a score to beat; in the other
    buckets that score becomes a cosine threshold, by which a coordinate or the
    length rules vectors out before exact integer products are taken.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller ``vec_id``, a null one last. Vectors that are null or hold a null or
    non-finite component take no part; a shorter vector, an empty
    one too, counts as padded with zeros.
    Rows that repeat an id are rows of their own, as queries and as results.
    """
    spark = embeddings.sparkSession
    vectors = embeddings.select(
        F.coalesce(F.col("vec_id").cast("long"), F.lit(NO_ID)).alias("vec_id"), scaled(F.col("embedding")).alias("vector")
    ).where("vector IS NOT NULL")
    nothing = F.array(F.lit(0)).cast(vectors.schema["vector"].dataType)
    vectors = vectors.withColumn("vector", F.when(F.size("vector") == 0, nothing).otherwise(F.col("vector")))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    order = [F.col("length").desc(), F.col("vec_id")]
    ranged = vectors.withColumn("length", length).repartitionByRange(*order).sortWithinPartitions(*order)
    buckets = durable(ranged.drop("length").mapInPandas(_pack, _PACKED))
    queries = durable(
        buckets.mapInPandas(lambda x: _queries(x, every), "bucket long, place int, vec_id long, vector binary")
    )
    blocks = -(-queries.count() // BLOCK_ROWS) or 1
    part = F.pmod(F.xxhash64("bucket", "place"), F.lit(blocks))
    packed = queries.groupBy(part.alias("block")).applyInPandas(_block, _BLOCK)
    first = buckets.orderBy(F.col("longest").desc(), "bucket").limit(1)
    packed = durable(packed.crossJoin(F.broadcast(first)).mapInPandas(lambda x: _seed(x, top), _BLOCK))
    # every block of queries meets every bucket once, in as many parts as tasks run at a time
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = packed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    pairs = buckets.withColumn("part", F.pmod(F.xxhash64("bucket"), F.lit(parts)).cast("int")).join(spread, "part")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _search(batch, top)

    best = Window.partitionBy("query_bucket", "query_place").orderBy(F.col("score").desc(), "vec_id", "bucket", "place")
    ranked = pairs.mapInPandas(search, _FOUND).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("query_id", "rank", F.nullif("vec_id", F.lit(NO_ID)).alias("vec_id"), "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    return top_products(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
