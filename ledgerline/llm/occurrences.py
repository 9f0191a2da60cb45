"""Finds which of very many hashes occur more than once, without a row for each.

Documents are dealt into batches of a few megabytes. Each batch sends its hashes to
buckets, as one array per bucket, and gets back one bit per hash in the same order.
Batches are formed again from the same shuffled documents to read the answer, so
rows must come out in the same order each time; ``batch_order`` sees to that.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text in a batch; numpy needs about sixty times as much memory for a moment.
BATCH_BYTES = 2 << 20
#: Text whose hashes meet in one bucket.
BUCKET_BYTES = 8 << 20

DEALT = "batch long, bucket int, keys binary, asked binary, note binary"
MARKED = "batch long, bucket int, marks binary, often binary, note binary"


def deal_documents(documents: DataFrame) -> tuple[DataFrame, int]:
    """``documents`` with ``batch`` and ``content``, and the number of buckets for their hashes.

    Batches depend on the whole row, so copies of one text spread over all of them.
    """
    spark = documents.sparkSession
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    batches, buckets = max(tasks, -(-size // BATCH_BYTES)), max(tasks, -(-size // BUCKET_BYTES))
    content = F.xxhash64("text")
    return documents.select(
        "*", content.alias("content"), F.pmod(F.xxhash64("doc_id", content), F.lit(batches)).alias("batch")
    ), buckets


def batch_order(batch: pd.DataFrame) -> pd.DataFrame:
    """The rows of a batch in an order that does not depend on how they arrived."""
    return batch.sort_values(["content", "doc_id"], ignore_index=True)


def deal_order(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts hashes by bucket, and where each bucket ends."""
    bucket = ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.uint16 if buckets < 1 << 16 else np.uint32)
    return np.argsort(bucket, kind="stable"), np.cumsum(np.bincount(bucket, minlength=buckets))


def send(
    batch: int, hashes: np.ndarray, buckets: int, asked: np.ndarray | None = None, exact: bool = True, note: bytes = b""
) -> pd.DataFrame:
    """Rows of ``DEALT`` for a batch's hashes.

    With ``asked``, only these hashes get an answer, and the others are there to be
    found. Without ``exact``, 32 bits beside the bucket number are compared, which
    may now and then find a hash that is not there but never misses one.
    """
    kind = np.uint64 if exact else np.uint32

    def parts(values: np.ndarray) -> list[bytes]:
        order, ends = deal_order(values, buckets)
        return [x.tobytes() for x in np.split(values[order].astype(kind), ends[:-1])]

    rest, wanted = parts(hashes), parts(asked) if asked is not None else [b""] * buckets
    rows = [(batch, k, r, w, b"") for k, (r, w) in enumerate(zip(rest, wanted)) if r or w]
    if note:
        rows.append((batch, -1, b"", b"", note))
    return pd.DataFrame(rows, columns=["batch", "bucket", "keys", "asked", "note"])


def _contains(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values are among the sorted ``known`` ones."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def mark_repeated(sent: DataFrame, exact: bool = True, asked: bool = False, often: tuple[int, ...] = ()) -> DataFrame:
    """Rows of ``MARKED``: a bit for each hash that was sent, set where another equals it.

    For each number in ``often``, a further bit is set where at least so many are equal.
    """
    kind = np.uint64 if exact else np.uint32

    def mark(rows: pd.DataFrame) -> pd.DataFrame:
        keys = np.sort(np.frombuffer(b"".join(rows["keys"]), kind))

        def repeated(times: int) -> np.ndarray:
            values = keys[times - 1 :][keys[times - 1 :] == keys[: max(0, len(keys) - times + 1)]]
            return values[np.append(values[1:] != values[:-1], True)] if len(values) else values

        def bits(blobs: pd.Series, known: np.ndarray) -> list[bytes]:
            return [np.packbits(_contains(known, np.frombuffer(blob, kind))).tobytes() for blob in blobs]

        blobs = rows["asked" if asked else "keys"]
        many = [b"".join(x) for x in zip(*(bits(blobs, repeated(times)) for times in often))] if often else b""
        marks = {"marks": bits(blobs, repeated(2)), "often": many, "note": rows["note"]}
        return pd.DataFrame({"batch": rows["batch"], "bucket": rows["bucket"], **marks})

    # notes need no comparison, so they go by batch instead of meeting in one task
    spread = F.when(F.col("bucket") < 0, -1 - F.pmod("batch", F.lit(1 << 20))).otherwise(F.col("bucket"))
    return sent.groupBy(spread.cast("int").alias("group")).applyInPandas(mark, MARKED)


def answers(
    marked: pd.DataFrame, hashes: np.ndarray, buckets: int, column: str = "marks", level: int = 0
) -> np.ndarray:
    """The answer for each of the hashes that a batch sent (or asked for), in their order.

    ``level`` chooses among the numbers that ``often`` had.
    """
    order, ends = deal_order(hashes, buckets)
    counts, found = np.diff(ends, prepend=0), np.zeros(len(hashes), bool)
    for bucket, marks in zip(marked["bucket"], marked[column]):
        if bucket >= 0 and counts[bucket]:
            skipped = level * -(-int(counts[bucket]) // 8)
            bits = np.unpackbits(np.frombuffer(marks, np.uint8)[skipped:], count=counts[bucket]).astype(bool)
            found[order[ends[bucket] - counts[bucket] : ends[bucket]]] = bits
    return found


def note_of(marked: pd.DataFrame) -> bytes:
    """What the batch sent to itself."""
    return next((note for bucket, note in zip(marked["bucket"], marked["note"]) if bucket < 0), b"")
