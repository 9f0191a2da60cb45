"""Small helpers that several corpus operators use."""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WORD_BREAKS = r"[\x20\x09-\x0D]+"

#: Up to this many rows of a few dozen bytes each are sent to every executor; above it the join shuffles.
BROADCAST_ROWS = 200_000


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z only; pure ASCII text takes Spark's fast path."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def text_key(text: Column) -> Column:
    """A 128-bit key of a text, the same for equal texts; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def small_or_whole(rows: DataFrame, count: int) -> DataFrame:
    """``rows`` marked for broadcast when its measured ``count`` allows, else unchanged."""
    return F.broadcast(rows) if count <= BROADCAST_ROWS else rows


def durable(rows: DataFrame) -> DataFrame:
    """``rows`` written to the session's checkpoint folder, which outlives executors.

    A session without such a folder gets a temporary one, but only where driver
    and executors are one machine.
    """
    spark = rows.sparkSession
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(_checkpoint_folder(spark))
    return rows.checkpoint()


def _checkpoint_folder(spark: SparkSession) -> str:
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return tempfile.mkdtemp(prefix="checkpoints-")
