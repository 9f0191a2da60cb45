"""Removes lines that many documents repeat, with levelled sorted runs of line digests."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.shared import durable

LEAST_CODE_POINTS = 40
LEAST_DOCUMENTS = 5
BATCHES = 4

_WHITE = " \t\n\x0b\x0c\r"


def line_digest(line: str) -> bytes | None:
    """A 128-bit digest of a line's key, or None for a line too short to be judged.

    The key has no white space at the ends and A-Z in lower case.
    """
    key = line.strip(_WHITE)
    if len(key) < LEAST_CODE_POINTS:
        return None
    return hashlib.blake2b(key.encode("utf-8", "surrogatepass").lower(), digest_size=16).digest()


def _digests(texts: pd.Series) -> pd.Series:
    lines = ((text or "").split("\n") for text in texts)
    return pd.Series([list({d for line in doc if (d := line_digest(line))}) for doc in lines], dtype=object)


def _clean(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
    rows = []
    for text, digests in zip(texts, dropped):
        lines = kept = (text or "").split("\n")
        if digests is not None and len(digests):
            gone = set(map(bytes, digests))
            kept = [line for line in lines if line_digest(line) not in gone]
        rows.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return pd.DataFrame(rows, columns=["n_lines", "n_dropped", "kept"])


class LineRuns:
    """Sorted runs of (digest, number of documents, last document), in levels.

    A batch of documents adds one run to the lowest level. A level that has
    ``fan_out`` runs is compacted into one run of the next, so each digest is
    rewritten only a logarithmic number of times. Runs are immutable and durable.
    """

    def __init__(self, fan_out: int = 4):
        self.fan_out = fan_out
        self.levels: list[list[DataFrame]] = []

    def add(self, seen: DataFrame) -> None:
        """Adds a batch's distinct (``digest``, ``doc_id``) rows; a document belongs to one batch only."""
        run = seen.groupBy("digest").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        level = 0
        while True:
            if len(self.levels) == level:
                self.levels.append([])
            self.levels[level].append(durable(run.sortWithinPartitions("digest")))
            if len(self.levels[level]) < self.fan_out:
                return
            run, self.levels[level] = self._merge(self.levels[level]), []
            level += 1

    def all(self) -> DataFrame | None:
        """One row per digest over all runs, or None before the first batch."""
        runs = [run for level in self.levels for run in level]
        return self._merge(runs) if runs else None

    @staticmethod
    def _merge(runs: list[DataFrame]) -> DataFrame:
        merged = runs[0]
        for run in runs[1:]:
            merged = merged.unionByName(run)
        return merged.groupBy("digest").agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))


def dedup_lines(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """Drops repeated lines from every ``text`` and adds ``n_lines`` and ``n_dropped``.

    A line of 40 or more code points whose key occurs in ``least_documents`` or more
    documents stays only in the largest ``doc_id`` that holds it. Whether a line
    reaches that number is known only when all documents are in, so the batches first
    add their runs, and the lines are then anti-joined with them.

    Null and empty texts are one empty line. Rows that share a ``doc_id`` are one
    document; rows without an id count together as the one with the smallest id. Text
    is never null afterwards. Other columns are unchanged, except that columns named
    ``n_lines`` and ``n_dropped`` are replaced.
    """
    own = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    held = documents.select(own.alias("doc_id"), F.explode(F.pandas_udf(_digests, "array<binary>")("text")).alias("digest"))
    held = durable(held.distinct())
    runs = LineRuns()
    for batch in range(batches):
        runs.add(held.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch))
    # written out, so that Spark can split the join on a line that very many documents hold
    common = durable(runs.all().where(F.col("n_docs") >= least_documents))
    dropped = (
        held.join(common, "digest")
        .where("doc_id <> last_doc")
        .groupBy(F.col("doc_id").alias("_doc"))
        .agg(F.collect_list("digest").alias("_dropped"))
    )
    cleaned = F.pandas_udf(_clean, "n_lines long, n_dropped long, kept string")("text", "_dropped")
    return (
        documents.join(dropped, own == F.col("_doc"), "left")
        .withColumn("_clean", cleaned)
        .withColumns({"text": F.col("_clean.kept"), "n_lines": F.col("_clean.n_lines"), "n_dropped": F.col("_clean.n_dropped")})
        .drop("_doc", "_dropped", "_clean")
    )


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, those dropped as repeated, and a digest of the text that stays."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return dedup_lines(documents).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
