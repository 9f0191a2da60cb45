"""Turns a table of documents into packed training sequences, stage by stage."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.decontamination import drop_contaminated
from ledgerline.llm.jaccard_join import keep_one_of_each_group
from ledgerline.llm.line_dedup import dedup_lines
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity
from ledgerline.operators.tables import drop_stage, folder_exists, publish_folder, stage, work_root


def _with_own_columns(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Applies a step to ``doc_id`` and ``text``; the other columns travel in one, where no name of the step's can clash."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = F.struct("doc_id", *[F.col(f"`{c}`") for c in others]).alias("others")
    done = step(docs.select("doc_id", "text", packed))
    return done.select(*[F.col(f"others.`{c}`" if c in others else c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that a classifier trained on the labelled ones takes for toxic."""
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _with_own_columns(docs, lambda rows: score_toxicity(rows, model).where(F.col("toxicity") < THRESHOLD))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts lines that many documents share; documents stay, with ``n_chars`` of the text that is left."""
    cleaned = _with_own_columns(docs, dedup_lines)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast("long"))
    return cleaned


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return _with_own_columns(docs, keep_one_of_each_group)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _with_own_columns(docs, lambda rows: drop_contaminated(rows, benchmark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the tokens of what is left into training sequences."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, name: str | None = None) -> DataFrame:
    """Applies all stages to ``documents``; each result is written as Parquet and read again.

    With a ``name``, which stands for one input, the results are kept under it in the
    shared work folder, and a run that failed goes on after its last finished stage when
    it is started again. Without one, each is deleted once the next stage is done.
    """
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for title, apply in STAGES:
        label = title.replace(" ", "-")
        kept = name and f"{work_root(spark)}/{name}-{label}"
        if kept and folder_exists(spark, kept):
            docs = spark.read.parquet(kept)
            continue
        written = stage(apply(spark, docs, sf_dir), label)
        if kept:
            publish_folder(spark, written, kept)
        elif before:
            drop_stage(spark, before)
        before = written
        docs = spark.read.parquet(kept or written)
    return docs
