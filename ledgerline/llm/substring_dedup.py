"""Removes passages that occur more than once, anchored at fixed blocks of words."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.occurrences import (
    DEALT, answers, batch_order, deal_documents, mark_repeated, note_of, send,
)
from ledgerline.llm.text_hash import WORD_FACTOR, RollingHash, Words, split_words

WINDOW_WORDS = 35
CLEANED = "doc_id long, n_words long, n_removed long, kept string"


def _covered(starts: np.ndarray, size: int) -> np.ndarray:
    """Words that lie in a window of ``size`` words at one of the marked starts."""
    edge = np.zeros(len(starts) + size, np.int32)
    edge[: len(starts)] += starts
    edge[size:] -= starts
    return np.cumsum(edge)[: len(starts)] > 0


def _blocks(words: Words, block: int) -> np.ndarray:
    """The first word of each full, non-overlapping block of every text."""
    place = np.arange(words.edges[-1]) - np.repeat(words.edges[:-1], np.diff(words.edges))
    return np.flatnonzero((place % block == 0) & (words.room() >= block))


def _windows(words: Words, size: int) -> np.ndarray:
    """The hash of ``size`` words from each word on; the last ones are of no use."""
    hashes = RollingHash(words.hashes, WORD_FACTOR).windows(size)
    return np.concatenate([hashes, np.zeros(len(words.hashes) - len(hashes), np.uint64)])


def remove_repeats(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Removes every word inside a ``window`` of words that also starts somewhere else.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the other words,
    joined by single spaces) for each input row. Words lie between ASCII white space
    and are compared as they are. Windows are judged on the input, in the same
    document too, and overlapping repeats count.

    The texts are cut into reference blocks of half a window, of which every window
    holds a whole one. All rolling windows of that size probe the blocks. Around a
    block that is found elsewhere, the full windows are compared, which extends the
    hit to the longest exact repeat.

    Null and empty texts have no words. Texts shorter than a window stay whole.
    Repeated rows are repeats of each other, whatever their ids; null ids are kept.
    """
    block = (window + 1) // 2
    dealt, buckets = deal_documents(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    rows = dealt.select("batch", "content", "doc_id", F.col("text").cast("binary").alias("text")).groupBy("batch")

    def anchors(batch: pd.DataFrame) -> pd.DataFrame:
        words = split_words(list(batch_order(batch)["text"]))
        hashes = _windows(words, block)
        probes = hashes[words.room() >= block]
        return send(batch["batch"].iloc[0], probes, buckets, asked=hashes[_blocks(words, block)], exact=False)

    def extensions(batch: pd.DataFrame, marked: pd.DataFrame) -> pd.DataFrame:
        if not len(batch):
            return pd.DataFrame(columns=["batch", "bucket", "keys", "asked", "note"])
        words = split_words(list(batch_order(batch)["text"]))
        blocks, hashes = _blocks(words, block), _windows(words, block)
        hit = np.zeros(len(words.hashes), bool)
        hit[blocks[answers(marked, hashes[blocks], buckets)]] = True
        # windows that start up to half a window before the block hold all of it
        near = _covered(hit[::-1], window - block + 1)[::-1] & (words.room() >= window)
        full = _windows(words, window)[near]
        return send(batch["batch"].iloc[0], full, buckets, note=np.packbits(near).tobytes())

    def clean(batch: pd.DataFrame, marked: pd.DataFrame) -> pd.DataFrame:
        batch = batch_order(batch)
        words = split_words(list(batch["text"]))
        total = len(words.hashes)
        near = np.unpackbits(np.frombuffer(note_of(marked), np.uint8), count=total).astype(bool)
        repeated = np.zeros(total, bool)
        repeated[near] = answers(marked, _windows(words, window)[near], buckets)
        gone = _covered(repeated, window)
        kept, removed = [], np.concatenate([[0], np.cumsum(gone)])[words.edges]
        for first, last in zip(words.edges, words.edges[1:]):
            spans = zip(words.starts[first:last][~gone[first:last]], words.ends[first:last][~gone[first:last]])
            kept.append(b" ".join([words.joined[a:b] for a, b in spans]).decode("utf-8", "replace"))
        sizes = {"n_words": np.diff(words.edges), "n_removed": np.diff(removed)}
        return pd.DataFrame({"doc_id": batch["doc_id"], **sizes, "kept": kept})

    hits = mark_repeated(rows.applyInPandas(anchors, DEALT), exact=False, asked=True).groupBy("batch")
    repeats = mark_repeated(rows.cogroup(hits).applyInPandas(extensions, DEALT)).groupBy("batch")
    return rows.cogroup(repeats).applyInPandas(clean, CLEANED)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those in repeated passages, and a digest of the words that stay."""
    cleaned = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
