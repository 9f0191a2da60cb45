"""Packs tokenised documents into training sequences in their given order, cutting where it hurts least."""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.packing import SEQUENCE_TOKENS, load_tokenizer, token_ids

END_OF_DOCUMENT = 0
#: What a cut costs, in tokens of padding: between documents, between sentences, within a sentence.
DOCUMENT_CUT, SENTENCE_CUT, INNER_CUT = 1, 2, 8
#: Longer sentences may also be cut after each so many tokens.
INNER_STEP = 16
#: Windows are cut to the length of a power of two from this one on; shorter ones would only add sequences.
SHORTEST_FREE = 64
SENTENCE_ENDS = (b".", b"!", b"?", b"\n", "。".encode(), "！".encode(), "？".encode())
#: Tokens whose cuts are chosen together; each such stretch ends with a sequence of its own.
STRETCH_TOKENS = 1 << 20

PIECES = "start long, length long, token_bytes binary, doc_tokens long, sequence_id long, offset long"


def sentence_ends(tokenizer) -> np.ndarray:
    """For each token id, whether a sentence may end with it."""
    closed = (tokenizer.decode_single_token_bytes(k).rstrip(b"\"')]") for k in range(tokenizer.n_vocab))
    return np.array([text.endswith(SENTENCE_ENDS) for text in closed])


def cut_places(ids: np.ndarray, edges: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where the ids may be cut, in order from 0 to their number, and what each cut costs.

    ``edges`` are the places between documents, both ends included.
    """
    found = np.union1d(np.flatnonzero(ends[ids]) + 1, edges)
    steps = (np.diff(found) - 1) // INNER_STEP
    inner = np.repeat(found[:-1], steps)
    inner += INNER_STEP * (np.arange(len(inner)) - np.repeat(np.cumsum(steps) - steps, steps) + 1)
    places = np.concatenate([found, inner])
    costs = np.full(len(places), INNER_CUT)
    costs[: len(found)] = SENTENCE_CUT
    costs[np.searchsorted(found, edges)] = DOCUMENT_CUT
    order = np.argsort(places, kind="stable")
    return places[order], costs[order]


def best_windows(places: list[int], costs: list[int], capacity: int) -> list[int]:
    """The places, 0 and the last included, that cut a stretch into windows at the least total cost.

    A window costs its padding to ``capacity``, none if its length is a power of two,
    and the cost of the cut that ends it. ``least[k]`` is the cheapest way to end a
    window at place k. Padding makes ``least[i] + places[i]`` what matters of an earlier
    place i, so a queue that keeps only rising values has the best one within reach at
    its front. Neighbouring places may be at most ``capacity`` apart.
    """
    free = [1 << k for k in range(capacity.bit_length()) if SHORTEST_FREE <= 1 << k < capacity]
    least, before, number = [0], [0], {0: 0}
    queue = deque([(0, 0, 0)])  # least + place, place, number of the place
    for k in range(1, len(places)):
        place = places[k]
        while queue[0][1] < place - capacity:
            queue.popleft()
        value, _, best = queue[0]
        value += capacity - place
        for size in free:
            start = number.get(place - size)
            if start is not None and least[start] < value:
                value, best = least[start], start
        value += costs[k]
        least.append(value)
        before.append(best)
        number[place] = k
        while queue and queue[-1][0] >= value + place:
            queue.pop()
        queue.append((value + place, place, k))
    chosen, k = [places[-1]], len(places) - 1
    while k:
        k = before[k]
        chosen.append(places[k])
    return chosen[::-1]


def pack_in_order(
    documents: DataFrame, tokenizer_dir: str, capacity: int = SEQUENCE_TOKENS, end_token: int = END_OF_DOCUMENT
) -> DataFrame:
    """One row per piece of a document, with its tokens and its place in a sequence.

    Documents follow each other as they are read, and sequences are consecutive
    windows over their tokens. Windows end where padding and the harm done by cutting a
    document or a sentence are smallest in total. Sequences are to be padded to
    ``capacity``, save those whose length is a power of two.

    Keeps every column of ``documents`` but ``text`` and adds ``start``, ``length``,
    ``token_bytes`` (little-endian 32-bit ids), ``doc_tokens`` (of the whole document),
    ``sequence_id`` and ``offset``; columns of those names are replaced. ``end_token``
    follows each whole text, so a null or empty text is a single token. Rows with equal
    or null ids are documents of their own. A partition's documents stream through in
    stretches of about a million tokens; a longer text is a stretch by itself.
    """
    kept = [c for c in documents.columns if c not in {"text", *(x.split()[0] for x in PIECES.split(", "))}]
    rows = documents.select(*kept, F.col("text").alias("text"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*kept).schema), PIECES])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(tokenizer_dir)
        ends, sequences = sentence_ends(tokenizer), TaskContext.get().partitionId() << 40

        def placed(fields: pd.DataFrame, texts: list[np.ndarray]) -> pd.DataFrame:
            nonlocal sequences
            ids, edges = np.concatenate(texts), np.cumsum([0, *map(len, texts)])
            places, costs = cut_places(ids, edges, ends)
            windows = np.array(best_windows(places.tolist(), costs.tolist(), capacity))
            starts = np.union1d(edges, windows)
            starts, stops = starts[:-1], starts[1:]
            row, window = (np.searchsorted(x, starts, side="right") - 1 for x in (edges, windows))
            out = fields.iloc[row].reset_index(drop=True)
            out["start"], out["length"] = starts - edges[row], stops - starts
            out["token_bytes"] = [ids[a:b].tobytes() for a, b in zip(starts, stops)]
            out["doc_tokens"], out["sequence_id"] = np.diff(edges)[row], sequences + window
            out["offset"] = starts - windows[window]
            sequences += len(windows) - 1
            return out

        for batch in batches:
            first, texts, waiting = 0, [], 0
            for row, text in enumerate(batch["text"]):
                texts.append(token_ids(text, tokenizer, tokenizer_dir, end_token))
                waiting += len(texts[-1])
                if waiting >= STRETCH_TOKENS or row == len(batch) - 1:
                    yield placed(batch[kept].iloc[first : row + 1], texts)
                    first, texts, waiting = row + 1, [], 0

    return rows.mapInPandas(pack, schema)


def document_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed in order, with a checksum of each piece's token ids."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    packed = pack_in_order(documents, os.environ["TOKENIZER_DIR"])
    return packed.select(
        "doc_id", "start", "length", F.crc32("token_bytes").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
