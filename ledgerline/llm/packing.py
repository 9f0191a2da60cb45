"""Packs tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2
VOCABULARY = "byte_bpe_50k.tiktoken"
#: The same vocabulary with the rules for splitting, for texts that the faster library refuses.
WHOLE_TOKENIZER = "byte_bpe_50k.json"
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
#: How the vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "piece int, start long, length long, token_bytes binary, sequence_id long, offset long"


def load_tokenizer(folder: str):
    """The byte-level BPE tokenizer whose ranks lie in ``folder``."""
    import tiktoken

    with open(os.path.join(folder, VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


@lru_cache(1)
def _patient_tokenizer(folder: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(folder, WHOLE_TOKENIZER))


def token_ids(text: str | None, tokenizer, folder: str, end_token: int) -> np.ndarray:
    """A whole text's ids and ``end_token``, as little-endian 32-bit numbers; null counts as empty.

    ``tokenizer`` comes from ``load_tokenizer(folder)``. It refuses runs of about a
    million white-space characters; such a text gets the same ids from a slower library.
    """
    try:
        ids = tokenizer.encode_to_numpy(text or "", allowed_special="all")
    except ValueError:
        ids = np.array(_patient_tokenizer(folder).encode(text, add_special_tokens=False).ids)
    return np.append(ids, end_token).astype("<u4")


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, after a shorter first one if need be."""
    first = length % capacity
    return [(0, first)] * bool(first) + [(start, capacity) for start in range(first, length, capacity)]


class SumOfSquaresPacker:
    """Open sequences counted by the room they have left.

    Each piece goes where the sum of the squared counts becomes smallest, which keeps
    the gaps varied, so that later pieces of any length find one that fits.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.open: dict[int, list[int]] = {}
        self.opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """(sequence number, offset) for a piece of at most ``capacity`` tokens."""
        gaps = length + np.flatnonzero(self.counts[length : self.capacity])
        gap = self.capacity
        if len(gaps):
            left = gaps - length
            growth = np.where(left > 0, 2 * self.counts[left] + 1, 0) - 2 * self.counts[gaps] + 1
            best = int(growth.argmin())
            if growth[best] <= 2 * self.counts[self.capacity - length] + 1:
                gap = int(gaps[best])
        if gap < self.capacity:
            sequence = self.open[gap].pop()
            self.counts[gap] -= 1
        else:
            sequence, self.opened = self.opened, self.opened + 1
        if gap > length:
            self.open.setdefault(gap - length, []).append(sequence)
            self.counts[gap - length] += 1
        return sequence, self.capacity - gap


def pack_documents(
    documents: DataFrame, tokenizer_dir: str, capacity: int = SEQUENCE_TOKENS, end_token: int = END_OF_TEXT
) -> DataFrame:
    """One row per piece of a document, with its tokens and its place in a sequence.

    Keeps every column of ``documents`` but ``text`` and adds ``piece``, ``start``,
    ``length``, ``token_bytes`` (little-endian 32-bit ids), ``sequence_id`` and
    ``offset``; columns of those names are replaced. Each whole text is tokenised and
    ``end_token`` appended, so a null or empty text is a single token. Documents
    longer than ``capacity`` are cut; no others are.

    Each partition packs its own documents as they stream through, the largest of a
    batch first, and needs memory for one batch and the list of open sequences.
    """
    kept = [c for c in documents.columns if c not in {"text", *(x.split()[0] for x in PIECES.split(", "))}]
    rows = documents.select(*kept, F.col("text").alias("text"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*kept).schema), PIECES])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(tokenizer_dir)
        packer, base = SumOfSquaresPacker(capacity), TaskContext.get().partitionId() << 40
        for batch in batches:
            pieces = []
            for row, text in enumerate(batch["text"]):
                ids = token_ids(text, tokenizer, tokenizer_dir, end_token)
                pieces += [(row, k, s, n, ids[s : s + n].tobytes()) for k, (s, n) in enumerate(cut(len(ids), capacity))]
            pieces.sort(key=lambda x: -x[3])
            out = pd.DataFrame(pieces, columns=["row", "piece", "start", "length", "token_bytes"])
            places = np.array([packer.place(n) for n in out["length"]], np.int64).reshape(-1, 2)
            out["sequence_id"], out["offset"] = places[:, 0] + base, places[:, 1]
            fields = batch[kept].iloc[out.pop("row")].reset_index(drop=True)
            yield pd.concat([fields, out], axis=1)

    return rows.mapInPandas(pack, schema)


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences, with a checksum of each piece's token ids."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    packed = pack_documents(documents, os.environ["TOKENIZER_DIR"])
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("token_bytes").alias("ids_crc32"), "sequence_id", "offset"
    )
