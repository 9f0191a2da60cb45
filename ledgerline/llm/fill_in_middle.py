"""Rearranges documents so that a model learns to fill in a missing middle."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.text_hash import WHITE

#: The marks before the prefix, the suffix and the middle.
MARKS = (b"<P>", b"<S>", b"<M>")
#: Order of the parts prefix, middle, suffix and of the three marks in each form.
ORDERS = {"psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}

ARRANGED = "units long, form string, prefix_chars long, middle_chars long, output binary, output_sha256 string"
#: Columns that ``fill_in_middle`` adds, each with its field of ``ARRANGED``.
ADDED = {
    "fim_units": "units", "fim_form": "form", "fim_prefix_chars": "prefix_chars", "fim_middle_chars": "middle_chars",
    "fim_text": "output", "fim_sha256": "output_sha256",
}


class PieceTable:
    """A text as a list of descriptors (buffer, start, end); edits move descriptors and never copy text."""

    def __init__(self, text: bytes):
        self.buffers = [memoryview(text)]
        self.pieces = [(0, 0, len(text))]

    def cut(self, positions: Sequence[int]) -> PieceTable:
        """Splits the only piece at these ascending positions, none of which need differ."""
        ((buffer, start, end),) = self.pieces
        edges = [start, *positions, end]
        self.pieces = [(buffer, a, b) for a, b in zip(edges, edges[1:])]
        return self

    def append(self, texts: Sequence[bytes]) -> PieceTable:
        """Adds each text as a buffer of its own, with one piece over all of it."""
        for text in texts:
            self.pieces.append((len(self.buffers), 0, len(text)))
            self.buffers.append(memoryview(text))
        return self

    def arrange(self, order: Sequence[int]) -> PieceTable:
        """Puts piece ``order[k]`` at place k."""
        self.pieces = [self.pieces[k] for k in order]
        return self

    def restore(self, order: Sequence[int]) -> PieceTable:
        """Undoes ``arrange(order)``."""
        return self.arrange(np.argsort(order))

    def stream(self) -> Iterator[memoryview]:
        return (self.buffers[buffer][start:end] for buffer, start, end in self.pieces)

    def text(self) -> bytes:
        return b"".join(self.stream())

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for part in self.stream():
            digest.update(part)
        return digest.hexdigest()


def unit_ends(text: bytes) -> np.ndarray:
    """Where each unit of a UTF-8 text ends: a word with the white space before it, or white space at the end."""
    white = WHITE[np.frombuffer(text, np.uint8)]
    ends = np.flatnonzero(white[1:] & ~white[:-1]) + 1
    return np.append(ends, len(text)) if text else ends


def count_chars(text: memoryview) -> int:
    """Code points of a stretch of UTF-8."""
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def draw(key: str, seed: int) -> list[int]:
    """Four numbers below 2^32 that depend on a document's key and the seed only."""
    digest = hashlib.sha256(f"{seed}:{key}".encode()).digest()
    return [int.from_bytes(digest[k : k + 4], "big") for k in range(0, 16, 4)]


def arrange_document(text: bytes, key: str, seed: int, percent: int, suffix_first: int) -> tuple:
    """A row of ``ARRANGED`` for one document."""
    first, second, whether, which = draw(key, seed)
    ends = unit_ends(text)
    n = len(ends)
    table = PieceTable(text)
    if not text or whether % 100 >= percent or any(mark in text for mark in MARKS):
        return n, "plain", None, None, text, table.sha256()
    form = "spm" if which % 100 < suffix_first else "psm"
    cuts = sorted((first % (n + 1), second % (n + 1)))
    table.cut([int(ends[k - 1]) if k else 0 for k in cuts])
    prefix, middle, _ = map(count_chars, table.stream())
    table.append(MARKS).arrange(ORDERS[form])
    return n, form, prefix, middle, table.text(), table.sha256()


def restored(output: bytes, form: str) -> PieceTable:
    """The original text, as pieces of an output of this form."""
    table = PieceTable(output)
    if form == "plain":
        return table
    order = ORDERS[form]
    cuts = []
    for k in order[::2]:  # marks stand at every other place, each before its part
        start = output.index(MARKS[k - 3], cuts[-1] if cuts else 0)
        cuts += [start, start + len(MARKS[k - 3])]
    table.cut(cuts[1:]).restore(order)
    table.pieces = table.pieces[:3]
    return table


def fill_in_middle(
    documents: DataFrame, key: str = "doc_id", seed: int = 42, percent: int = 50, suffix_first: int = 80
) -> DataFrame:
    """Adds each document's training text with its middle moved to the end.

    Of all documents, ``percent`` in a hundred are cut at two unit ends and arranged;
    of those, ``suffix_first`` in a hundred start with the suffix. A unit is a word with
    the white space before it, or white space that ends the text. All choices depend on
    ``key`` and ``seed`` alone, so runs repeat; rows with one key get the same draws, and
    a null key counts as empty. Empty and null texts, and texts that hold one of the
    marks, stay as they are (form ``plain``). Whole texts are used, one at a time, however
    long. The columns named in ``ADDED`` are replaced; all others stay.
    """

    @F.pandas_udf(ARRANGED)
    def arrange(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
        rows = [arrange_document(t or b"", k or "", seed, percent, suffix_first) for t, k in zip(texts, keys)]
        out = pd.DataFrame(rows, columns=[c.split()[0] for c in ARRANGED.split(", ")])
        return out.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    made = "_arranged"
    while made in documents.columns:
        made += "_"
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in ADDED]
    rows = documents.select("*", arrange(F.col("text").cast("binary"), F.col(key).cast("string")).alias(made))
    fields = {name: F.col(made)[field] for name, field in ADDED.items()} | {"fim_text": F.col(made)["output"].cast("string")}
    return rows.select(*kept, *(column.alias(name) for name, column in fields.items()))


def restore_text(output: Column, form: Column) -> Column:
    """The text that an output was made from."""

    def restore(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([restored(o, f).text() for o, f in zip(outputs, forms)])

    return F.pandas_udf(restore, "binary")(output.cast("binary"), form).cast("string")


def restored_sha256(output: Column, form: Column) -> Column:
    """The digest of the text that an output was made from, without building that text."""

    def digest(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([restored(o, f).sha256() for o, f in zip(outputs, forms)])

    return F.pandas_udf(digest, "string")(output.cast("binary"), form)


def document_infills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how it was cut and arranged, with digests of the output and of the text rebuilt from it."""
    made = fill_in_middle(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    return made.select(
        "doc_id",
        F.col("fim_units").alias("n"),
        F.col("fim_form").alias("form"),
        F.col("fim_prefix_chars").alias("prefix_chars"),
        F.col("fim_middle_chars").alias("middle_chars"),
        F.col("fim_sha256").alias("output_sha256"),
        restored_sha256(F.col("fim_text"), F.col("fim_form")).alias("restored_sha256"),
    )
