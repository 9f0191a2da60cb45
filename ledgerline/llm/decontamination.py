"""Finds benchmark items inside documents by size-partitioned MinHash containment search."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.shared import WORD_BREAKS, ascii_lower, durable, small_or_whole, text_key

SHINGLE_WORDS = 5
LEAST_CONTAINMENT = 0.75


def text_words(text: Column) -> Column:
    """Words between ASCII white space, with A-Z lower-cased; null text has none."""
    return F.filter(F.split(ascii_lower(F.coalesce(text, F.lit(""))), WORD_BREAKS), lambda word: word != "")


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, not for each element that uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def run_length(words: Column) -> Column:
    """Words in a shingle of an item: five, or all that it has."""
    return F.least(F.size(words), F.lit(SHINGLE_WORDS))


def _runs(words: Column, lengths: Sequence[int], name: Callable[[Column], Column], kind: str) -> Column:
    """The names of all runs of so many elements; without ``lengths``, of an item's."""

    def runs(length: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - length + 1)
        found = F.transform(starts, lambda i: name(F.slice(words, i, length)))
        return F.when(F.least(length, F.size(words) - length + 1) > 0, found).otherwise(F.array().cast(f"array<{kind}>"))

    found = [runs(F.lit(n)) for n in lengths] or [runs(run_length(words))]
    return found[0] if len(found) == 1 else F.concat(*found)


def shingles(text: Column, lengths: Sequence[int] = ()) -> Column:
    """The distinct shingles of a text, as text."""
    return F.array_distinct(
        _with(text_words(text), lambda w: _runs(w, lengths, lambda run: F.array_join(run, " "), "string"))
    )


def shingle_hashes(text: Column, lengths: Sequence[int] = ()) -> Column:
    """64-bit hashes of the shingles of a text, in order."""
    hashed = F.transform(text_words(text), lambda word: F.xxhash64(word))

    def runs(h: Column, length: int) -> Column:
        """Hashes elements side by side, which gives the same as hashing a slice and takes a third less time."""
        starts = F.sequence(F.lit(0), F.size(h) - length)
        found = F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(length)]))
        return F.when(F.size(h) >= length, found).otherwise(F.array().cast("array<bigint>"))

    if not lengths:
        return _with(hashed, lambda h: _runs(h, lengths, F.xxhash64, "bigint"))
    return _with(hashed, lambda h: F.concat(*[runs(h, n) for n in lengths]) if len(lengths) > 1 else runs(h, lengths[0]))


def _sketches(items: DataFrame, containment: float) -> DataFrame:
    """The MinHash sketch of each item: its shingles with the smallest hashes.

    Items are partitioned by size, in powers of two. All of a partition keep as many
    hashes as its largest possible item needs: a text may miss ``size * (1 -
    containment)`` shingles of an item, so one more than that always leaves a hit.
    """
    size = F.col("n_shingles")
    largest = F.pow(F.lit(2), F.ceil(F.log2(size)))
    needed = (F.floor(largest * (1 - containment) + 1e-9) + 1).cast("int")
    return items.select(F.explode(F.slice("hashes", F.lit(1), needed)).alias("hash")).distinct()


def find_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, containment: float = LEAST_CONTAINMENT
) -> DataFrame:
    """Texts that hold at least ``containment`` of an item's five-word shingles.

    Returns one row per distinct document text and item: ``text_key``, ``item_id``,
    ``n_shingles`` (of the item) and ``n_found``. ``text_key`` is
    ``shared.text_key(text)``, so equal texts are judged once and every copy can be
    looked up, whatever its id.

    Null and empty texts and items match nothing. An item of fewer than five words is
    one shingle, and texts are searched for runs of its length as well, so it is found
    wherever its words stand together. Repeated items are reported once per ``item_id``.
    """
    text = F.col("text")
    items = benchmark.select("item_id", run_length(text_words(text)).alias("length"), shingles(text).alias("item_shingles"), F.array_distinct(shingle_hashes(text)).alias("h"))
    items = items.select("item_id", "length", "item_shingles", F.size("h").alias("n_shingles"), F.array_sort("h").alias("hashes"))
    items = durable(items.where("n_shingles > 0").distinct())
    sketches = durable(_sketches(items, containment))
    lengths = sorted(r["length"] for r in items.select("length").distinct().collect()) or [SHINGLE_WORDS]
    hits = (
        documents.select("text", F.explode(shingle_hashes(text, lengths)).alias("hash"))
        .join(small_or_whole(sketches, sketches.count()), "hash", "left_semi")
        .select("text")
        .distinct()
    )
    found = hits.select(text_key(text).alias("text_key"), shingles(text, lengths).alias("held"))
    wanted = items.select("item_id", "n_shingles", F.explode("item_shingles").alias("s"))
    return (
        found.select("text_key", F.explode("held").alias("s"))
        .join(small_or_whole(wanted, wanted.count()), "s")
        .groupBy("text_key", "item_id", "n_shingles")
        .agg(F.count("*").alias("n_found"))
        .where(F.col("n_found") >= containment * F.col("n_shingles") - 1e-9)
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents whose text holds no benchmark item; rows and columns are otherwise unchanged."""
    leaks = find_benchmark_items(documents, benchmark).select(F.col("text_key").alias("_leak")).distinct()
    return documents.join(leaks, text_key(F.col("text")) == F.col("_leak"), "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share found."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    leaks = find_benchmark_items(documents, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return documents.select("doc_id", text_key(F.col("text")).alias("text_key")).join(leaks, "text_key").select(
        "doc_id", "item_id", "n_shingles", "n_found", (F.col("n_found") / F.col("n_shingles")).alias("containment")
    )
