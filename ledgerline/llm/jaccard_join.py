"""Groups documents whose five-word shingles are at least 75 % alike, by the rarest shingles they share."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.occurrences import DEALT, answers, batch_order, deal_documents, mark_repeated, send
from ledgerline.llm.shared import durable, text_key
from ledgerline.llm.text_hash import WORD_FACTOR, RollingHash, split_words
from ledgerline.operators.components import smallest_members

SHINGLE_WORDS = 5
#: Least similarity in per cent: 100 * intersection >= ALIKE * union.
ALIKE = 75
#: Numbers of documents that tell rarer shingles from more common ones.
COMMON = (64, 512, 4096, 32768, 262144)
#: Pivots of a large region, and documents of it that one task takes at a time.
PIVOTS, PART = 16, 512
#: A large region is split by the sizes of its sets, in steps of this ratio.
SIZE_STEP = 1.05

_SETS = "doc_id long, text_key binary, n_shingles long, set_key binary, tokens binary, n_first int"
_LINKS = "a binary, b binary"


def _shingle_sets(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, one text after the other, and where each text starts."""
    words = split_words(texts, lower=True)
    counts = np.diff(words.edges)
    size = np.minimum(np.repeat(counts, counts), SHINGLE_WORDS)
    starts = np.flatnonzero(words.room() >= size)
    hashes = RollingHash(words.hashes, WORD_FACTOR).between(starts, starts + size[starts])
    owner = np.repeat(np.arange(len(texts)), counts)[starts]
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[: len(hashes)]
    return hashes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _prefix(size: int | np.ndarray) -> int | np.ndarray:
    """In any common order, two sets that are alike share one of so many first shingles."""
    return size - (size * ALIKE + 99) // 100 + 1


def shingle_sets(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles`` and ``set_key`` per row, with ``tokens`` where a partner is possible.

    A document with more than a quarter of its shingles to itself has none. ``tokens``
    are the shingles that others have too, the less common first and then by hash;
    ``n_first`` of them suffice to find every partner.
    """
    dealt, buckets = deal_documents(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    rows = dealt.select("batch", "content", "doc_id", F.col("text").cast("binary").alias("text")).groupBy("batch")

    def offer(batch: pd.DataFrame) -> pd.DataFrame:
        hashes, _ = _shingle_sets(list(batch_order(batch)["text"]))
        return send(batch["batch"].iloc[0], hashes, buckets, exact=False)

    def select(batch: pd.DataFrame, marked: pd.DataFrame) -> pd.DataFrame:
        batch, out = batch_order(batch), []
        hashes, edges = _shingle_sets(list(batch["text"]))
        shared = answers(marked, hashes, buckets)
        common = sum(answers(marked, hashes, buckets, "often", i).astype(np.int8) for i in range(len(COMMON)))
        for doc_id, text, first, last in zip(batch["doc_id"], batch["text"], edges, edges[1:]):
            n, own = int(last - first), hashes[first:last]
            key = hashlib.blake2b(own.tobytes(), digest_size=16).digest()
            known = shared[first:last]
            alone, tokens, few = n - int(known.sum()), None, 0
            if n and 100 * (n - alone) >= ALIKE * n:
                tokens = own[known][np.argsort(common[first:last][known], kind="stable")].tobytes()
                few = _prefix(n) - alone  # shingles of its own come first of all
            out.append((doc_id, hashlib.md5(text or b"").digest(), n, key, tokens, few))
        frame = pd.DataFrame(out, columns=[c.split()[0] for c in _SETS.split(", ")])
        return frame.astype({"doc_id": "Int64"})

    marks = mark_repeated(rows.applyInPandas(offer, DEALT), exact=False, often=COMMON)
    return rows.cogroup(marks.groupBy("batch")).applyInPandas(select, _SETS)


class _Region:
    """Shingle sets side by side, to compare one set with all of them at once."""

    def __init__(self, keys: list[bytes], tokens: list[bytes], sizes: list[int]):
        self.keys, self.sizes = keys, np.array(sizes, np.int64)
        self.sets = [np.frombuffer(t, np.uint64) for t in tokens]
        self.vocabulary, self.places = np.unique(np.concatenate(self.sets), return_inverse=True)
        self.edges = np.concatenate([[0], np.cumsum([len(s) for s in self.sets])])

    def alike(self, tokens: np.ndarray, size: int) -> np.ndarray:
        """Whether each set is alike to the one given."""
        at = np.minimum(np.searchsorted(self.vocabulary, tokens), len(self.vocabulary) - 1)
        has = np.zeros(len(self.vocabulary), bool)
        has[at[self.vocabulary[at] == tokens]] = True
        both = np.diff(np.concatenate([[0], np.cumsum(has[self.places])])[self.edges])
        return 100 * both >= ALIKE * (self.sizes + size - both)


def _connected(region: _Region, among: int) -> list[tuple[int, int]]:
    """Links that connect the first ``among`` sets of a region as all their links would.

    Each set in turn is a pivot. A set that a pivot has drawn into its group is a
    pivot itself only for the sets still outside, so groups of near copies need few
    comparisons.
    """
    links, waiting = [], list(range(among))
    while waiting:
        group, outside = [waiting[0]], set(waiting[1:])
        while group and outside:
            pivot = group.pop()
            near = outside.intersection(np.flatnonzero(region.alike(region.sets[pivot], region.sizes[pivot])[:among]).tolist())
            links += [(pivot, other) for other in near]
            group += near
            outside -= near
        waiting = sorted(outside)
    return links


def _main_group(region: _Region, among: int) -> list[int]:
    """The largest connected group among the first sets of a region."""
    group = list(range(among))
    for a, b in _connected(region, among):
        old, new = group[b], group[a]
        group = [new if g == old else g for g in group]
    main = max(sorted(set(group)), key=group.count)
    return [i for i, g in enumerate(group) if g == main]


def _region_of(rows: pd.DataFrame) -> _Region:
    rows = rows.sort_values("set_key")
    return _Region(list(rows["set_key"]), list(rows["tokens"]), list(rows["n_shingles"]))


def _join_small(rows: pd.DataFrame) -> pd.DataFrame:
    """Links within each of the small regions that share a task."""
    links = []
    for _, members in rows.groupby("region"):
        region = _region_of(members)
        links += [(region.keys[a], region.keys[b]) for a, b in _connected(region, len(region.keys))]
    return pd.DataFrame(links, columns=["a", "b"])


def _join_pivots(members: pd.DataFrame, pivots: pd.DataFrame) -> pd.DataFrame:
    """Links part of a large region to its pivots; ``b`` is null for a member that must be compared further.

    Members near one of the connected pivots belong to one group, whatever links they
    have among themselves. Only pairs with a member outside that group are left.
    """
    if not len(members) or not len(pivots):
        return pd.DataFrame(columns=["a", "b"])
    centre, region = _region_of(pivots), _region_of(members)
    main, settled, links = _main_group(centre, len(centre.keys)), np.zeros(len(region.keys), bool), []
    for i in main:
        near = region.alike(centre.sets[i], centre.sizes[i])
        links += [(region.keys[j], centre.keys[i]) for j in np.flatnonzero(near & ~settled)]
        settled |= near
    links += [(centre.keys[a], centre.keys[b]) for a, b in _connected(centre, len(centre.keys))]
    return pd.DataFrame([*links, *((region.keys[j], None) for j in np.flatnonzero(~settled))], columns=["a", "b"])


def _join_rest(members: pd.DataFrame, rest: pd.DataFrame) -> pd.DataFrame:
    """Links members of a large region to those outside its main group."""
    if not len(members) or not len(rest):
        return pd.DataFrame(columns=["a", "b"])
    region, links = _region_of(members), []
    for key, tokens, size in zip(rest["set_key"], rest["tokens"], rest["n_shingles"]):
        near = np.flatnonzero(region.alike(np.frombuffer(tokens, np.uint64), size))
        links += [(key, region.keys[j]) for j in near if region.keys[j] != key]
    return pd.DataFrame(links, columns=["a", "b"])


def _counted(places: DataFrame) -> DataFrame:
    """Regions in which a pair is possible, with ``n_sets`` and ``n_inner``, the number of their inner sets."""
    sizes = places.groupBy("region").agg(F.count("*").alias("n_sets"), F.count_if("inner").alias("n_inner"))
    return places.join(sizes.where("n_sets > 1 AND n_inner > 0"), "region")


def _regions(sets: DataFrame) -> DataFrame:
    """``region``, ``set_key``, ``inner``, ``n_sets`` and ``n_inner``: where sets meet that may be alike.

    If a shingle is the first that two sets share, what follows it in either bounds
    what they have in common. That rules out most pairs that share only common
    shingles, as these come last. The smaller set of a pair that is left must be
    ``inner``: enough follows for a partner of its own size.
    """
    size, reach = F.col("n_shingles"), F.col("reach")
    inner = (100 + ALIKE) * reach >= 2 * ALIKE * size
    largest = F.floor((100 + ALIKE) * reach / ALIKE + 1e-9) - size  # partner that the reach allows
    smallest = F.ceil(size * ALIKE / 100 - 1e-9)

    first = F.udf(lambda blob, n: np.frombuffer(blob, np.int64)[:n].tolist(), "array<long>", useArrow=True)
    known = (F.octet_length("tokens") / 8).cast("int")
    starts = sets.select("set_key", "n_shingles", known.alias("known"), F.posexplode(first("tokens", "n_first")).alias("at", "token"))
    starts = starts.select("set_key", size.cast("int").alias("n_shingles"), (F.col("known") - F.col("at")).alias("reach"), "token")
    tokens = starts.groupBy("token").agg(
        F.min("set_key").alias("region"), F.count("*").alias("n"), F.min(F.when(inner, size)).alias("least")
    )
    places = starts.join(tokens.where("n > 1 AND least IS NOT NULL"), "token").where(largest >= F.greatest("least", smallest))
    places = places.groupBy("region", "set_key", "n_shingles").agg(F.max("reach").alias("reach"))
    places = durable(_counted(places.withColumn("inner", inner)))

    step = lambda n: F.floor(F.log(n.cast("double")) / math.log(SIZE_STEP))
    steps = F.explode(F.sequence(step(smallest), step(F.least(largest, size)))).alias("step")
    split = places.where(F.col("n_sets") > PART).select("region", "set_key", "inner", step(size).alias("own"), steps)
    split = split.select(
        F.concat("region", F.col("step").cast("string").cast("binary")).alias("region"),
        "set_key",
        (F.col("inner") & (F.col("step") == F.col("own"))).alias("inner"),
    )
    whole = places.where(F.col("n_sets") <= PART).select("region", "set_key", "inner", "n_sets", "n_inner")
    return whole.unionByName(_counted(split))


def link_sets(sets: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between set keys that connect all sets that are alike, and only these.

    ``sets`` has distinct ``set_key`` with ``n_shingles``, ``tokens`` and ``n_first``.
    Two sets that are alike share one of their first shingles, so they meet in its
    region; shingles with the same smallest set share a region. A large region is
    split by size, a set going wherever a smaller partner may be. If it is still
    large, its parts are joined with a few pivots first, and then with the sets that
    these leave open. Each pair has an inner set, so others are compared with inner
    ones only.
    """
    slots = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    placed = durable(_regions(sets)).join(sets.drop("n_first"), "set_key")
    slot = F.pmod(F.xxhash64("region"), F.lit(slots))
    small = placed.where(F.col("n_sets") <= PART).groupBy(slot.alias("slot")).applyInPandas(_join_small, _LINKS)

    inner_parts = F.ceil(F.col("n_inner") / PART)
    outer_parts = F.ceil((F.col("n_sets") - F.col("n_inner")) / PART)
    deal = lambda parts: F.pmod(F.xxhash64("set_key"), F.greatest(parts, F.lit(1)))
    part = F.when(F.col("inner"), deal(inner_parts)).otherwise(inner_parts + deal(outer_parts))
    large = durable(placed.where(F.col("n_sets") > PART).withColumn("part", part))
    members = large.groupBy("region", "part")

    def copies(rows: DataFrame, parts: Column) -> DataFrame:
        """A copy of the rows for each of the first parts of their region, in columns of its own."""
        part = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part")
        rows = rows.select(*(F.col(c).alias(c) for c in ("region", "set_key", "n_shingles", "tokens")), part)
        return rows.groupBy("region", "part")

    lowest = F.row_number().over(Window.partitionBy("region").orderBy(F.desc("inner"), "set_key"))
    centres = large.withColumn("place", lowest).where(F.col("place") <= PIVOTS).drop("place")
    settled = durable(
        members.cogroup(copies(centres, inner_parts + outer_parts)).applyInPandas(
            lambda key, a, b: _join_pivots(a, b).assign(region=key[0]), f"{_LINKS}, region binary"
        )
    )
    rest = large.join(settled.where("b IS NULL").select("region", F.col("a").alias("set_key")), ["region", "set_key"])
    facing = F.when(F.col("inner"), inner_parts + outer_parts).otherwise(inner_parts)
    last = members.cogroup(copies(rest, facing)).applyInPandas(_join_rest, _LINKS)
    return small.unionByName(settled.where("b IS NOT NULL").select("a", "b")).unionByName(last)


def group_documents(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key``, ``n_shingles``, ``component_id`` and ``group``.

    Words lie between ASCII white space, with A-Z lower-cased. Two documents are
    linked when their sets of five-word shingles are at least ``ALIKE`` per cent
    alike; fewer words are one shingle. ``component_id`` is the smallest ``doc_id``
    that links reach. Null, empty and blank texts have no shingles and no links.
    Repeated rows are linked with each other; a group without any id has a null
    ``component_id``. ``group`` tells groups apart even where ids repeat, and is null
    without shingles.
    """
    sets = durable(shingle_sets(documents))
    distinct = sets.where("tokens IS NOT NULL").drop("doc_id", "text_key").dropDuplicates(["set_key"])
    joined = smallest_members(link_sets(distinct))
    owned = sets.drop("tokens", "n_first").join(joined, F.col("set_key") == F.col("node"), "left")
    owned = owned.withColumn("group", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_key")))
    # written out, so that Spark can split the join on a group of very many documents
    least = durable(owned.where("`group` IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("least")))
    smallest = F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("least"))
    return owned.join(least, "group", "left").select(
        "doc_id", "text_key", "n_shingles", smallest.alias("component_id"), "group"
    )


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents without those that are alike to one that stays.

    Of each group the row with the smallest ``doc_id`` stays, of equal ids one.
    Texts without words stay. All columns are unchanged.
    """
    groups = group_documents(documents)
    rows = F.struct("doc_id", "text_key")
    kept = groups.where("`group` IS NOT NULL").groupBy("group").agg(F.min(rows).alias("kept"))
    kept = kept.select(F.col("kept.doc_id").alias("_doc"), F.col("kept.text_key").alias("_key"))
    wordless = F.coalesce(F.col("text"), F.lit("")).rlike(r"\A[\x20\x09-\x0D]*\z")
    # the row travels in one column, so none of its names can clash with those here
    marked = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), "doc_id",
        text_key(F.col("text")).alias("text_key"), wordless.alias("wordless"),
    )
    same = (F.col("text_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_doc"))
    staying = marked.where("NOT wordless").join(kept, same, "left_semi").dropDuplicates(["doc_id", "text_key"])
    return staying.unionByName(marked.where("wordless")).select("row.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of shingles and the group of near copies it belongs to."""
    groups = group_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return groups.select("doc_id", "n_shingles", "component_id")
