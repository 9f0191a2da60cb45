"""The tree of all openings that conversations share, with totals of every subtree.

A node is a sequence of first turns. Totals go up the tree by time-forward processing:
nodes are sorted with the deepest first, and each sends its totals to its parent through
a priority queue, from which the parent takes them when its turn comes. So a task reads
its nodes once, in order, and needs memory for part of the queue only.

The tree is split where openings become rare. An opening that many conversations share
belongs to the top; of such nodes there are at most ``TOP_NODES``. What hangs below the
top are shards that tasks work on side by side, however many conversations start alike.
The totals of the shards' roots are then added up and passed on within the top.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import durable

ROOT = bytes(16)
TOP_NODES = 4096
#: Messages that a task keeps in memory; more go to its disk.
QUEUE_ENTRIES = 500_000
#: Conversation ids from one multiple of 2^12 to the next are joined before they are hashed.
ID_BITS = 12
NO_IDS = hashlib.sha256(b"").hexdigest()

STEPS = "conv_id long, depth long, node binary, parent binary, words long"
NODES = "node binary, parent binary, depth long, conv_id long, n_convs long, shard binary"
TOTALS = "n_children long, n_leaves long, saved_tokens long"


class SpillingQueue:
    """A priority queue, smallest first, that keeps at most ``most`` entries in memory.

    When it is full, the larger half moves to an unnamed file as a sorted run. Such files
    serve one task only and go with it.
    """

    def __init__(self, most: int = QUEUE_ENTRIES):
        self.most = most
        self.entries: list[tuple] = []
        self.runs: list[tuple[tuple, int, Iterator[tuple]]] = []
        self.spilled = 0

    def push(self, entry: tuple) -> None:
        heapq.heappush(self.entries, entry)
        if len(self.entries) > self.most:
            self.entries.sort()
            half = len(self.entries) // 2
            self._open(self._written(self.entries[half:]))
            del self.entries[half:]

    @staticmethod
    def _written(entries: list[tuple]) -> Iterator[tuple]:
        file = tempfile.TemporaryFile()
        for entry in entries:
            pickle.dump(entry, file)
        file.seek(0)

        def read() -> Iterator[tuple]:
            with file:
                for _ in range(count):
                    yield pickle.load(file)

        count = len(entries)
        return read()

    def _open(self, run: Iterator[tuple]) -> None:
        first = next(run, None)
        if first is not None:
            self.spilled += 1
            heapq.heappush(self.runs, (first, self.spilled, run))

    def first(self) -> tuple | None:
        heads = [heap[0] for heap in (self.entries, [self.runs[0][0]] if self.runs else []) if heap]
        return min(heads, default=None)

    def pop(self) -> tuple:
        if self.runs and (not self.entries or self.runs[0][0] < self.entries[0]):
            entry, _, run = heapq.heappop(self.runs)
            self._open(run)
            return entry
        return heapq.heappop(self.entries)


def follow_turns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Names the node of each turn; turns come sorted by conversation and then by order."""
    conversation, node, depth = None, ROOT, 0
    for batch in batches:
        depths, nodes, parents = [], [], []
        for conv_id, turn in zip(batch["conv_id"].tolist(), batch["content"]):
            if conv_id != conversation:
                conversation, node, depth = conv_id, ROOT, 0
            parents.append(node)
            node, depth = hashlib.blake2b(node + turn, digest_size=16).digest(), depth + 1
            nodes.append(node)
            depths.append(depth)
        yield pd.DataFrame(
            {"conv_id": batch["conv_id"], "depth": depths, "node": nodes, "parent": parents, "words": batch["words"]}
        )


def pass_totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds ``TOTALS`` to nodes that come sorted by shard, deepest first, then by name.

    Nodes come with totals that already reached them (``n_children``, ``n_leaves``) and,
    in ``saved_tokens``, their own savings with those that reached them.
    """
    queue = SpillingQueue()
    for batch in batches:
        totals = []
        columns = ("node", "parent", "depth", "shard", "n_children", "n_leaves", "saved_tokens")
        for node, parent, depth, shard, children, leaves, saved in zip(*(batch[c].tolist() for c in columns)):
            while (message := queue.first()) is not None and message[:2] == (-depth, node):
                queue.pop()
                children, leaves, saved = children + 1, leaves + message[2], saved + message[3]
            leaves = leaves or 1
            totals.append((children, leaves, saved))
            if node != shard:
                queue.push((1 - depth, parent, leaves, saved))
        yield batch.assign(**dict(zip(("n_children", "n_leaves", "saved_tokens"), zip(*totals))))


def up_the_tree(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the totals of their subtrees; each shard is worked on by one task."""
    by_level = nodes.repartition("shard").sortWithinPartitions("shard", F.desc("depth"), "node")
    return by_level.select(*(c.split()[0] for c in f"{NODES}, {TOTALS}".split(", "))).mapInPandas(
        pass_totals, f"{NODES}, {TOTALS}"
    )


def digest_ids(ends: DataFrame) -> DataFrame:
    """For each ``node``, the SHA-256 of its ``conv_id`` in ascending order, joined by commas.

    Neighbouring ids are joined first, in parallel; a node's digest then takes one row for
    thousands of them, and no task holds them all.
    """

    def hash_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            done = []
            for name, ids in zip(batch["node"], batch["ids"]):
                if name == node:
                    digest.update(b",")
                else:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = name, hashlib.sha256()
                digest.update(ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])

    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    stretches = ends.groupBy("node", F.shiftright("conv_id", ID_BITS).alias("stretch")).agg(ids.alias("ids"))
    in_order = stretches.repartition("node").sortWithinPartitions("node", "stretch").select("node", "ids")
    return in_order.mapInPandas(hash_stretches, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns (role and text), the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``conversations`` may list
    further ``conv_id`` that have no turns. Returns ``conv_id`` (the smallest that starts so),
    ``depth`` (number of turns), ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` (of the subtree), ``saved_tokens`` (words that need not be computed again
    when each shared turn of the subtree is computed once), ``ends_sha256`` (digest of the
    ids of conversations that end here) and the names ``node`` and ``parent``.

    Turns are ordered by ``turn``, null first; equal ones by a digest of their content, so
    repeated rows are turns of their own. Null roles and texts count as empty, other columns
    are ignored, and rows without ``conv_id`` are left out. Without any conversation there
    are no nodes. Whole texts are read, but only their digests move between tasks.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    content = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    known = turns.where("conv_id IS NOT NULL")
    brief = known.select(F.col("conv_id").cast("long"), "turn", content.alias("content"), words.alias("words"))
    # by a hash of the id: Spark 4.1 may leave out a repartition by a plain column after a union, though the rows lie apart
    in_order = brief.repartition(F.xxhash64("conv_id")).sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "content")
    steps = durable(in_order.drop("turn").mapInPandas(follow_turns, STEPS))

    nodes = steps.groupBy("node", "parent", "depth", "words").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")
    )
    nodes = durable(nodes.withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("words")).drop("words"))
    # each step counts for one node, so fewer than TOP_NODES have more than this share of them
    rare = F.col("n_convs") <= -(-steps.count() // TOP_NODES)
    common = nodes.where(~rare)

    # a rare node lies below the first rare one on the way of any conversation that passes it
    marked = steps.join(F.broadcast(common.select("node", F.lit(True).alias("common"))), "node", "left")
    rare_depth = F.when(F.col("common").isNull(), F.col("depth"))
    ways = durable(marked.groupBy("conv_id").agg(
        F.max_by("node", "depth").alias("last"), F.min_by("node", rare_depth).alias("shard"), F.min(rare_depth).alias("from"),
    ))
    nothing_yet = {"n_children": F.lit(0).cast("long"), "n_leaves": F.lit(0).cast("long")}
    shards = durable(up_the_tree(nodes.where(rare).join(ways.select("conv_id", "shard"), "conv_id").withColumns(nothing_yet)))

    all_ids = ways.select("conv_id", "last")
    if conversations is not None:
        listed = conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct()
        all_ids = all_ids.join(listed, "conv_id", "full")
    ends = all_ids.select("conv_id", F.coalesce("last", F.lit(ROOT)).alias("node"))
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"),
        "conv_id", "n_convs", F.lit(0).cast("long").alias("saved_tokens"),
    )
    arrived = shards.where("node = shard").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("arrived")
    )
    top = common.unionByName(root).join(arrived, "node", "left").na.fill(0, ["n_children", "n_leaves", "arrived"])
    top = top.withColumn("saved_tokens", F.col("saved_tokens") + F.col("arrived")).withColumn("shard", F.lit(ROOT))

    done = durable(shards.unionByName(up_the_tree(top)))
    parents = done.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return done.join(parents, "parent", "left").join(digest_ids(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"), "node", "parent",
    )
