"""Removes byte strings that occur more than once, found in sorted suffixes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.occurrences import MARKED, answers, batch_order, deal_documents, deal_order
from ledgerline.llm.text_hash import BYTE_FACTOR, RollingHash, byte_hashes

LEAST_BYTES = 200
#: Bytes of the short strings from which each stretch takes its anchor.
ANCHOR_BYTES = 48
#: An anchor with more contexts than this is too much for one task to sort.
CROWDED = 4096

_PAIRS = "batch long, bucket int, anchors binary, contexts binary"
_TEXTS = "batch long, bucket int, lengths binary, texts binary, note binary"
_CLEANED = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in sorted order, by the difference cover of 3.

    The suffixes that start at two of every three places are sorted first: by their
    first three symbols and, where these repeat, by recursion on the names of the
    triples. The others then need only one symbol and the order of what follows, and
    a binary search merges them in. ``symbols`` are positive.
    """
    n = len(symbols)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), np.int64)
    text = np.concatenate([symbols, np.zeros(3, np.int64)]).astype(np.int64)
    _, text = np.unique(text, return_inverse=True)  # small ranks, with 0 for the end
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    wide = int(text.max()) + 1
    heads = text[sample] * wide + text[sample + 1]
    if wide > 1 << 20:  # three such symbols do not fit 63 bits, so two are named first
        heads = np.unique(heads, return_inverse=True)[1]
    triples = heads * wide + text[np.minimum(sample + 2, n + 2)]
    found, names = np.unique(triples, return_inverse=True)
    if len(found) < len(sample):
        order = suffix_order(names + 1)
        names = np.empty(len(sample), np.int64)
        names[order] = np.arange(len(sample))
    rank = np.zeros(n + 4, np.int64)
    rank[sample] = names + 1
    by_rank = np.empty(len(sample), np.int64)
    by_rank[names] = sample
    steps = len(sample) + 2
    first = np.arange(0, n, 3)
    one_more = lambda i: text[i] * steps + rank[i + 1]
    first = first[np.argsort(one_more(first), kind="stable")]
    sorted_ones, sorted_twos = by_rank[by_rank % 3 == 1], by_rank[by_rank % 3 == 2]
    pair = lambda i: text[i] * wide + text[i + 1]
    pairs = np.unique(pair(sorted_twos))
    before = np.searchsorted(one_more(sorted_ones), one_more(first))
    # two symbols and a rank do not fit one number, so pairs are named: odd if known, else the even number between
    name = lambda i: np.searchsorted(pairs, pair(i)) + np.searchsorted(pairs, pair(i), "right")
    two_more = lambda i: name(i) * steps + rank[i + 2]
    before = before + np.searchsorted(two_more(sorted_twos), two_more(first))
    out = np.full(len(sample) + len(first), -1, np.int64)
    out[before + np.arange(len(first))] = first
    out[out < 0] = by_rank
    return out[out < n]


def repeated_starts(texts: list[bytes], size: int) -> np.ndarray:
    """For every place of the joined texts, whether its next ``size`` bytes also start elsewhere.

    Strings do not cross from one text into the next.
    """
    joined = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(lengths)
    room = np.repeat(ends, lengths) - np.arange(len(joined))
    order = suffix_order(joined.astype(np.int64) + 1)
    order = order[room[order] >= size]
    prefix = RollingHash(byte_hashes(joined), BYTE_FACTOR).windows(size)[order]
    same = prefix[1:] == prefix[:-1]
    found = np.zeros(len(joined), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


class _Stretches:
    """The windows of a batch of texts, grouped into stretches that share an anchor.

    Each window is anchored at the short string in it with the smallest hash, so
    equal windows have equal anchors wherever they are. Neighbouring windows mostly
    share theirs; together they are a stretch, and the bytes they cover its context.
    """

    def __init__(self, texts: list[bytes | None], size: int):
        self.texts, self.size = [t or b"" for t in texts], size
        self.joined = b"".join(self.texts)
        self.lengths = np.array([len(t) for t in self.texts], np.int64)
        self.edges = np.concatenate([[0], np.cumsum(self.lengths)])
        short = min(ANCHOR_BYTES, size)
        hashes = RollingHash(byte_hashes(np.frombuffer(self.joined, np.uint8)), BYTE_FACTOR)
        grams, total = hashes.windows(short), len(self.joined)
        room = np.repeat(self.edges[1:], self.lengths) - np.arange(total)
        starts = np.flatnonzero(room >= size)
        if not len(starts):
            self.first = self.last = self.anchors = self.contexts = np.empty(0, np.uint64)
            return
        places = np.uint64(max(1, int(len(grams)).bit_length()))
        least = (grams >> places << places) | np.arange(len(grams), dtype=np.uint64)
        width, done = size - short + 1, 1
        while 2 * done <= width:
            least = np.minimum(least[: len(least) - done], least[done:])
            done *= 2
        if width > done:
            least = np.minimum(least[: len(least) - width + done], least[width - done :])
        anchor = (least[starts] & ((np.uint64(1) << places) - np.uint64(1))).astype(np.int64)
        new = np.append(True, (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1))
        self.first = starts[new]
        self.last = starts[np.append(np.flatnonzero(new)[1:], len(starts)) - 1]
        self.anchors = grams[anchor[new]]
        self.contexts = hashes.between(self.first, self.last + size)

    def context(self, i: int) -> bytes:
        return self.joined[self.first[i] : self.last[i] + self.size]

    def windows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The start and the hash of every window of some stretches."""
        if not len(chosen):
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        counts = self.last[chosen] + 1 - self.first[chosen]
        starts = np.repeat(self.first[chosen] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        hashes = RollingHash(byte_hashes(np.frombuffer(self.joined, np.uint8)), BYTE_FACTOR)
        return starts, hashes.between(starts, starts + self.size)


def _split(values: np.ndarray, order: np.ndarray, ends: np.ndarray) -> list[bytes]:
    return [x.tobytes() for x in np.split(values[order], ends[:-1])]


def _compare(rows: pd.DataFrame, most: int) -> pd.DataFrame:
    """Marks stretches whose whole context is repeated, and those to be compared byte by byte.

    Of an anchor with several contexts, each is compared once, whatever its copies.
    A further bit is set where these are more than ``most``.
    """
    anchors = np.frombuffer(b"".join(rows["anchors"]), np.uint64)
    contexts = np.frombuffer(b"".join(rows["contexts"]), np.uint64)
    order = np.lexsort((contexts, anchors))
    a, c = anchors[order], contexts[order]
    new_anchor = np.append(True, a[1:] != a[:-1])
    new_context = new_anchor | np.append(True, c[1:] != c[:-1])
    group = np.cumsum(new_context) - 1
    repeated = np.bincount(group)[group] > 1
    anchor_group = np.cumsum(new_anchor) - 1
    contexts_of = np.bincount(anchor_group, new_context)[anchor_group]
    whole, open_, crowded = np.zeros((3, len(a)), bool)
    whole[order], open_[order] = repeated, (contexts_of > 1) & new_context
    crowded[order] = (contexts_of > most) & new_context
    cuts = np.cumsum([len(x) // 8 for x in rows["anchors"]])[:-1]
    pack = lambda bits: [np.packbits(x).tobytes() for x in np.split(bits, cuts)]
    further = [a + b for a, b in zip(pack(open_), pack(crowded))]
    return pd.DataFrame(
        {"batch": rows["batch"], "bucket": rows["bucket"], "marks": pack(whole), "often": further, "note": b""}
    )


def _sort_contexts(rows: pd.DataFrame, size: int) -> pd.DataFrame:
    """Marks the bytes of each context at which a repeated string starts."""
    lengths = [np.frombuffer(x, np.int64) for x in rows["lengths"]]
    texts = [
        text[end - n : end] for text, ns in zip(rows["texts"], lengths) for n, end in zip(ns.tolist(), np.cumsum(ns).tolist())
    ]
    found = repeated_starts(texts, size) if texts else np.empty(0, bool)
    cuts = np.cumsum([len(x) for x in rows["texts"]])[:-1]
    marks = [np.packbits(x).tobytes() for x in np.split(found, cuts)]
    return pd.DataFrame({"batch": rows["batch"], "bucket": rows["bucket"], "marks": marks, "often": b"", "note": rows["note"]})


def _match_windows(rows: pd.DataFrame) -> pd.DataFrame:
    """Marks the window hashes that occur more than once."""
    _, places, counts = np.unique(np.frombuffer(b"".join(rows["texts"]), np.uint64), return_inverse=True, return_counts=True)
    cuts = np.cumsum([len(x) // 8 for x in rows["texts"]])[:-1]
    marks = [np.packbits(x).tobytes() for x in np.split(counts[places] > 1, cuts)]
    return pd.DataFrame({"batch": rows["batch"], "bucket": rows["bucket"], "marks": marks, "often": b"", "note": b""})


def remove_repeated_bytes(documents: DataFrame, size: int = LEAST_BYTES) -> DataFrame:
    """Removes every byte inside a string of ``size`` bytes that also starts somewhere else.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes) and ``kept`` (the other bytes, joined) for each input row. Texts are UTF-8;
    a cut may fall inside a character, so ``kept`` is binary. Strings are judged on
    the input, in the same document too, and never cross documents.

    Sorting all suffixes would move the corpus many times over, so stretches of text
    are first compared as wholes. What has no equal anchor anywhere is unique, and a
    context found twice is a repeat. Only contexts that are neither are sorted, those
    of one anchor together: difference-cover suffix sorting, then a comparison of
    neighbouring prefixes. A line that very many documents hold gives its anchor more
    contexts than one task can sort; their windows are dealt out by their own hashes.

    Null and empty texts have no bytes. Repeated rows are repeats of each other,
    whatever their ids; null ids are kept.
    """
    dealt, buckets = deal_documents(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    rows = dealt.select("batch", "content", "doc_id", F.col("text").cast("binary").alias("text")).groupBy("batch")

    def offer(batch: pd.DataFrame) -> pd.DataFrame:
        found = _Stretches(list(batch_order(batch)["text"]), size)
        order, ends = deal_order(found.anchors, buckets)
        parts = zip(_split(found.anchors, order, ends), _split(found.contexts, order, ends))
        sent = [(batch["batch"].iloc[0], k, a, c) for k, (a, c) in enumerate(parts) if a]
        return pd.DataFrame(sent, columns=["batch", "bucket", "anchors", "contexts"])

    def opened(found: _Stretches, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Stretches to be sorted, by bucket, and where each bucket ends."""
        chosen = np.flatnonzero(marks)
        order, ends = deal_order(found.anchors[chosen], buckets)
        return chosen[order], ends

    def submit(batch: pd.DataFrame, marked: pd.DataFrame) -> pd.DataFrame:
        sent = []
        if len(batch) and len(marked):
            found, number = _Stretches(list(batch_order(batch)["text"]), size), batch["batch"].iloc[0]
            whole = answers(marked, found.anchors, buckets)
            open_, crowded = (answers(marked, found.anchors, buckets, "often", i) for i in (0, 1))
            open_ &= ~crowded
            order, ends = opened(found, open_)
            for k, chosen in enumerate(np.split(order, ends[:-1])):
                if len(chosen):
                    texts = [found.context(i) for i in chosen]
                    lengths = np.array([len(t) for t in texts], np.int64).tobytes()
                    sent.append((number, k, lengths, b"".join(texts), b""))
            _, hashes = found.windows(np.flatnonzero(crowded))
            order, ends = deal_order(hashes, buckets)
            parts = enumerate(_split(hashes, order, ends), buckets)  # numbered after the buckets of contexts
            sent += [(number, k, b"", part, b"") for k, part in parts if part]
            sent.append((number, -1, b"", b"", np.packbits([whole, open_, crowded], axis=1).tobytes()))
        return pd.DataFrame(sent, columns=["batch", "bucket", "lengths", "texts", "note"])

    def clean(batch: pd.DataFrame, marked: pd.DataFrame) -> pd.DataFrame:
        batch = batch_order(batch)
        found = _Stretches(list(batch["text"]), size)
        total = len(found.joined)
        edge = np.zeros(total + 1, np.int64)
        if len(found.anchors) and len(marked):
            marks = marked.set_index("bucket")
            note = np.frombuffer(marks.at[-1, "note"], np.uint8).reshape(3, -1)
            whole, open_, crowded = np.unpackbits(note, axis=1, count=len(found.anchors)).astype(bool)
            np.add.at(edge, found.first[whole], 1)
            np.add.at(edge, found.last[whole] + size, -1)
            order, ends = opened(found, open_)
            for k, chosen in enumerate(np.split(order, ends[:-1])):
                if len(chosen):
                    lengths = found.last[chosen] + size - found.first[chosen]
                    bits = np.unpackbits(np.frombuffer(marks.at[k, "marks"], np.uint8), count=lengths.sum())
                    at = np.flatnonzero(bits)
                    shift = np.repeat(found.first[chosen] - (np.cumsum(lengths) - lengths), lengths)
                    np.add.at(edge, at + shift[at], 1)
                    np.add.at(edge, at + shift[at] + size, -1)
            starts, hashes = found.windows(np.flatnonzero(crowded))
            order, ends = deal_order(hashes, buckets)
            for k, chosen in enumerate(np.split(order, ends[:-1]), buckets):
                if len(chosen):
                    bits = np.unpackbits(np.frombuffer(marks.at[k, "marks"], np.uint8), count=len(chosen))
                    at = starts[chosen[bits.astype(bool)]]
                    np.add.at(edge, at, 1)
                    np.add.at(edge, at + size, -1)
        gone = np.cumsum(edge)[:total] > 0
        data, out = np.frombuffer(found.joined, np.uint8), []
        for doc_id, first, last in zip(batch["doc_id"], found.edges, found.edges[1:]):
            own = gone[first:last]
            spans = int((own & ~np.append(False, own[:-1])[: len(own)]).sum())
            out.append((doc_id, len(own), int(own.sum()), spans, data[first:last][~own].tobytes()))
        frame = pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
        return frame.astype({"doc_id": "Int64"})

    def match(sent: pd.DataFrame) -> pd.DataFrame:
        return _match_windows(sent) if sent["bucket"].iloc[0] >= buckets else _sort_contexts(sent, size)

    most = CROWDED
    marks = rows.applyInPandas(offer, _PAIRS).groupBy("bucket").applyInPandas(lambda x: _compare(x, most), MARKED)
    contexts = rows.cogroup(marks.groupBy("batch")).applyInPandas(submit, _TEXTS)
    group = F.when(F.col("bucket") < 0, -1 - F.col("batch")).otherwise(F.col("bucket"))
    repeats = contexts.groupBy(group.alias("group")).applyInPandas(match, MARKED)
    return rows.cogroup(repeats.groupBy("batch")).applyInPandas(clean, _CLEANED)


def document_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, those in repeated strings, and a digest of the bytes that stay."""
    cleaned = remove_repeated_bytes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
