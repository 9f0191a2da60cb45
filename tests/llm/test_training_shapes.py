"""Fill-in-the-middle texts, packing in order, and the tree of shared openings, each against a plain version."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from ledgerline.llm import window_packing
from ledgerline.llm.conversation_trie import SpillingQueue, prefix_trie
from ledgerline.llm.fill_in_middle import document_infills, fill_in_middle, restore_text
from ledgerline.llm.packing import load_tokenizer, token_ids
from ledgerline.llm.window_packing import best_windows, cut_places, document_windows, pack_in_order

WORDS = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
ODD_TEXTS = [
    None, "", " ", "\n\n", "one", " one ", "é 漢字 \t naïve 🙂\n", "holds <S> a mark", "<P", "a b c", "x " * 5000, "same text", "same text",
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def arranged(key, text):
    units = re.findall(WORDS, text)
    a, b, whether, which = (int(sha(f"42:{key}")[k : k + 8], 16) for k in range(0, 32, 8))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or whether % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if which % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle_matches_plain_slicing(spark):
    rows = [(i, t, "old") for i, t in enumerate(ODD_TEXTS * 8)]
    made = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, fim_form string"))
    back = restore_text(made["fim_text"], made["fim_form"]).alias("back")
    for r in made.select("*", back).collect():
        expected = arranged(r.doc_id, r.text or "")
        assert (r.fim_units, r.fim_form, r.fim_prefix_chars, r.fim_middle_chars, r.fim_text) == expected
        assert r.fim_sha256 == sha(r.fim_text) and r.back == (r.text or "")
    assert {r.fim_form for r in made.collect()} == {"plain", "psm", "spm"}
    assert fill_in_middle(made.limit(0)).count() == 0


def test_fill_in_middle_with_null_keys_and_other_shares(spark):
    rows = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (1, "d e f")], "doc_id long, text string")
    made = fill_in_middle(rows, percent=100, suffix_first=0).collect()
    assert {r.fim_form for r in made} == {"psm"} and made[0].fim_text == made[1].fim_text


def test_registered_fill_in_middle(spark, tmp_path):
    spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in document_infills(spark, str(tmp_path)).collect():
        text = ODD_TEXTS[r.doc_id] or ""
        *expected, output = arranged(r.doc_id, text)
        assert [r.n, r.form, r.prefix_chars, r.middle_chars] == expected
        assert (r.output_sha256, r.restored_sha256) == (sha(output), sha(text))


def padding(length, capacity):
    return 0 if length & (length - 1) == 0 else capacity - length


def test_windows_cost_least(monkeypatch):
    monkeypatch.setattr(window_packing, "SHORTEST_FREE", 1)
    draw = random.Random(3)
    for _ in range(60):
        places = [0, *sorted(draw.sample(range(1, 200), 70)), 200]
        costs = [draw.choice([1, 2, 8]) for _ in places]
        least = [0] + [10**9] * 71
        for k in range(1, 72):
            near = [i for i in range(k) if places[k] - places[i] <= 32]
            least[k] = min(least[i] + padding(places[k] - places[i], 32) for i in near) + costs[k]
        chosen = best_windows(places, costs, 32)
        at = [places.index(place) for place in chosen]
        assert sum(padding(b - a, 32) for a, b in zip(chosen, chosen[1:])) + sum(costs[k] for k in at[1:]) == least[-1]


def test_long_sentences_can_be_cut():
    ends = np.zeros(10, bool)
    ends[7] = True
    places, costs = cut_places(np.array([1] * 50 + [7] + [1] * 9), np.array([0, 60]), ends)
    assert places.tolist() == [0, 16, 32, 48, 51, 60]
    assert costs.tolist() == [1, 8, 8, 8, 2, 1]


@pytest.mark.parametrize("stretch", [1 << 20, 2000])
def test_packing_in_order_keeps_every_token(spark, monkeypatch, tmp_path, stretch):
    monkeypatch.setattr(window_packing, "STRETCH_TOKENS", stretch)
    folder = os.environ["TOKENIZER_DIR"]
    texts = [*ODD_TEXTS, *("It is so. Or not? " * n for n in range(40, 90)), "no end " * 4000]
    rows = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, start long").coalesce(1)
    packed = pack_in_order(rows, folder).collect()
    tokenizer, documents, sequences = load_tokenizer(folder), defaultdict(list), defaultdict(int)
    for r in packed:
        assert r.start == sum(map(len, documents[r.doc_id])) and r.offset == sequences[r.sequence_id]
        documents[r.doc_id].append(np.frombuffer(r.token_bytes, "<u4"))
        sequences[r.sequence_id] += r.length
        assert len(documents[r.doc_id][-1]) == r.length
    assert [r.doc_id for r in packed] == sorted(r.doc_id for r in packed)
    for i, text in enumerate(texts):
        assert np.array_equal(np.concatenate(documents[i]), token_ids(text, tokenizer, folder, 0))
    total = sum(sequences.values())
    assert max(sequences.values()) <= 1024
    assert sum(padding(n, 1024) for n in sequences.values()) <= 0.02 * total + 1024 * (total // stretch + 1)


def test_registered_packing_in_order(spark, tmp_path):
    spark.createDataFrame([(1, None), (2, "a b. " * 900)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    folder = os.environ["TOKENIZER_DIR"]
    found = document_windows(spark, str(tmp_path))
    ids = {i: token_ids(t, load_tokenizer(folder), folder, 0) for i, t in ((1, None), (2, "a b. " * 900))}
    for r in found.collect():
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
    assert {r[0]: r[1] for r in found.groupBy("doc_id").agg({"length": "sum"}).collect()} == {i: len(x) for i, x in ids.items()}


def test_million_blanks_are_tokenised():
    folder = os.environ["TOKENIZER_DIR"]
    ids = token_ids("a" + " " * 1_000_000 + "b", load_tokenizer(folder), folder, 2)
    assert len(ids) == 1_000_002 and ids[-1] == 2


def test_queue_is_sorted_across_spills():
    draw, queue = random.Random(1), SpillingQueue(most=10)
    left, taken = [], []
    for step in range(2000):
        if draw.random() < 0.6 or not left:
            left.append((draw.randrange(100), step))
            queue.push(left[-1])
        else:
            assert queue.first() == min(left)
            taken.append(queue.pop())
            left.remove(taken[-1])
    assert queue.spilled and [queue.pop() for _ in left] == sorted(left) and queue.first() is None


def plain_trie(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[child] for child in children[node]]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        totals[node] = (sum(x[0] for x in below) or 1, (len(members[node]) - 1) * words + sum(x[1] for x in below))
        if node:
            children[node[:-1]].append(node)
    return {
        (
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]), *totals[node],
            sha(",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))),
        )
        for node, ids in members.items()
    }


def test_trie_matches_plain_counting(spark):
    # made-up chat turns
    draw, conversations = random.Random(5), {}
    for conv_id in range(-20, 300):
        turns = [("user", draw.choice(["hello there", "hi", ""])) for _ in range(draw.randrange(6))]
        conversations[conv_id] = [("user", "a common start of many")] + turns if conv_id % 3 else turns
    conversations |= {1000 + k: conversations[4] for k in range(50)}
    rows = [(c, None if k == 0 else k, *turn, "x") for c, turns in conversations.items() for k, turn in enumerate(turns)]
    rows = [(c, k, r, t or None, x) for c, k, r, t, x in rows] + [(None, 1, "user", "lost", "x")]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    listed = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    found = [tuple(r)[:8] for r in prefix_trie(turns, listed).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_trie(conversations)
    with_turns = {c: t for c, t in conversations.items() if t}
    assert {tuple(r)[:8] for r in prefix_trie(turns).collect()} == plain_trie(with_turns)
    assert prefix_trie(turns.limit(0)).count() == 0
