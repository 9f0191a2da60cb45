"""Byte, passage, line and near-copy removal against plain versions on small odd tables."""

import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from ledgerline.llm import jaccard_join, suffix_dedup
from ledgerline.llm.jaccard_join import group_documents, keep_one_of_each_group
from ledgerline.llm.line_dedup import dedup_lines
from ledgerline.llm.substring_dedup import remove_repeats
from ledgerline.llm.suffix_dedup import remove_repeated_bytes, suffix_order

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, kept string, part int"


def prose(seed, n):
    """Made-up words."""
    return " ".join(f"w{x}é" for x in np.random.default_rng(seed).integers(0, 5000, n))


def edited(text, seed, edits):
    words = text.split(" ")
    for at in np.random.default_rng(seed).integers(0, len(words), edits):
        words[at] = f"edit{seed}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    shared, long = prose(1, 60), prose(2, 20_000)
    copies = [edited(prose(3, 200), seed, seed % 12) for seed in range(40)]
    return [
        (None, shared), (1, None), (2, ""), (3, " \n\t "), (4, "one two"), (4, "one two"), (5, "ONE Two"),
        (6, prose(4, 50) + " " + shared), (7, shared + "\n" + prose(5, 50)), (8, long), (9, long[5000:9000]),
        (10, "ab " * 400), (11, prose(6, 100)), (11, prose(7, 100)), (12, "x" * 500),
        *((100 + i, text) for i, text in enumerate(copies)),
    ]


@pytest.fixture(scope="module")
def documents(spark, texts):
    # columns named like results must do no harm
    return spark.createDataFrame([(i, t, "mine", 1) for i, t in texts], SCHEMA)


def rows(frame, *columns):
    return Counter(tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in frame.select(*columns).collect())


def covered(items, size, counts):
    gone = np.zeros(len(items), bool)
    for i in range(len(items) - size + 1):
        if counts[items[i : i + size]] > 1:
            gone[i : i + size] = True
    return gone


def test_suffix_order_is_the_sorted_order():
    random = np.random.default_rng(0)
    for _ in range(300):
        symbols = random.integers(1, random.integers(2, 6), random.integers(1, 50))
        assert suffix_order(symbols).tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:].tolist())


def test_repeated_bytes(documents, texts):
    check_repeated_bytes(documents, texts)


def test_a_line_of_many_documents_is_not_sorted_in_one_task(spark, monkeypatch):
    sort = suffix_dedup._sort_contexts

    def sort_few(contexts, size):
        assert sum(map(len, contexts["texts"])) < 10_000, "too much for one task"
        return sort(contexts, size)

    monkeypatch.setattr(suffix_dedup, "CROWDED", 8, raising=False)
    monkeypatch.setattr(suffix_dedup, "_sort_contexts", sort_few)
    line = prose(9, 17)
    # every tenth text has more in common with the others of its kind than the line
    texts = [(i, f"{prose(200 + i, 60)}\n{line}\n{prose(20 if i % 10 == 0 else 400 + i, 30)} {i}") for i in range(120)]
    check_repeated_bytes(spark.createDataFrame(texts, "doc_id long, text string"), texts)


def check_repeated_bytes(documents, texts):
    data, size = [(i, (t or "").encode()) for i, t in texts], 200
    counts = Counter(b[i : i + size] for _, b in data for i in range(len(b) - size + 1))
    expected = Counter()
    for i, b in data:
        gone = covered(b, size, counts)
        expected[i, len(b), int(gone.sum()), bytes(x for x, g in zip(b, gone) if not g)] += 1
    assert rows(remove_repeated_bytes(documents), "doc_id", "n_bytes", "n_removed", "kept") == expected


def test_repeated_passages(documents, texts):
    data, size = [(i, tuple(WORD.findall(t or ""))) for i, t in texts], 35
    counts = Counter(w[i : i + size] for _, w in data for i in range(len(w) - size + 1))
    expected = Counter()
    for i, w in data:
        gone = covered(w, size, counts)
        expected[i, len(w), int(gone.sum()), " ".join(x for x, g in zip(w, gone) if not g)] += 1
    assert rows(remove_repeats(documents), "doc_id", "n_words", "n_removed", "kept") == expected


def alike_groups(texts):
    sets = []
    for _, text in texts:
        words = [w.encode().lower() for w in WORD.findall(text or "")]
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    ids = defaultdict(list)
    for (i, _), g in zip(texts, group):
        ids[g].append(i)
    least = {g: min((i for i in own if i is not None), default=None) for g, own in ids.items()}
    return sets, group, least


@pytest.mark.parametrize("part, pivots", [(512, 16), (4, 2)])
def test_groups_of_near_copies(documents, texts, monkeypatch, part, pivots):
    monkeypatch.setattr(jaccard_join, "PART", part)
    monkeypatch.setattr(jaccard_join, "PIVOTS", pivots)
    sets, group, least = alike_groups(texts)
    expected = Counter((i, len(s), least[g]) for (i, _), s, g in zip(texts, sets, group))
    assert rows(group_documents(documents), "doc_id", "n_shingles", "component_id") == expected


def test_common_boilerplate_is_not_compared_pair_by_pair(spark, monkeypatch):
    def none_left(members, rest):
        assert not len(members) or not len(rest), "pairs are left to compare one by one"
        return pd.DataFrame(columns=["a", "b"])

    monkeypatch.setattr(jaccard_join, "PART", 8)
    monkeypatch.setattr(jaccard_join, "PIVOTS", 2)
    monkeypatch.setattr(jaccard_join, "_join_rest", none_left)
    common = prose(8, 84)  # 80 shingles, to which each text adds 20
    texts = [(i, f"{common} {prose(100 + i, 20)}") for i in range(80)]
    groups = group_documents(spark.createDataFrame(texts, "doc_id long, text string"))
    assert rows(groups, "doc_id", "n_shingles", "component_id") == Counter((i, 100, i) for i, _ in texts)
    # the common part alone is 80 % alike to every text
    groups = group_documents(spark.createDataFrame([*texts, (-1, common)], "doc_id long, text string"))
    assert {r.component_id for r in groups.collect()} == {-1}


def test_one_of_each_group_stays(documents, texts):
    sets, group, _ = alike_groups(texts)
    kept = keep_one_of_each_group(documents)
    assert kept.columns == documents.columns
    assert kept.count() == len({g for g, s in zip(group, sets) if s}) + sum(not s for s in sets)


def test_repeated_lines(spark):
    common, rare = "A line that many documents share, é, number 1", "A line that only four of the documents share"
    data = [(i, f"own {i}\n  {common.upper() if i % 2 else common}\t\nshort\n{rare if i < 4 else ''}") for i in range(6)]
    data += [(None, None), (9, ""), (5, common + "\n" + common)]
    frame = spark.createDataFrame([(i, t, 7) for i, t in data], "doc_id long, text string, n_lines int")
    # only A-Z are lower-cased, so é and É make two keys: one in documents 0, 2, 4 and 5, the other in 1, 3 and 5
    assert {r.n_dropped for r in dedup_lines(frame).collect()} == {0}
    found = {(r.doc_id, r.text): (r.n_lines, r.n_dropped) for r in dedup_lines(frame, least_documents=3).collect()}
    assert found[0, "own 0\nshort"] == (4, 2)
    assert found[4, "own 4\nshort\n"] == (4, 1)
    assert found[None, ""] == (1, 0) and found[9, ""] == (1, 0)
    assert found[5, common + "\n" + common] == (2, 0)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    for clean in (remove_repeated_bytes, remove_repeats, group_documents, keep_one_of_each_group, dedup_lines):
        assert clean(empty).count() == 0
