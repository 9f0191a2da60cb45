"""The reports per document, page and vector, with their digests, against plain versions."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerline.llm.decontamination import benchmark_leaks
from ledgerline.llm.line_dedup import document_lines
from ledgerline.llm.packing import document_sequences
from ledgerline.llm.secret_scan import document_secrets
from ledgerline.llm.top_k import nearest_vectors
from ledgerline.llm.url_filter import page_verdicts


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def mixed_text(rng):
    """Made-up lines, credentials and words in any mixture."""
    lines = [f"Line {i} of those that many of these documents share é" for i in range(6)]
    bits = ["password", "API-key", "api_key", "TOKEN", '"', "'", " ", "  ", ":", "=", "abcDEF123+/_.=-", "short", "AKIA", "AKIAABCDEFGHIJKLMN",
            "0123456789abcdef", "deadbeef", "é", "\n", "\t", "word ", "x" * 12]
    text = "".join(rng.choice(bits) for _ in range(rng.randrange(60)))
    return text + "".join(f"\n{rng.choice([' ', '', chr(9)])}{rng.choice([line, line.upper(), line.lower()])}{rng.choice([' ', '', chr(13)])}"
                          for line in rng.sample(lines, rng.randrange(4)))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    return {1000: None, 1001: "", 1002: " ", 1003: "word " * 2500} | {i: mixed_text(rng) for i in range(150)}


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    return folder


def test_lines_per_document(spark, tables, texts):
    lines = {i: (t or "").split("\n") for i, t in texts.items()}
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    holders = defaultdict(set)
    for i, own in lines.items():
        for line in own:
            holders[key(line)].add(i)
    expected = set()
    for i, own in lines.items():
        kept = [x for x in own if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        expected.add((i, len(own), len(own) - len(kept), sha("\n".join(kept))))
    assert sum(e[2] for e in expected) > 100
    assert {tuple(r) for r in document_lines(spark, tables).collect()} == expected


def test_secrets_per_document(spark, tables, texts):
    patterns = {
        "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
        "access": ("AKIA[A-Z0-9]+", 18, 0), "hex": ("[0-9a-f]+", 16, 0),
    }
    totals = Counter()
    for r in document_secrets(spark, tables).collect():
        spans = [(m.start(), place, f"{kind}:{m.start()}:{m.end()}")
                 for place, (kind, (pattern, least, group)) in enumerate(patterns.items())
                 for m in re.finditer(pattern, texts[r.doc_id] or "") if len(m[group]) >= least]
        counts = Counter(place for _, place, _ in spans)
        listed = [text for _, _, text in sorted(spans)]
        assert (r.n_assign, r.n_access, r.n_hex, r.base_sha256) == (counts[0], counts[1], counts[2], sha(",".join(listed)))
        assert [s for s in r.spans.split(",") if s and not s.startswith("lexed")] == listed
        totals += counts
    assert min(totals[place] for place in range(3)) > 5


def test_sequences_of_documents(spark, tables, texts):
    tokenizer = Tokenizer.from_file(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json")
    pieces, places = defaultdict(list), defaultdict(list)
    for r in document_sequences(spark, tables).collect():
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        places[r.sequence_id].append((r.offset, r.length))
    for i, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        first = len(ids) % 1024 or 1024
        starts = [0, *range(first, len(ids), 1024)]
        expected = [(k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)]))]
        assert sorted(pieces[i]) == expected
    for own in places.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [at for at, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 1024


def test_verdict_per_page(spark, tmp_path):
    rules = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}
    rng = random.Random(5)
    pick = lambda *options: rng.choice(options)
    urls = [None, "", "example.net/en/"] + [
        pick("http://", "HTTPS://", "", "x://y://") + pick("", "a.", "my", "WWW.") + pick("example.", "") + pick("net", "com", "org", "NET")
        + pick("", "/", "/en/", "/de/x", "/fr/", "/EN/", "/en") + pick("", "?a=/de/", "#/fr/", "?#") for _ in range(600)
    ]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    verdicts = Counter()
    for r in page_verdicts(spark, str(tmp_path)).collect():
        rest = (urls[r.page_id] or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = host.lower()
        fits = [(len(h + p), h + p, v) for (h, p), v in rules.items() if f".{host}".endswith(f".{h}") and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict), urls[r.page_id]
        verdicts[rule] += 1
    assert len(verdicts) == 5


def test_nearest_vectors_with_ties(spark, tmp_path):
    rng = np.random.default_rng(6)
    vectors = rng.integers(-2, 3, (500, 4)) / 2  # few values, so most scores are tied
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = np.floor(vectors * 1024).astype(int)
    expected = set()
    for query in range(0, 500, 100):
        best = sorted((-int(whole[query] @ v), i) for i, v in enumerate(whole) if i != query)[:10]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in nearest_vectors(spark, str(tmp_path)).collect()} == expected


def test_benchmark_items_per_document(spark, tmp_path):
    rng = random.Random(7)
    words = lambda n: [f"w{rng.randrange(400)}" for _ in range(n)]
    items = {i: words(rng.choice([5, 8, 20, 60])) for i in range(30)}
    texts = {}
    for i in range(200):
        item = rng.choice(list(items.values()))
        part = item[rng.randrange(len(item) // 3 + 1):len(item) - rng.randrange(len(item) // 3 + 1)]
        texts[i] = words(rng.randrange(200)) + part + words(rng.randrange(200))
    for name, rows in (("documents", texts), ("benchmark", items)):
        frame = spark.createDataFrame([(i, " ".join(w)) for i, w in rows.items()], ("doc_id" if rows is texts else "item_id") + " long, text string")
        frame.write.parquet(f"{tmp_path}/{name}.parquet")
    runs = lambda w: {tuple(w[i:i + 5]) for i in range(len(w) - 4)}
    expected = {(i, k, len(runs(item)), len(runs(item) & runs(text))) for i, text in texts.items() for k, item in items.items()
                if 4 * len(runs(item) & runs(text)) >= 3 * len(runs(item))}
    assert len(expected) > 30
    assert {tuple(r)[:4] for r in benchmark_leaks(spark, str(tmp_path)).collect()} == expected
