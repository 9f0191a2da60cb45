"""The whole pipeline on made-up documents, of which each stage has some to clean."""

import os

import numpy as np
import pytest

import corpus_pipeline

LINE = "All rights to this invented text are reserved by nobody at all."


def prose(seed, n=80):
    """Made-up words."""
    return " ".join("".join(word) for word in np.random.default_rng(seed).choice(list("aeiklmnorst"), (n, 5)))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    item = prose(999, 30)
    texts = {i: prose(i) for i in range(100)}
    texts |= {i: f"{prose(i, 20)} grumblehead {prose(i + 500, 20)} snarlfink moltersnout" for i in range(100, 112)}
    texts |= {i: f"{prose(i)}\n{LINE}" for i in range(200, 206)}
    texts |= {300: prose(300), 301: prose(300) + " end", 302: prose(300), 400: f"{prose(400)} {item} {prose(401)}", 500: None, 501: ""}
    # columns named like those that the stages use must come through unchanged
    rows = [(i, t, len(t or ""), f"mine {i}", i, "kept", "too") for i, t in texts.items()]
    spark.createDataFrame(
        rows, "doc_id long, text string, n_chars long, toxicity string, n_lines int, _text string, _leak string"
    ).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(100 <= i < 112)) for i in texts if i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_drops_its_own_cases(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, gone = docs.columns, []
    for _, apply in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id for r in docs.collect()}
        docs = apply(spark, docs, tables)
        assert docs.columns == columns
        gone.append(before - {r.doc_id for r in docs.collect()})
    assert gone == [set(range(100, 112)), set(), {301, 302}, {400}]
    rows = {r.doc_id: r for r in docs.collect()}
    assert [i for i in range(200, 206) if LINE in rows[i].text] == [205]
    assert all((r.toxicity, r.n_lines, r._text, r._leak) == (f"mine {i}", i, "kept", "too") for i, r in rows.items())
    assert all(r.n_chars == len(r.text) for r in rows.values())


def test_a_failed_run_goes_on_after_its_last_stage(spark, tables, monkeypatch):
    called, stages = [], corpus_pipeline.STAGES

    def counted(title, apply, fails):
        def step(*args):
            called.append(title)
            if fails:
                raise RuntimeError("made to fail")
            return apply(*args)

        return title, step

    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(*s, fails=s[0] == "near duplicates") for s in stages])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, tables, "nightly")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(*s, fails=False) for s in stages])
    packed = corpus_pipeline.run(spark, tables, "nightly")
    assert called == [s[0] for s in stages[:3]] + [s[0] for s in stages[2:]]
    expected = {*range(100), *range(200, 206), 300, 500, 501}
    assert {r.doc_id for r in packed.collect()} == expected
    assert {r.doc_id for r in corpus_pipeline.run(spark, tables).collect()} == expected
    folders = os.listdir(spark.conf.get("spark.checkpoint.dir"))
    assert len([f for f in folders if f.startswith("line-dedup-")]) == 0
