"""Tables kept as their loads: what a merge writes, compaction, undoing, late files, and numbering of large keys."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import load_table, numbering, tables
from ledgerline.operators.load_table import compact, create_or_merge, load_numbers, replace_rows, undo_loads
from ledgerline.operators.merge import rank_versions
from ledgerline.operators.numbering import number_versions
from ledgerline.operators.tables import save_table
from ledgerline.plans import ingest
from ledgerline.plans.log_reports import hourly_traffic
from ledgerline.sources.logs import LogFeed

LOAD = dt.datetime(2024, 1, 23, 1, tzinfo=dt.timezone.utc)


def merge(spark, name, *rows, version="v"):
    frame = spark.createDataFrame(rows, "traceId string, v int, x string")
    return create_or_merge(frame, name, version=version, tie_break=("x",))


def rows_of(spark, name):
    return sorted(map(tuple, spark.table(name).collect()), key=repr)


def plan_of(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_a_merge_writes_its_batch_and_moves_no_stored_row(spark):
    merge(spark, "t_runs", ("a", 1, "old"), ("a", 1, "old"), (None, 1, "old"), ("c", 5, "old"))
    assert len(rows_of(spark, "t_runs")) == 4
    first = set(spark.table("t_runs_loads").inputFiles())
    table = merge(spark, "t_runs", ("a", 1, "new"), (None, 0, "new"), ("c", None, "new"), ("d", 1, "p"), ("d", 1, "q"))
    assert rows_of(spark, "t_runs") == sorted([("a", 1, "new"), (None, 1, "old"), ("c", 5, "old"), ("d", 1, "q")], key=repr)
    assert first < set(spark.table("t_runs_loads").inputFiles())
    assert spark.table("t_runs_loads").where("load_no = 2").count() == 4
    assert "Exchange" not in plan_of(table)
    assert "Exchange" not in plan_of(table.groupBy("traceId").count())


def test_without_a_version_the_later_load_wins(spark):
    merge(spark, "t_later", ("a", 9, "first"), version=None)
    merge(spark, "t_later", ("a", 1, "then"), ("a", 1, "also"), version=None)
    assert rows_of(spark, "t_later") == [("a", 1, "then")]


def test_an_ordinary_table_becomes_the_first_load(spark):
    save_table(spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("b", 1, "z")], "traceId string, v int, x string"), "t_plain")
    merge(spark, "t_plain", ("b", 2, "n"))
    assert rows_of(spark, "t_plain") == [("a", 2, "y"), ("b", 2, "n")]
    assert spark.table("t_plain_before_loads").count() == 3


def test_merged_and_undone_loads(spark, monkeypatch):
    for n in range(4):
        merge(spark, "t_undo", ("a", n, f"load {n}"), (f"only {n}", n, ""))
    undo_loads(spark, "t_undo", [6, 2])
    undo_loads(spark, "t_undo", [2])
    expected = [("a", 2, "load 2"), ("only 0", 0, ""), ("only 2", 2, "")]
    assert rows_of(spark, "t_undo") == expected
    with monkeypatch.context() as broken:  # lost before the merged loads are dropped
        drops = []
        broken.setattr(load_table, "_drop", lambda *_: drops.append(1) if not drops else 1 / 0)
        with pytest.raises(ZeroDivisionError):
            compact(spark, "t_undo")
    assert rows_of(spark, "t_undo") == expected
    compact(spark, "t_undo")
    assert rows_of(spark, "t_undo") == expected and len(load_numbers(spark, "t_undo")) == 1
    with pytest.raises(ValueError):
        undo_loads(spark, "t_undo", [4])
    merge(spark, "t_undo", ("a", 2, "again"))
    assert ("a", 2, "again") in rows_of(spark, "t_undo")
    replace_rows(spark.table("t_undo").where("v = 2").withColumn("x", F.lit("*")), "t_undo")
    assert rows_of(spark, "t_undo") == [("a", 2, "*"), ("only 2", 2, "*")]


def test_many_loads_are_merged_now_and_then(spark, monkeypatch):
    monkeypatch.setattr(load_table, "MOST_LOADS", 3)
    for n in range(6):
        merge(spark, "t_often", ("a", n, str(n)))
        assert len(load_numbers(spark, "t_often")) <= 4
    assert rows_of(spark, "t_often") == [("a", 5, "5")]


def deliver(root, hour, name, *lines):
    folder = root / "2024-01-22" / hour
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("".join(line + "\n" for line in lines))


def test_a_late_file_of_a_loaded_hour_is_loaded_alone(spark, tmp_path):
    deliver(tmp_path, "08", "log-1.json", '{"traceId":"a","statusCode":"201"}')
    deliver(tmp_path, "09", "log-1.json", '{"traceId":"a","statusCode":"200"}')
    feed = LogFeed(spark, root=str(tmp_path))
    for hour in (8, 9):
        ingest.ingest_hour(spark, feed, "2024-01-22", hour, "t_late", LOAD + dt.timedelta(hours=hour))
    deliver(tmp_path, "08", "log-2.json", '{"traceId":"b","statusCode":"500"}')
    deliver(tmp_path, "08", "retry.json", '{"traceId":"ignored"}')
    for _ in range(2):
        ingest.load_late_files(spark, feed, "t_late", LOAD + dt.timedelta(days=1))
        found = {(r.traceId, r.statusCode, r.p_hh) for r in spark.table("t_late").collect()}
        assert found == {("a", "200", "09"), ("b", "500", "08")}
        assert load_numbers(spark, "t_late") == [0, 2, 4]
    assert [r.traceId for r in spark.table("t_late_loads").where("load_no = 4").collect()] == ["b"]


def test_each_line_is_parsed_once(spark):
    lines = spark.createDataFrame([("d", "08", "log-1.json", 1, "{}")], "dt string, hh string, file_name string, line_no int, line string")
    traffic = hourly_traffic(LogFeed(spark, lines=lines).all_records())
    assert plan_of(traffic).count("from_json(") == 1


def test_a_huge_key_is_numbered_by_many_tasks(spark, monkeypatch):
    rows = [(None, n % 3, "same") for n in range(3000)] + [(None, None, str(n)) for n in range(50)]
    rows += [(k, n, "x") for k in "ab" for n in range(5)]
    frame = spark.createDataFrame(rows, "traceId string, v int, x string").repartition(4)
    numbered = number_versions(frame, ["traceId"], "v", ["x"], most_rows=100)
    found = [(r.traceId, r.rn, r.v, r.x) for r in numbered.collect()]
    plain = rank_versions(frame, ["traceId"], "v", ["x"])
    assert sorted(found, key=repr) == sorted(((r.traceId, r.rn, r.v, r.x) for r in plain.collect()), key=repr)
    monkeypatch.setattr(numbering, "stage", lambda rows, label: staged.setdefault(label, tables.stage(rows, label)))
    staged, small = {}, "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(small, False)  # else Spark joins ranges as small as these
    number_versions(frame, ["traceId"], "v", ["x"], most_rows=100)
    spark.conf.unset(small)
    ranges = spark.read.parquet(staged["ranges"]).groupBy("_range").count().collect()
    assert len(ranges) > 3 and max(r["count"] for r in ranges) < 1500


def test_a_run_lost_before_it_was_noted_counts_once(spark, monkeypatch):
    lines = spark.createDataFrame(
        [("2024-01-22", "08", "log-1.json", 1, '{"traceId":"new"}'), ("2024-01-22", "09", "log-1.json", 1, '{"traceId":"new"}')],
        "dt string, hh string, file_name string, line_no int, line string",
    )
    runs = [(n, "2024-01-22", hour, LOAD + dt.timedelta(hours=n)) for n, hour in enumerate(("08", "09", "10"), 1)]
    schedule = spark.createDataFrame(runs, "run_id long, base_dt string, p_hh string, loaded_at timestamp")
    stored = LogFeed(spark, lines=lines).hour("2024-01-22", 8).limit(0)
    stamped = stored.withColumns({"p_dt": F.lit(""), "p_hh": F.lit(""), "etl_cre_dtm": F.lit(LOAD)})
    for load in (ingest.replay_schedule, ingest.load_schedule):
        name = f"t_{load.__name__}"
        with monkeypatch.context() as broken:
            broken.setattr(ingest, "_note", lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                load(spark, LogFeed(spark, lines=lines), schedule, name, stamped)
        load(spark, LogFeed(spark, lines=lines), schedule, name)
        audit = ingest.audit_runs(spark, name).orderBy("run_id").collect()
        assert [tuple(r)[3:] for r in audit] == [("ok", 1, 1, 0, 0, 1), ("ok", 1, 0, 1, 0, 1), ("no_files", 0, 0, 0, 0, 1)]
