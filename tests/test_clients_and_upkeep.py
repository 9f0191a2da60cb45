"""Client reports against plain Python, and moves, reconciliation and rebuilds of the log table."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.tables import save_table
from ledgerline.plans import client_reports, log_reports, upkeep
from ledgerline.sources.logs import LogFeed, read_log_lines

START = dt.datetime(2024, 1, 22, 8)


@pytest.fixture(scope="module")
def requests():
    """Made-up requests of three clients: ties, exact gaps and spans, a missing path and an unreadable time."""
    rng = random.Random(3)
    gaps = [0, 1, 60, 300, 600, 1799, 1800, 1801, 5000]
    rows = []
    for client in ("a", "b", None):
        now = START
        for i in range(150):
            now += dt.timedelta(seconds=rng.choice(gaps))
            rows.append((f"{rng.random():.6f}", client, now, rng.choice(["/x", "/y", None]), rng.choice(["200", "401", "403"])))
    return rows


@pytest.fixture(scope="module")
def final(spark, requests):
    rows = [(t, c, when.strftime("%Y-%m-%dT%H:%M:%S.%f"), p, s) for t, c, when, p, s in requests]
    rows.append(("late", "a", "yesterday", "/x", "401"))
    return spark.createDataFrame(rows, "traceId string, clientIp string, time string, path string, statusCode string")


def by_client(requests):
    clients = defaultdict(list)
    for trace, client, when, path, status in requests:
        if client is not None:
            clients[client].append((when, trace, path, status))
    return {client: sorted(rows, key=lambda r: r[:2]) for client, rows in clients.items()}


def test_steps_between_paths(requests, final):
    steps, clients = Counter(), defaultdict(set)
    for client, rows in by_client(requests).items():
        for (t0, _, p0, _), (t1, _, p1, _) in zip(rows, rows[1:]):
            if t1 - t0 <= dt.timedelta(minutes=30):
                steps[p0, p1] += 1
                clients[p0, p1].add(client)
    found = client_reports.path_steps(final).collect()
    assert {(r.from_path, r.to_path): (r.steps, r.clients) for r in found} == {k: (n, len(clients[k])) for k, n in steps.items()}
    sessions = log_reports.client_sessions(final).agg(F.sum("requests") - F.count("*")).first()[0]
    assert sum(r.steps for r in found) == sessions
    assert sum(r.share for r in found if r.from_path is None) == pytest.approx(1)


def test_peaks_of_refused_requests(requests, final):
    expected = {}
    for client, rows in by_client(requests).items():
        times = [when for when, _, _, status in rows if status in ("401", "403")]
        peaks = [(sum(t <= u <= t + dt.timedelta(minutes=10) for u in times), t) for t in times]
        most = max(n for n, _ in peaks)
        expected[client] = (len(times), most, min(t for n, t in peaks if n == most))
    found = client_reports.refused_peaks(final).collect()
    assert {r.clientIp: (r.failures, r.peak_failures, r.peak_start) for r in found} == expected


def test_latest_profile_comes_from_one_request(spark):
    # Made-up member data.
    rows = [("1", "09", '{"email":"A@x.org","name":"Old","phoneNumber":"1","password":"p"}'),
            ("2", "10", '{"email":"a@X.org","name":"New"}'), ("3", None, '{"email":"a@x.org","name":"Undated"}'),
            ("4", "11", '{"name":"Nobody"}'), ("5", None, "{}")]
    found = client_reports.latest_profiles(spark.createDataFrame(rows, "traceId string, time string, request string"))
    assert [tuple(r) for r in found.collect()] == [("a@x.org", "New", None, None, 3, "09", "10")]
    assert "password" not in found.columns


def test_risk_of_server_errors_follows_the_path(spark):
    rows = [(str(i), "c", None, "/bad" if i % 2 else "/good", "GET", "500" if i % 2 and i % 3 else "200") for i in range(400)]
    schema = "traceId string, clientIp string, time string, path string, method string, statusCode string"
    table = spark.createDataFrame(rows, schema)
    scored = client_reports.server_error_risk(table).where("held_out").join(table, "traceId")
    risk = {r.path: r.risk for r in scored.groupBy("path").agg(F.avg("risk").alias("risk")).collect()}
    assert risk["/bad"] > 0.5 > 0.1 > risk["/good"]
    assert client_reports.server_error_risk(table.where("path = '/good'")).agg(F.max("risk")).first()[0] == 0


@pytest.mark.parametrize("stop", ["before the copy", "after the copy", "after the removal", None])
def test_a_move_to_the_archive_is_completed_after_a_stop(spark, monkeypatch, stop):
    table = f"t_move_{len(stop or '')}"
    rows = [("a", "2024-01-20"), ("a", "2024-01-20"), ("b", "2024-01-21"), (None, "2024-01-19"), ("c", "2024-01-23")]
    save_table(spark.createDataFrame(rows, "traceId string, p_dt string"), table)
    if stop:
        calls, setter = [], upkeep.set_table_property

        def stopping_setter(*args):
            calls.append(args)
            if stop == "before the copy":
                setter(*args)
            if len(calls) == {"before the copy": 1, "after the copy": 2, "after the removal": 3}[stop]:
                raise KeyboardInterrupt
            setter(*args)

        monkeypatch.setattr(upkeep, "set_table_property", stopping_setter)
        with pytest.raises(KeyboardInterrupt):
            upkeep.archive_old_days(spark, table, f"{table}_old")
        monkeypatch.setattr(upkeep, "set_table_property", setter)
        seen = {r.traceId for name in (table, f"{table}_old") for r in spark.table(name).collect()}
        assert seen == {"a", "b", "c", None}
    for _ in range(2):
        upkeep.archive_old_days(spark, table, f"{table}_old")
        assert Counter(r.traceId for r in spark.table(table).collect()) == Counter("bc")
        assert Counter(r.traceId for r in spark.table(f"{table}_old").collect()) == Counter(["a", "a", None])


def test_delivered_traces_are_live_superseded_or_missing(spark):
    records = spark.createDataFrame(
        [("d", "1", "a"), ("d", "1", "a"), ("d", "1", "b"), ("d", "2", "b"), ("d", "3", "lost"), ("d", "3", None)],
        "dt string, hh string, traceId string")
    rows = spark.createDataFrame([("a", "d", "1"), ("b", "d", "2"), ("old", "c", "9")], "traceId string, p_dt string, p_hh string")
    schedule = spark.createDataFrame([("d", "1"), ("d", "1"), ("d", "2")], "base_dt string, p_hh string")
    found = upkeep.reconcile_folders(upkeep.trace_places(records, rows), rows, schedule)
    assert {tuple(r) for r in found.collect()} == {
        ("d", "1", 2, 2, 1, 1, 0, 0), ("d", "2", 1, 1, 1, 0, 0, 0), ("d", "3", 0, 1, 0, 0, 1, 0), ("c", "9", 0, 0, 0, 0, 0, 1)}


def test_rebuild_from_files_read_in_many_blocks(spark, tmp_path):
    folder = tmp_path / "2024-01-22" / "08"
    folder.mkdir(parents=True)
    lines = [f'{{"traceId":"{i % 40}","path":"{i:04d}"}}' if i % 5 else "" for i in range(200)]
    (folder / "log-1.json").write_text("\n".join(lines) + "\n")
    later = tmp_path / "2024-01-22" / "09"
    later.mkdir()
    (later / "log-2.json").write_text('\n{"traceId":"1"}\n')
    ignored = tmp_path / "2024-01-22" / "10"
    ignored.mkdir()
    (ignored / "LOG-1.json").write_text('{"traceId":"1"}\n')
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        read = read_log_lines(spark, str(folder), numbered=True)
        assert spark.read.text(str(folder)).rdd.getNumPartitions() > 1
        assert [r.line for r in read.orderBy("line_no").collect()] == lines
        assert sorted(r.line_no for r in read.collect()) == list(range(1, 201))
        rebuilt = {r.traceId: r for r in upkeep.rebuild_from_files(spark, str(tmp_path), "t_rebuilt").collect()}
        late = log_reports.late_records(LogFeed(spark, root=str(tmp_path)).all_records(("dt", "hh", "file_name", "line_no")))
        assert late.count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert (rebuilt["1"].p_hh, rebuilt["1"].file_name, rebuilt["1"].line_no, rebuilt["1"].path) == ("09", "log-2.json", 2, None)
    assert (rebuilt["2"].path, rebuilt["2"].line_no) == ("0162", 163)
    assert rebuilt["1"].etl_cre_dtm > rebuilt["2"].etl_cre_dtm
    assert [(r.hh, r.ignored_files) for r in spark.table("t_rebuilt_skipped").collect()] == [("10", 1)]
