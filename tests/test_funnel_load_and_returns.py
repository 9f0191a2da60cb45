"""Purchase steps, requests in progress, returns and repaired records against plain Python."""

import datetime as dt
import json
import random
from collections import Counter, defaultdict

import pytest

from ledgerline.plans import client_reports, record_repair, retail_insight, service_load

START = dt.datetime(2024, 1, 22, 8)
FORM = "%Y-%m-%dT%H:%M:%S.%f"
REQUESTS = "clientIp string, time string, path string, statusCode string"


@pytest.mark.parametrize("paths", [("/a", "/b", "/c"), ("/a", "/a"), ("/never", "/a")])
def test_steps_to_a_purchase(spark, paths):
    rng = random.Random(1)
    rows = [(f"c{rng.randrange(40)}", START + dt.timedelta(minutes=10 * rng.randrange(30)), rng.choice("abcd"),
             rng.choice(["200", "201", "500", None])) for _ in range(400)]
    reached = Counter()
    for client in {r[0] for r in rows}:
        done, last = 0, dt.datetime.min
        for _, when, path, status in sorted((r for r in rows if r[0] == client), key=lambda r: r[1]):
            # of the requests of one moment only one can be a step
            if done < len(paths) and when > last and f"/{path}" == paths[done] and (status or "").startswith("2"):
                done, last = done + 1, when
        reached.update(range(1, done + 1))
    table = [(c, when.strftime(FORM), f"/{p}", s) for c, when, p, s in rows]
    table += [(None, START.strftime(FORM), "/a", "200"), ("odd", "soon", "/a", "200")]
    found = client_reports.funnel_steps(spark.createDataFrame(table, REQUESTS), paths).collect()
    share = [reached[i] / reached[1] if reached[1] else None for i in range(1, len(paths) + 1)]
    assert [tuple(r) for r in found] == [(i, p, reached[i], s) for i, (p, s) in enumerate(zip(paths, share), 1)]


def test_steps_without_requests(spark):
    found = client_reports.funnel_steps(spark.createDataFrame([], REQUESTS)).collect()
    assert [(r.step, r.clients, r.share) for r in found] == [(i, 0, None) for i in range(1, 5)]


def test_most_requests_in_progress(spark):
    rng, hour = random.Random(2), dt.timedelta(hours=1)
    rows = [(START + dt.timedelta(seconds=rng.randrange(20_000)), rng.choice([0, 1000, -5000, 90_000, 1_800_000])) for _ in range(300)]
    # ends just before a full hour, at one, and after hours in which nothing else happens
    rows += [(START - 2 * hour, 3_599_999), (START - 5 * hour, 3_600_000), (START + 20 * hour, 4 * 3_600_000 + 1),
             (dt.datetime(1969, 12, 31, 23, 59, 59, 999999), 1)]
    spans = [(t, t + dt.timedelta(milliseconds=abs(ms))) for t, ms in rows]
    expected, hours = {}, set()
    for start, end in spans:
        at = start.replace(minute=0, second=0, microsecond=0)
        while at <= end:
            hours.add(at)
            at += hour
    for at in hours:
        moments = {at, *(s for s, _ in spans if at <= s < at + hour)}
        levels = {m: sum(s <= m <= e for s, e in spans) for m in moments}
        peak = max(levels.values())
        expected[at] = (sum(at <= s < at + hour for s, _ in spans), peak, min(m for m, n in levels.items() if n == peak))
    table = [(t.strftime(FORM), ms) for t, ms in rows] + [("soon", 5), (START.strftime(FORM), None), (None, 1)]
    frame = spark.createDataFrame(table, "time string, elapsedTimeMillis int")
    found = service_load.requests_in_progress(frame)
    assert {r.event_hour: (r.started, r.peak, r.peak_at) for r in found.collect()} == expected
    assert dict(found.dtypes)["peak_at"] == "timestamp_ntz"
    assert service_load.requests_in_progress(frame.where("false")).count() == 0


def test_returns_take_the_latest_open_sales(spark):
    rng = random.Random(3)
    rows = [(str(dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(25))), 1.0, rng.choice(["A", "a", "B"]),
             rng.choice([5, 2, 1, 0, -1, -3, -6]), rng.choice(["001", "1"])) for _ in range(300)]
    expected = Counter()
    for key in {(r[4], r[2]) for r in rows}:
        units = defaultdict(int)
        for date, _, product, quantity, store in rows:
            if (store, product) == key and quantity > 0:
                units[date] += quantity
        for date, quantity in sorted((r[0], r[3]) for r in rows if (r[4], r[2]) == key and r[3] < 0):
            for _ in range(-quantity):
                sale = max((d for d, n in units.items() if n and d <= date), default=None)
                expected[(*key, date, sale)] += 1
                if sale:
                    units[sale] -= 1
    odd = [("2024-02-30", 1.0, "A", -9, "1"), (None, 1.0, "A", -9, "1"), ("2024-01-01", 1.0, None, -9, "1"), ("2024-01-01", 1.0, "A", None, "1")]
    schema = "Date string, Price double, Product_ID string, Quantity bigint, Store_ID string"
    found = retail_insight.matched_returns(spark.createDataFrame(rows + odd, schema)).collect()
    text = lambda date: date and str(date)
    assert {(r.Store_ID, r.Product_ID, text(r.return_date), text(r.sale_date)): r.units for r in found} == expected
    assert len(found) == len(expected)


def test_repair_of_log_records(spark):
    cases = [
        ({"traceId": "t", "elapsedTimeMillis": 5, "path": None, "PATH": "/x"}, ("t", "/x", None, 5, ["path"])),
        ({"traceid": "low", "TRACEID": "up", "elapsedTimeMillis": "-12"}, ("up", None, None, -12, ["elapsedTimeMillis", "traceId"])),
        ({"TRACEID": None, "traceid": "low", "statuscode": 200}, ("low", None, "200", None, ["statusCode", "traceId"])),
        ({"traceId": "t", "elapsedTimeMillis": "soon", "elapsedtimemillis": 7}, ("t", None, None, None, [])),
        ({"traceId": "t", "elapsedTimeMillis": "2147483648"}, ("t", None, None, None, [])),
        ({"traceId": "t", "ELAPSEDTIMEMILLIS": 7, "Path": ""}, ("t", "", None, 7, ["elapsedTimeMillis", "path"])),
        ({"traceId": "", "TraceId": "other"}, ("", None, None, None, [])),
        ("<html>", (None, None, None, None, [])),
        ('{"traceid":"cut', (None, None, None, None, [])),
    ]
    lines = [("d", "08", "log-1.json", i, c if isinstance(c, str) else json.dumps(c)) for i, (c, _) in enumerate(cases)]
    frame = spark.createDataFrame([*lines, ("d", "08", "log-1.json", 99, " ")], "dt string, hh string, file_name string, line_no int, line string")
    found = record_repair.repair_records(frame).orderBy("line_no").collect()
    assert [(r.traceId, r.path, r.statusCode, r.elapsedTimeMillis, r.recovered) for r in found] == [e for _, e in cases]
    assert [r.line for r in found] == [line[-1] for line in lines]
