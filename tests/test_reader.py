"""Lenient log reader rules and the hourly file scan, on lines the test writes."""

import os

import pytest

from ledgerline.sources.logs import LogFeed, normalize_hour, parse_log_records, read_hour

# Made-up log lines for the test, dirty on purpose.
LINES = [
    '{"traceId":"a","statusCode":200,"elapsedTimeMillis":5}',
    '{"traceId":"b","statusCode":"201","elapsedTimeMillis":"7"}',
    '{"traceId":"c","elapsedTimeMillis":99999999999}',
    '<html>502 Bad Gateway</html>',
    '{"traceId":"d","statu',
    '',
    '   ',
    '{"TraceId":"e","statusCode":null}',
    '{"traceId":"\\ud55c","path":"/é"}',
    '{"traceId":"f","elapsedTimeMillis":-12,"extra":1}',
]


def test_reader_rules(spark):
    lines = spark.createDataFrame([(x,) for x in LINES], "line string")
    got = {r.traceId: r for r in parse_log_records(lines).collect()}
    assert len(parse_log_records(lines).collect()) == 8  # two blank lines give no record
    assert got["a"].statusCode == "200" and got["a"].elapsedTimeMillis == 5
    assert got["b"].statusCode == "201" and got["b"].elapsedTimeMillis is None
    assert got["c"].elapsedTimeMillis is None
    assert got["f"].elapsedTimeMillis == -12
    assert got["한"].path == "/é"
    nulls = [r for r in parse_log_records(lines).collect() if r.traceId is None]
    assert len(nulls) == 3 and all(v is None for r in nulls for v in r)


def write(root, dt, hh, name, lines):
    folder = os.path.join(root, dt, hh)
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write("\n".join(lines) + "\n")


def test_hourly_scan_reads_only_log_json_of_that_hour(spark, tmp_path):
    root = str(tmp_path)
    write(root, "2024-01-22", "08", "log-1.json", ['{"traceId":"x1"}', '{"traceId":"x2"}'])
    write(root, "2024-01-22", "08", "log-2.json", ['{"traceId":"x3"}'])
    for skipped in ["log-3.json.tmp", "log-4.jsonl", "LOG-5.json", "retry-6.json"]:
        write(root, "2024-01-22", "08", skipped, ['{"traceId":"no"}'])
    write(root, "2024-01-22", "09", "log-1.json", ['{"traceId":"later"}'])
    got = sorted(r.traceId for r in read_hour(spark, root, "2024-01-22", 8).collect())
    assert got == ["x1", "x2", "x3"]
    feed = LogFeed(spark, root=root)
    assert sorted(r.traceId for r in feed.hour("2024-01-22", "08").collect()) == ["x1", "x2", "x3"]
    with pytest.raises(FileNotFoundError):
        read_hour(spark, root, "2024-01-22", 10)


def test_hour_validation():
    assert normalize_hour(8) == "08" and normalize_hour("23") == "23"
    for bad in (24, -1, "8a"):
        with pytest.raises(ValueError):
            normalize_hour(bad)
