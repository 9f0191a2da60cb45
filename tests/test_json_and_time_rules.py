"""One rule for JSON objects in every reader and check; value types, addresses and times without a zone."""

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.network import canonical_ip
from ledgerline.functions.payloads import payload_struct
from ledgerline.plans import log_reports as R
from ledgerline.sources.logs import parse_log_records

# Made-up lines for the test: each is one JSON object followed or broken by something.
NOT_ONE_OBJECT = [
    '{"traceId":"t"} trailing',
    '{"traceId":"t"}{"traceId":"u"}',
    '{"traceId":"t"},{"traceId":"u"}',
    '{"traceId":"t"}]',
    '{"traceId":"t"}],[{}',
    "{'traceId':'t'}",
    '{"traceId":"t","elapsedTimeMillis":NaN}',
    '{"traceId":"t","traceId":"u"}',
    '["traceId"]',
    '{"traceId":"t"',
]
ONE_OBJECT = ['{"traceId":"t"}', ' {"traceId":"t", "extra":[{"a":1} ]} ']


def feed(spark, lines):
    rows = [("2024-01-22", "08", "log-1.json", i, line) for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "dt string, hh string, file_name string, line_no int, line string")


def test_reader_quarantine_validation_and_payloads_agree_on_what_an_object_is(spark):
    lines = feed(spark, NOT_ONE_OBJECT + ONE_OBJECT)
    read = parse_log_records(lines, keep=["line_no"]).where("traceId is not null")
    assert sorted(r.line_no for r in read.collect()) == [11, 12]
    assert {r.line_no for r in R.quarantine_lines(lines).where("reason = 'not_json'").collect()} == set(range(1, 11))
    assert R.validation_summary(lines).first().not_json == 10
    payloads = lines.select("line_no", F.regexp_replace("line", "traceId", "email").alias("p"))
    found = payloads.select("line_no", payload_struct(F.col("p")).email.alias("email")).where("email is not null")
    assert sorted(r.line_no for r in found.collect()) == [11, 12]


def test_payload_fields_take_strings_only(spark):
    final = spark.createDataFrame(
        [("t", '{"email":123,"name":{"a":"b"},"Address":"x","password":" p "}', None)],
        "traceId string, request string, response string",
    )
    sides = {r.side: r for r in R.payload_fields(final).collect()}
    assert tuple(sides["request"])[2:] == (None, " p ", None, None, None)
    assert tuple(sides["response"])[2:] == (None,) * 5


def test_schema_of_numbers(spark):
    lines = feed(spark, [
        '{"a":5.0,"b":10.50,"c":1,"d":1,"e":null,"f":true,"A":"x","g":99999999999999999999}',
        '{"a":2,"b":100.0,"c":2,"d":"1","e":null,"f":false,"g":1}',
    ])
    types = {r.column_name: (r.data_type, r.lines_with_key) for r in R.infer_log_schema(lines).collect()}
    assert types == {"a": ("double", 2), "b": ("double", 2), "c": ("bigint", 2), "d": ("string", 2), "e": ("string", 2),
                     "f": ("boolean", 2), "A": ("string", 1), "g": ("string", 2)}


def test_canonical_addresses(spark):
    expected = {
        "010.0.0.1": "10.0.0.1", "1.2.3.256": None, "::FFFF:1.2.3.4": "::ffff:102:304", "fe80::1%eth0": None,
        "2001:0db8:0:0:1:0:0:1": "2001:db8::1:0:0:1", "1:0:2:3:4:5:6:7": "1:0:2:3:4:5:6:7", "::": "::", "0:0:0:0:0:0:0:1": "::1",
        "1:0:0:2:0:0:0:3": "1:0:0:2::3", "10:0:0:0:0:0:0:0": "10::", "": None, "host": None, None: None,
    }
    rows = spark.createDataFrame([(a,) for a in expected], "a string")
    assert {r.a: r.c for r in rows.select("a", canonical_ip(F.col("a")).alias("c")).collect()} == expected


@pytest.fixture
def clock_change_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_event_hours_and_lags_ignore_the_session_zone(spark, clock_change_zone):
    # 02:30 does not exist in New York on this day.
    record = ("2024-03-10", "04", "log-1.json", 1, "t", "/p", "2024-03-10T02:30:15.250000", "500")
    rows = spark.createDataFrame(
        [record], "dt string, hh string, file_name string, line_no int, traceId string, path string, time string, statusCode string"
    )
    hour = R.error_rate_by_path_hour(rows).select(F.col("event_hour").cast("string")).first()[0]
    assert hour == "2024-03-10 02:00:00"
    assert R.late_records(rows).first().lag_seconds == 5384
    assert R.late_records(rows, 1.5).count() == 0


def test_client_shares_come_from_one_pass(spark):
    rows = spark.createDataFrame([("a",)] * 3 + [("b",)] + [(None,)] * 4, "clientIp string")
    assert [tuple(r) for r in R.top_clients(rows, 1).collect()] == [(1, "a", 3, 0.75)]
    assert [tuple(r) for r in R.heavy_hitter_clients(rows, 0.5).collect()] == [("a", 3)]
