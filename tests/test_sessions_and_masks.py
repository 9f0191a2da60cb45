"""Masked and erased personal data, sessions, client counts, sales totals and inferred columns on small made rows."""

import datetime as dt
import json
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions.payloads import masked_payload
from ledgerline.operators.load_table import create_or_merge
from ledgerline.plans.log_reports import canonical_client_counts, client_sessions, request_response_diff
from ledgerline.plans.retail_insight import sales_totals
from ledgerline.plans.upkeep import erase_members
from ledgerline.sources.sales import read_json, schema_table


def test_personal_values_are_masked_at_any_depth(spark):
    # made-up personal data
    deep = '{"email":"a@b.c","more":[{"email":"d@e.f","n":1.5}],"x":{"name":null,"password":{"k":"v"}},"y":"kept"}'
    frame = spark.createDataFrame([(deep,), ('{"email":"a@b.c","y":2}',), ("no json",), (None,)], "t string")
    found = [r.m and json.loads(r.m) for r in frame.select(masked_payload(F.col("t")).alias("m")).collect()]
    masked = {"email": "***", "more": [{"email": "***", "n": 1.5}], "x": {"name": None, "password": "***"}, "y": "kept"}
    assert found == [masked, {"email": "***", "y": 2}, None, None]


def test_changed_payload_fields_are_found_with_one_parse_each(spark):
    # made-up payloads
    rows = [
        ("case and spaces", '{"email":"a@b.c","name":"Ann ","b":1}', '{"b":1,"email":"A@b.c","name":"Ann"}', ["email", "name"]),
        ("absent", '{"z":1,"é":null,"B":3}', "{}", ["B", "z", "é"]),
        ("null and its text", '{"a":null,"b":null}', '{"a":"null","b":null}', ["a"]),
        ("nested", '{"a":{"p":1,"q":[1, 2]}}', '{"a":{"q":[1,2],"p":1}}', None),
        ("same", '{"a":"\\u0041"}', '{"a":"A"}', None),
        ("repeated key", '{"a":1,"a":2}', '{"a":1}', None),
        ("not an object", "[1]", '{"a":1}', None), ("no request", None, '{"a":1}', None), (None, '{"a":1}', "{}", None),
    ]
    final = spark.createDataFrame([r[:3] for r in rows], "traceId string, request string, response string")
    found = request_response_diff(final)
    assert {r.traceId: r.changed_keys for r in found.collect()} == {r[0]: r[3] for r in rows if r[3]}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(f"parseJson({side}#") for side in ("request", "response")] == [1, 1] and "from_json" not in plan


def test_sessions_match_a_plain_walk(spark):
    draw = random.Random(2)
    start = dt.datetime(2024, 1, 22)
    rows = [(f"c{draw.randrange(3)}", start + dt.timedelta(seconds=60 * draw.randrange(3000)), draw.choice("abc")) for _ in range(400)]
    rows = [(c, t, p if draw.random() < 0.9 else None) for c, t, p in rows]
    expected = []
    for client in ("c0", "c1", "c2"):
        session = []
        for t, path in sorted(((t, p) for c, t, p in rows if c == client), key=lambda x: x[0]) + [(dt.datetime.max, None)]:
            if session and t - session[-1][0] > dt.timedelta(minutes=30):
                expected.append((client, session[0][0], session[-1][0], len(session), len({p for _, p in session} - {None})))
                session = []
            session.append((t, path))
    final = spark.createDataFrame([(c, t.strftime("%Y-%m-%dT%H:%M:%S.%f"), p) for c, t, p in rows], "clientIp string, time string, path string")
    assert sorted(map(tuple, client_sessions(final).collect())) == sorted(expected)


def test_clients_are_counted_in_one_written_form(spark):
    rows = [("a", "1.2.3.4"), ("b", "01.2.3.4"), (None, "1.2.3.4"), ("c", "::1"), ("d", "junk"), ("e", None)]
    found = canonical_client_counts(spark.createDataFrame(rows, "traceId string, clientIp string")).collect()
    assert {tuple(r) for r in found} == {("1.2.3.4", 3, 2), ("::1", 1, 1), (None, 2, 2)}


def test_inactive_members_are_erased_everywhere(spark):
    # made-up members
    def row(trace, time, request, response):
        return trace, f"2024-01-{time}T00:00:00.000000" if time else None, *(f'{{"email":"{e}"}}' if e else "{}" for e in (request, response))

    rows = [
        row("a", "20", "Old@x", "old@X"), row("b", "10", "old@x", "new@x"), row("c", "24", "new@x", None),
        row("d", "21", "edge@x", None), row("e", None, "timeless@x", None), (None, None, None, "no json"),
    ]
    create_or_merge(spark.createDataFrame(rows, "traceId string, time string, request string, response string"), "t_erased", version=None)
    found = {r.traceId: (r.request, r.response, r.erased) for r in erase_members(spark, "t_erased").collect()}
    kept = {r[0]: (r[2], r[3], False) for r in rows}
    assert found == kept | {"a": ("{}", "{}", True), "b": ("{}", '{"email":"new@x"}', True)}
    assert {r.traceId: (r.request, r.response) for r in spark.table("t_erased").collect()} == {k: v[:2] for k, v in found.items()}
    assert spark.table("t_erased_loads").where("lower(request) LIKE '%old@x%'").count() == 0
    assert not any(r.erased for r in erase_members(spark, "t_erased").collect())


def test_sales_totals_at_every_level(spark):
    rows = [
        ("2024-01-01", 2.0, "A1", 3, "001"), ("2024-01-31", 1.5, "A1", 2, "001"), ("2024-02-01", 1.0, "B1", None, "001"),
        ("2024-02-01", 1.0, "B1", -1, "002"), ("2024-02-30", 1.0, "B1", 1, "002"), ("2024-02-01", 1.0, None, 1, "002"),
    ]
    sales = spark.createDataFrame(rows, "Date string, Price double, Product_ID string, Quantity long, Store_ID string")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in sales_totals(sales).collect()}
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert found[None, None, None] == (4, 4, Decimal("8.00")) and found["001", "A1", january] == (2, 5, Decimal("9.00"))
    assert found["001", "B1", february] == (1, None, None) and found[None, "B1", None] == (2, -1, Decimal("-1.00"))
    for level in range(8):
        rows_of = [v for k, v in found.items() if [x is None for x in k] == [bool(level & bit) for bit in (1, 2, 4)]]
        assert (sum(r[0] for r in rows_of), sum(r[1] or 0 for r in rows_of)) == (4, 4)


def test_inferred_columns_are_reported_in_order(spark, tmp_path):
    (tmp_path / "sales.json").write_text('{"b":1,"a":"x"}\n{"b":2.5,"c":{"d":true}}\n')
    found = schema_table(read_json(spark, str(tmp_path))).orderBy("position").collect()
    assert [tuple(r) for r in found] == [(1, "a", "string"), (2, "b", "double"), (3, "c", "struct<d:boolean>")]
