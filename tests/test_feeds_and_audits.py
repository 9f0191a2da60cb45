"""Loads from delivered files, what an audit counts, repeated micro-batches, and running sums over products."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.load_table import create_or_merge, merge_effects
from ledgerline.operators.tables import save_table
from ledgerline.plans import ingest, log_reports, retail
from ledgerline.plans.log_report_jobs import export_by_hour
from ledgerline.sources.logs import LogFeed
from ledgerline.streaming import logs as streams

LOAD = dt.datetime(2024, 1, 23, 1)


def deliver(root, day, hour, name, *lines):
    folder = root / day / hour
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("".join(line + "\n" for line in lines))


def test_an_hour_of_delivered_files_creates_then_merges_a_table(spark, tmp_path):
    deliver(tmp_path, "2024-01-22", "08", "log-1.json", '{"traceId":"a","statusCode":"201"}', '{"traceId":"b"}')
    deliver(tmp_path, "2024-01-22", "08", "log-1.json.tmp", '{"traceId":"ignored"}')
    deliver(tmp_path, "2024-01-22", "09", "log-1.json", '{"traceId":"a","statusCode":"200"}', "cut {")
    deliver(tmp_path, "2024-01-22", "10", "retry-1.json", '{"traceId":"ignored"}')
    feed = LogFeed(spark, root=str(tmp_path))
    first = ingest.ingest_hour(spark, feed, "2024-01-22", 8, "t_delivered", LOAD)
    assert {(r.traceId, r.statusCode, r.p_hh) for r in first.collect()} == {("a", "201", "08"), ("b", None, "08")}
    ingest.ingest_hour(spark, feed, "2024-01-22", 9, "t_delivered", LOAD + dt.timedelta(hours=1))
    merged = {("a", "200", "09"), ("b", None, "08"), (None, None, "09")}
    with pytest.raises(FileNotFoundError):
        ingest.ingest_hour(spark, feed, "2024-01-22", 10, "t_delivered")
    assert {(r.traceId, r.statusCode, r.p_hh) for r in spark.table("t_delivered").collect()} == merged


def test_audit_counts_keys_and_reduces_hot_ones_before_the_shuffle(spark):
    schema = "traceId string, path string, p_dt string, p_hh string, etl_cre_dtm timestamp"
    old, new = LOAD, LOAD + dt.timedelta(hours=1)
    stored = [("kept", "s", "d", "1", new), ("replaced", "s", "d", "1", old), ("only", "s", "d", "1", old)]
    stored += [(None, None, "d", "1", old)] * 50
    batch = [("kept", "b", "d", "2", old), ("replaced", "b", "d", "2", old), ("new", "b", "d", "2", old), ("new", "c", "d", "2", old)]
    batch += [(None, None, "d", "2", new)] * 50
    create_or_merge(spark.createDataFrame(stored, schema), "t_audited")
    create_or_merge(spark.createDataFrame(batch, schema), "t_audited")
    effects = merge_effects(spark, "t_audited", ingest.KEY, ingest.VERSION, ingest.TIE_BREAK).orderBy("load_no").collect()
    assert [tuple(r)[1:] for r in effects] == [(4, 0, 0, 4), (1, 2, 1, 5)]
    assert spark.table("t_audited_loads").where("load_no = 2").count() == 4
    rows = {(r.traceId, r.path, r.p_hh) for r in spark.table("t_audited").collect()}
    assert rows == {("kept", "s", "1"), ("replaced", "b", "2"), ("only", "s", "1"), ("new", "c", "2"), (None, None, "2")}


@pytest.mark.parametrize("zone", ["UTC", "Asia/Seoul"])
def test_a_repeated_micro_batch_is_counted_once(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        prefix = f"t_status_{zone[:3].lower()}"
        counts, folders = f"{prefix}_counts", f"{prefix}_folders"
        save_table(spark.createDataFrame([], streams.COUNTS_SCHEMA), counts, partition_by=["batch_id"])
        save_table(spark.createDataFrame([], streams.FOLDERS_SCHEMA), folders, partition_by=["batch_id"])

        def lines(hour, *times):
            rows = [("2024-01-22", hour, f'{{"statusCode":"200","time":"2024-01-22T{t}.000000"}}') for t in times]
            return spark.createDataFrame(rows, "dt string, hh string, line string")

        streams.count_with_watermark(lines("08", "08:10:00", "01:00:00"), 0, counts, folders)
        for _ in range(2):
            # 06:10:00 is exactly two hours behind the greatest time so far; one second less is late.
            streams.count_with_watermark(lines("09", "09:00:00", "06:10:00", "06:09:59"), 1, counts, folders)
        found = streams.status_counts(spark, prefix).select(F.hour("window_start"), "statusCode", "records").collect()
        assert sorted(map(tuple, found)) == [(1, "200", 1), (6, "200", 1), (8, "200", 1), (9, "200", 1)]
        assert {(r.hh, r.dropped) for r in spark.table(folders).collect()} == {("08", 0), ("09", 1)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_top_products_up_to_a_share_of_revenue(spark):
    dice = random.Random(3)
    prices = {f"P{i}": dice.choice([0.01, 1.0, 1.01, 2.5, 99.99, 1e6 / (i + 1)]) for i in range(300)}
    sales = spark.createDataFrame(
        [("2024-01-01", round(p, 2), k, 1, "001") for k, p in prices.items()] + [("2024-01-01", 5.0, "R", -1, "001")],
        "Date string, Price double, Product_ID string, Quantity long, Store_ID string",
    )
    order = sorted(((-Decimal(str(round(p, 2))), k) for k, p in prices.items()))
    total, running, expected = -sum(p for p, _ in order), 0, []
    for rank, (price, product) in enumerate(order, 1):
        if running >= total * Decimal("0.97"):
            break
        running -= price
        expected.append((rank, product, -price))
    found = retail.revenue_pareto_products(sales, 0.97).orderBy("rank").collect()
    assert [(r["rank"], r.Product_ID, r.revenue) for r in found] == expected
    assert found[-1].cum_share == pytest.approx(float(running / total))


def test_rejected_sales_are_counted_per_reason(spark):
    rows = [("2024-01-01", 1.0, "A1", 1, "001"), ("2024-01-01", 1.0, "a1", 1, "001"), (None, 1.0, "A1", 1, "001")]
    sales = spark.createDataFrame(rows, "Date string, Price double, Product_ID string, Quantity long, Store_ID string")
    assert retail.quarantine_sales(sales, "t_rejects").count() == 3
    assert {tuple(r) for r in spark.table("t_rejects_reasons").collect()} == {("ok", 1), ("bad_product", 1), ("missing_field", 1)}
    assert spark.table("t_rejects").count() == 2


def test_line_health_and_exported_folders(spark, tmp_path):
    lines = spark.createDataFrame(
        [("d", "08", "log-1.json", 1, '{"traceId":"a"}'), ("d", "08", "log-1.json", 2, ""), ("d", "08", "x.json", 1, "")],
        "dt string, hh string, file_name string, line_no int, line string",
    )
    assert [tuple(r) for r in log_reports.line_health_per_hour(log_reports.classify_lines(lines)).collect()] == [("d", "08", 1, 1)]
    final = spark.createDataFrame(
        [("a", "1.1.1.1", None, "/", "GET", "{}", "{}", "200", 5, LOAD, "2024-01-22", "08")],
        "traceId string, clientIp string, time string, path string, method string, request string, response string, "
        "statusCode string, elapsedTimeMillis int, etl_cre_dtm timestamp, p_dt string, p_hh string",
    )
    out = str(tmp_path / "export")
    assert export_by_hour(final, out).collect() == final.collect()
    assert [p.name for p in tmp_path.iterdir() if not p.name.startswith(".")] == ["export"]
    with pytest.raises(FileExistsError):
        export_by_hour(final, out)
