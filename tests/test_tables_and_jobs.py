"""Staged table rewrites, create-or-merge, and scheduled replays on small built inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import tables
from ledgerline.operators.load_table import create_or_merge
from ledgerline.operators.tables import rewrite_table, save_table
from ledgerline.plans import ingest
from ledgerline.plans.ingest import audit_runs, catch_up, replay_bucketed, replay_schedule, version_history
from ledgerline.sources.logs import LogFeed

UTC = dt.timezone.utc


def lines_frame(spark):
    # Made-up feed for the test: three hours, a repeated trace and one ignored file.
    rows = [
        ("2024-01-21", "00", "log-a.json", 1, '{"traceId":"k1","statusCode":"201","elapsedTimeMillis":1}'),
        ("2024-01-21", "00", "log-a.json", 2, '{"traceId":"k2","statusCode":"201"}'),
        ("2024-01-21", "00", "log-a.json", 3, 'not json'),
        ("2024-01-21", "01", "log-b.json", 1, '{"traceId":"k1","statusCode":"200"}'),
        ("2024-01-21", "01", "retry-b.json", 1, '{"traceId":"k2","statusCode":"999"}'),
        ("2024-01-21", "02", "log-c.json", 1, '{"traceId":"k3","statusCode":"404"}'),
        ("2024-01-21", "02", "log-c.json", 2, '{"traceId":"k1","statusCode":"500"}'),
    ]
    return spark.createDataFrame(rows, "dt string, hh string, file_name string, line_no int, line string")


def schedule_frame(spark):
    runs = [
        (1, "2024-01-21", "00", dt.datetime(2024, 1, 21, 1, tzinfo=UTC)),
        (2, "2024-01-21", "01", dt.datetime(2024, 1, 21, 2, tzinfo=UTC)),
        (3, "2024-01-21", "03", dt.datetime(2024, 1, 21, 3, tzinfo=UTC)),
        (4, "2024-01-21", "02", dt.datetime(2024, 1, 21, 4, tzinfo=UTC)),
        (5, "2024-01-21", "00", dt.datetime(2024, 1, 21, 5, tzinfo=UTC)),
    ]
    return spark.createDataFrame(runs, "run_id long, base_dt string, p_hh string, loaded_at timestamp")


def stored_frame(spark):
    schema = ("traceId string, clientIp string, time string, path string, method string, request string, "
              "response string, statusCode string, elapsedTimeMillis int, p_dt string, p_hh string, etl_cre_dtm timestamp")
    at = dt.datetime(2024, 1, 20, tzinfo=UTC)
    rows = [("k9", None, None, None, None, None, None, "200", None, "2024-01-20", "00", at),
            ("k9", None, None, None, None, None, None, "201", None, "2024-01-20", "00", at),
            ("k2", None, None, None, None, None, None, "302", None, "2024-01-20", "00", at)]
    return spark.createDataFrame(rows, schema)


def table_rows(df):
    return sorted(((r.traceId, r.statusCode, r.p_hh) for r in df.collect()), key=repr)


def test_replay_matches_one_pass_catch_up_and_audits(spark):
    feed = LogFeed(spark, lines=lines_frame(spark))
    final = replay_schedule(spark, feed, schedule_frame(spark), "t_replay", stored_frame(spark))
    closed = catch_up(stored_frame(spark), feed.all_records(), schedule_frame(spark))
    assert table_rows(final) == table_rows(closed)
    # The re-run of hour 00 (run 5) overwrites k1's newer status, as load time is the version.
    assert ("k1", "201", "00") in table_rows(final)
    audit = {r.run_id: r for r in audit_runs(spark, "t_replay").collect()}
    assert audit[3].status == "no_files" and audit[3].batch_rows == 0
    assert audit[1].inserted == 2 and audit[1].replaced == 1 and audit[1].batch_rows == 3
    assert audit[5].table_rows == final.count()


def test_replay_resumes_after_a_stop(spark):
    feed = LogFeed(spark, lines=lines_frame(spark))
    schedule = schedule_frame(spark)
    replay_schedule(spark, feed, schedule.where("run_id <= 2"), "t_resume", stored_frame(spark))
    final = replay_schedule(spark, feed, schedule, "t_resume")
    assert sorted(r.run_id for r in audit_runs(spark, "t_resume").collect()) == [1, 2, 3, 4, 5]
    closed = catch_up(stored_frame(spark), feed.all_records(), schedule)
    assert table_rows(final) == table_rows(closed)


def test_bucketed_replay_equals_plain_replay(spark):
    feed = LogFeed(spark, lines=lines_frame(spark))
    # Many stored keys spread over all buckets, so most buckets are never touched by a batch.
    stored = stored_frame(spark).unionByName(
        spark.range(40).selectExpr(
            "concat('s', id) AS traceId", *[f"CAST(NULL AS {t}) AS {c}" for c, t in (
                ("clientIp", "string"), ("time", "string"), ("path", "string"), ("method", "string"),
                ("request", "string"), ("response", "string"))],
            "'200' AS statusCode", "CAST(NULL AS int) AS elapsedTimeMillis", "'2024-01-20' AS p_dt",
            "'01' AS p_hh", "TIMESTAMP '2024-01-20 01:00:00' AS etl_cre_dtm"))
    bucketed = replay_bucketed(spark, feed, schedule_frame(spark), "t_bkt", stored, n_buckets=16)
    closed = catch_up(stored, feed.all_records(), schedule_frame(spark))
    assert bucketed.count() == closed.count() == 45
    assert table_rows(bucketed) == table_rows(closed)
    assert bucketed.groupBy("traceId").agg(F.countDistinct("bucket").alias("b")).where("b > 1").count() == 0


def test_waiting_runs_write_each_touched_bucket_once_and_no_other(spark, monkeypatch):
    written = []

    def noted(rows, name, column, values):
        written.append(sorted(values))
        return tables.rewrite_partitions(rows, name, column, values)

    def bucket_files():
        files = spark.table("t_bkt_once").select("bucket", F.input_file_name().alias("file")).distinct()
        return {(r.bucket, r.file) for r in files.collect()}

    monkeypatch.setattr(ingest, "rewrite_partitions", noted)
    feed, runs = LogFeed(spark, lines=lines_frame(spark)), schedule_frame(spark)
    replay = lambda schedule: replay_bucketed(spark, feed, schedule, "t_bkt_once", stored_frame(spark), n_buckets=64)
    replay(runs.where("run_id <= 1"))
    before, one_key = bucket_files(), spark.table("t_bkt_once").where("traceId = 'k1'").first().bucket
    replay(runs.where("run_id <= 3"))  # run 2 has k1 alone, run 3 has no files
    assert {b for b, _ in bucket_files() ^ before} == {one_key} and written[1:] == [[one_key]]
    final = replay(runs)  # runs 4 and 5 both have k1
    touched = {r.bucket for r in final.where("traceId IS NULL OR traceId IN ('k1', 'k2', 'k3')").collect()}
    assert written[2:] == [sorted(touched)]
    assert table_rows(final) == table_rows(catch_up(stored_frame(spark), feed.all_records(), runs))
    replay(runs)
    assert len(written) == 3


def test_history_current_rows_equal_final_table(spark):
    feed = LogFeed(spark, lines=lines_frame(spark))
    history = version_history(stored_frame(spark), feed.all_records(), schedule_frame(spark))
    current = history.where("is_current").drop("valid_to", "is_current")
    closed = catch_up(stored_frame(spark), feed.all_records(), schedule_frame(spark))
    assert table_rows(current) == table_rows(closed)
    k1 = sorted(((r.etl_cre_dtm, r.statusCode) for r in history.where("traceId = 'k1'").collect()), key=repr)
    assert [s for _, s in k1] == ["201", "200", "500", "201"]


def test_first_load_keeps_duplicates_then_merge_collapses(spark):
    batch = stored_frame(spark)
    create_or_merge(batch, "t_first")
    assert spark.table("t_first").count() == 3
    create_or_merge(batch.limit(0), "t_first")
    assert spark.table("t_first").count() == 2


def test_a_failed_write_leaves_the_old_rows(spark):
    save_table(stored_frame(spark), "t_rewrite")
    bad = spark.table("t_rewrite").withColumn("statusCode", F.raise_error(F.lit("boom")))
    for write in (rewrite_table, save_table):
        with pytest.raises(Exception, match="boom"):
            write(bad, "t_rewrite")
        assert spark.table("t_rewrite").count() == 3


def test_rows_are_old_or_new_when_the_process_is_lost(spark, monkeypatch):
    save_table(stored_frame(spark), "t_lost")
    before = spark.table("t_lost")
    with monkeypatch.context() as broken:
        broken.setattr(tables, "_point_to", lambda *_: (_ for _ in ()).throw(RuntimeError("the process is gone")))
        with pytest.raises(RuntimeError):
            rewrite_table(before.where("traceId = 'k2'"), "t_lost")
    assert spark.table("t_lost").count() == 3
    shuffled = before.where("traceId = 'k2'").select(*reversed(before.columns))
    assert rewrite_table(shuffled, "t_lost").columns == before.columns
    assert table_rows(spark.table("t_lost")) == [("k2", "302", "00")]
    assert before.count() == 3  # a frame made earlier goes on with the rows that it was made from
    for n in (1, 2, 3):
        rewrite_table(spark.table("t_lost").withColumn("statusCode", F.lit(str(n))), "t_lost")
    assert spark.table("t_lost").first().statusCode == "3"


def test_a_saved_table_can_change_its_columns(spark):
    for rows in (spark.range(3), spark.range(2).selectExpr("id AS other", "id"), spark.range(4)):
        assert sorted(save_table(rows, "t_changing").collect()) == sorted(rows.collect())
    assert spark.catalog.getTable("t_changing").tableType == "MANAGED"
