"""Merge semantics on small hand-built rows, odd rows included."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.operators.merge import align_to_target, latest_per_key, rank_versions, union_sides, upsert
from ledgerline.plans.ingest import KEY, STORED_COLUMNS, TIE_BREAK, VERSION

T1 = dt.datetime(2024, 1, 1, 1, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2024, 1, 1, 2, tzinfo=dt.timezone.utc)
SCHEMA = ("traceId string, clientIp string, time string, path string, method string, request string, "
          "response string, statusCode string, elapsedTimeMillis int, p_dt string, p_hh string, etl_cre_dtm timestamp")


def row(key, status, at, ms=1, hh="00"):
    return (key, "10.0.0.1", "2024-01-01T00:00:00.000000", "/x", "GET", "{}", "{}", status, ms, "2024-01-01", hh, at)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def statuses(df):
    return sorted((r.traceId, r.statusCode) for r in df.select("traceId", "statusCode").collect())


def test_newer_batch_replaces_and_keys_are_kept(spark):
    stored = frame(spark, [row("k1", "201", T1), row("k2", "201", T1)])
    batch = frame(spark, [row("k1", "200", T2), row("k3", "200", T2)])
    merged = upsert(stored, batch, KEY, VERSION, TIE_BREAK)
    assert statuses(merged) == [("k1", "200"), ("k2", "201"), ("k3", "200")]


def test_older_batch_leaves_stored_row(spark):
    stored = frame(spark, [row("k1", "201", T2)])
    batch = frame(spark, [row("k1", "200", T1)])
    assert statuses(upsert(stored, batch, KEY, VERSION, TIE_BREAK)) == [("k1", "201")]


def test_equal_versions_go_to_the_batch(spark):
    stored = frame(spark, [row("k1", "500", T1)])
    batch = frame(spark, [row("k1", "200", T1)])
    assert statuses(upsert(stored, batch, KEY, VERSION, TIE_BREAK)) == [("k1", "200")]


def test_null_version_loses(spark):
    stored = frame(spark, [row("k1", "201", T1)])
    batch = frame(spark, [row("k1", "200", None)])
    assert statuses(upsert(stored, batch, KEY, VERSION, TIE_BREAK)) == [("k1", "201")]


def test_null_keys_collapse_into_one(spark):
    stored = frame(spark, [row(None, "201", T1), row(None, "500", T1)])
    batch = frame(spark, [row(None, None, T2)])
    merged = upsert(stored, batch, KEY, VERSION, TIE_BREAK)
    assert merged.count() == 1 and merged.first().statusCode is None


def test_duplicates_in_one_batch_pick_the_greatest_fields(spark):
    batch = frame(spark, [row("k1", "200", T1, ms=5), row("k1", "200", T1, ms=7), row("k1", "200", T1, ms=None)])
    latest = latest_per_key(batch, KEY, VERSION, TIE_BREAK)
    assert [r.elapsedTimeMillis for r in latest.collect()] == [7]


def test_winner_replaces_whole_row_nulls_included(spark):
    stored = frame(spark, [row("k1", "201", T1, ms=9)])
    batch = frame(spark, [row("k1", "200", T2, ms=None)])
    assert upsert(stored, batch, KEY, VERSION, TIE_BREAK).first().elapsedTimeMillis is None


def test_batch_wins_without_version(spark):
    stored = frame(spark, [row("k1", "201", T2)]).drop(VERSION)
    batch = frame(spark, [row("k1", "200", T1)]).drop(VERSION)
    assert statuses(upsert(stored, batch, KEY, None, TIE_BREAK)) == [("k1", "200")]


def test_replaying_a_batch_changes_nothing(spark):
    stored = frame(spark, [row("k1", "201", T1), row("k2", "201", T1)])
    batch = frame(spark, [row("k1", "200", T2), row("k1", "404", T2)])
    once = upsert(stored, batch, KEY, VERSION, TIE_BREAK)
    twice = upsert(once, batch, KEY, VERSION, TIE_BREAK)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_repartitioning_changes_nothing(spark):
    rows = [row(f"k{i % 7}", str(200 + i % 3), T1 if i % 2 else T2, ms=i) for i in range(60)]
    stored = frame(spark, rows[:30])
    batch = frame(spark, rows[30:])
    a = upsert(stored, batch, KEY, VERSION, TIE_BREAK)
    b = upsert(stored.repartition(5), batch.repartition(3), KEY, VERSION, TIE_BREAK)
    assert sorted(a.collect()) == sorted(b.collect())


def test_rank_versions_numbers_without_gaps(spark):
    stored = frame(spark, [row("k1", "201", T1), row("k1", "201", T1)])
    batch = frame(spark, [row("k1", "200", T2)])
    both = union_sides(stored, batch, STORED_COLUMNS)
    ranked = rank_versions(both, KEY, VERSION, TIE_BREAK, "_side_priority")
    ranks = sorted((r.rn, r.statusCode) for r in ranked.collect())
    assert ranks == [(1, "200"), (2, "201"), (3, "201")]


def test_align_to_target_drops_extra_and_rejects_missing(spark):
    batch = frame(spark, [row("k1", "200", T1)]).withColumn("extra", F.lit(1))
    reordered = batch.select(*reversed(batch.columns))
    assert align_to_target(reordered, STORED_COLUMNS).columns == STORED_COLUMNS
    try:
        align_to_target(batch.drop("p_hh"), STORED_COLUMNS)
    except ValueError:
        pass
    else:
        raise AssertionError("a missing column must raise")
