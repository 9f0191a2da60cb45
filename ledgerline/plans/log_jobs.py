"""Log ingest jobs over a folder of tables, as a data team runs them.

Each function takes a session and the folder holding the input tables
(``log_lines``, ``stored_logs``, ``ingest_runs`` as Parquet) and returns the
job's result as a DataFrame. ``log_lines`` is the landed form of the delivered
files: one row per physical line with its date folder, hour folder, file name
and line number. Catalog tables the jobs create get a fresh name per call, so
concurrent or repeated calls never clobber each other.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.merge import (
    PRIORITY,
    align_to_target,
    filter_and_drop,
    latest_per_key,
    union_sides,
)
from ledgerline.operators.numbering import number_versions
from ledgerline.operators.stamps import CURRENT_NAMES, EARLIER_NAMES, stamp_batch, stamp_load_time
from ledgerline.operators.load_table import add_columns, create_or_merge
from ledgerline.operators.tables import rewrite_table, save_table, table_exists
from ledgerline.plans.ingest import (
    KEY,
    STORED_COLUMNS,
    TIE_BREAK,
    VERSION,
    audit_runs,
    backfill_day,
    catch_up,
    ingest_hour,
    load_late_files,
    load_schedule,
    replay_bucketed,
    replay_schedule,
    stamped_hour,
    undo_runs,
)
from ledgerline.sources.logs import LOG_FIELDS, LogFeed, parse_log_records


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def fresh_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def feed_of(spark: SparkSession, tables_dir: str) -> LogFeed:
    return LogFeed(spark, lines=read_table(spark, tables_dir, "log_lines"))


def schedule_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ingest_runs")


def run_of(spark: SparkSession, tables_dir: str, run_id: int):
    row = schedule_of(spark, tables_dir).where(F.col("run_id") == run_id).first()
    if row is None:
        raise ValueError(f"no scheduled run {run_id}")
    return row


def stored_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_logs").select(*STORED_COLUMNS)


def final_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log table after every scheduled load, computed in one merge."""
    feed = feed_of(spark, tables_dir)
    return catch_up(stored_of(spark, tables_dir), feed.all_records(), schedule_of(spark, tables_dir))


def run_batch(spark: SparkSession, tables_dir: str, run_id: int = 1) -> DataFrame:
    """The stamped records of one scheduled run."""
    run = run_of(spark, tables_dir, run_id)
    return stamped_hour(feed_of(spark, tables_dir), run["base_dt"], run["p_hh"], run["loaded_at"])


# ---- scans -----------------------------------------------------------------

def scan_all_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-blank line of the feed under the fixed nine-field schema."""
    return parse_log_records(read_table(spark, tables_dir, "log_lines"))


def scan_hour(spark: SparkSession, tables_dir: str, day: str = "2024-01-22", hour: int | str = 8) -> DataFrame:
    """The records of exactly the log-*.json files of one hour folder."""
    return feed_of(spark, tables_dir).hour(day, hour)


def stored_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored log table held in the catalog, read whole."""
    name = fresh_name("stored_logs")
    save_table(read_table(spark, tables_dir, "stored_logs"), name)
    return spark.table(name)


def save_stored_table(spark: SparkSession, tables_dir: str, name: str = "log_ingest") -> DataFrame:
    """Create or replace a managed table from stored_logs and read it back."""
    return save_table(read_table(spark, tables_dir, "stored_logs"), name)


def dedup_stored_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite a catalog table of stored_logs to its newest row per traceId, in place."""
    name = fresh_name("log_rewrite")
    table = save_table(read_table(spark, tables_dir, "stored_logs"), name)
    return rewrite_table(latest_per_key(table, KEY, VERSION, TIE_BREAK), name)


# ---- stamping and merge steps ----------------------------------------------

def stamp_hour(spark: SparkSession, tables_dir: str, day: str = "2024-01-22", hour: int | str = 8) -> DataFrame:
    """One hour's records with the batch date and hour stamped from the arguments."""
    return stamp_batch(scan_hour(spark, tables_dir, day, hour), day, hour)


def stamp_run_load_time(spark: SparkSession, tables_dir: str, run_id: int = 1) -> DataFrame:
    """One run's records, all carrying that run's load time."""
    run = run_of(spark, tables_dir, run_id)
    return stamp_load_time(feed_of(spark, tables_dir).hour(run["base_dt"], run["p_hh"]), run["loaded_at"])


def align_run_to_stored(spark: SparkSession, tables_dir: str, run_id: int = 1) -> DataFrame:
    """A run's batch, shuffled in column order and with an extra column, aligned to the table."""
    batch = run_batch(spark, tables_dir, run_id).withColumn("file_name", F.lit("unknown"))
    reversed_batch = batch.select(*reversed(batch.columns))
    return align_to_target(reversed_batch, read_table(spark, tables_dir, "stored_logs").columns)


def stored_server_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows with status '500', without the batch folder columns."""
    return filter_and_drop(read_table(spark, tables_dir, "stored_logs"), "statusCode", "500", ["p_dt", "p_hh"])


def union_stored_and_run(spark: SparkSession, tables_dir: str, run_id: int = 1) -> DataFrame:
    """Stored rows plus one run's stamped batch, duplicates kept."""
    stored = stored_of(spark, tables_dir)
    return stored.unionByName(align_to_target(run_batch(spark, tables_dir, run_id), stored.columns))


def rank_run_versions(spark: SparkSession, tables_dir: str, run_id: int = 1) -> DataFrame:
    """Stored and batch rows of one run numbered per traceId, newest first."""
    both = union_sides(stored_of(spark, tables_dir), run_batch(spark, tables_dir, run_id), STORED_COLUMNS)
    return number_versions(both, KEY, VERSION, TIE_BREAK, PRIORITY).drop(PRIORITY)


def latest_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """stored_logs reduced to the newest whole row per traceId."""
    return latest_per_key(stored_of(spark, tables_dir), KEY, VERSION, TIE_BREAK)


def upsert_run(spark: SparkSession, tables_dir: str, run_id: int = 1) -> DataFrame:
    """stored_logs merged with one run's batch, keep-the-latest by load time; stored rows are not moved."""
    name = fresh_name("log_upsert")
    create_or_merge(stored_of(spark, tables_dir), name, KEY, VERSION, TIE_BREAK)
    return create_or_merge(run_batch(spark, tables_dir, run_id), name, KEY, VERSION, TIE_BREAK)


def upsert_run_batch_wins(spark: SparkSession, tables_dir: str, run_id: int = 1) -> DataFrame:
    """A table without load times merged with one run's batch, the batch winning."""
    run = run_of(spark, tables_dir, run_id)
    stored = stored_of(spark, tables_dir).drop(VERSION)
    batch = stamped_hour(feed_of(spark, tables_dir), run["base_dt"], run["p_hh"], with_load_time=False)
    name = fresh_name("log_upsert")
    create_or_merge(stored, name, KEY, None, TIE_BREAK)
    return create_or_merge(batch, name, KEY, None, TIE_BREAK)


# ---- whole jobs ---------------------------------------------------------------

def hourly_ingest(spark: SparkSession, tables_dir: str, run_id: int = 1) -> DataFrame:
    """One scheduled hourly load into a catalog table seeded with stored_logs."""
    run = run_of(spark, tables_dir, run_id)
    name = fresh_name("log_ingest")
    create_or_merge(stored_of(spark, tables_dir), name)
    return ingest_hour(spark, feed_of(spark, tables_dir), run["base_dt"], run["p_hh"], name, run["loaded_at"])


def first_load(spark: SparkSession, tables_dir: str, run_id: int = 1) -> DataFrame:
    """The first hourly load, creating the table from the stamped batch as delivered."""
    run = run_of(spark, tables_dir, run_id)
    name = fresh_name("log_ingest")
    if table_exists(spark, name):
        raise RuntimeError(f"{name} exists already")
    return ingest_hour(spark, feed_of(spark, tables_dir), run["base_dt"], run["p_hh"], name, run["loaded_at"])


def two_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs 1 and 2 into an absent table: the first creates it, the second merges."""
    name = fresh_name("log_ingest")
    feed = feed_of(spark, tables_dir)
    for run_id in (1, 2):
        run = run_of(spark, tables_dir, run_id)
        ingest_hour(spark, feed, run["base_dt"], run["p_hh"], name, run["loaded_at"])
    return spark.table(name)


def earlier_ingest(spark: SparkSession, tables_dir: str, run_id: int = 1) -> DataFrame:
    """Earlier layout: no load time stored, the incoming batch wins on collisions."""
    run = run_of(spark, tables_dir, run_id)
    name = fresh_name("log_ingest_earlier")
    seed = stored_of(spark, tables_dir).drop(VERSION).withColumnsRenamed(
        {"p_dt": EARLIER_NAMES[0], "p_hh": EARLIER_NAMES[1]}
    )
    tie_break = tuple(LOG_FIELDS) + EARLIER_NAMES
    create_or_merge(seed, name, KEY, None, tie_break)
    batch = stamped_hour(feed_of(spark, tables_dir), run["base_dt"], run["p_hh"],
                         names=EARLIER_NAMES, with_load_time=False)
    return create_or_merge(batch, name, KEY, None, tie_break)


def loaded_table(spark: SparkSession, tables_dir: str) -> str:
    """Name of a new log table that holds stored_logs and every scheduled load."""
    name = fresh_name("log_ingest")
    load_schedule(spark, feed_of(spark, tables_dir), schedule_of(spark, tables_dir), name, stored_of(spark, tables_dir))
    return name


def replay_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scheduled load in run order against a table seeded with stored_logs."""
    return replay_schedule(spark, feed_of(spark, tables_dir), schedule_of(spark, tables_dir),
                           fresh_name("log_ingest"), stored_of(spark, tables_dir))


def replay_runs_by_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scheduled load, keeping per trace the record with the latest event time."""
    return load_schedule(spark, feed_of(spark, tables_dir), schedule_of(spark, tables_dir),
                         fresh_name("log_ingest_evt"), stored_of(spark, tables_dir),
                         version="time", tie_break=(VERSION,) + TIE_BREAK, batch_first=False)


def replay_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scheduled load: rows read, keys inserted, replaced and kept, table size after."""
    name = loaded_table(spark, tables_dir)
    return save_table(audit_runs(spark, name), f"{name}_audit")


def undo_faulty_runs(spark: SparkSession, tables_dir: str, run_ids: tuple[int, ...] = (40, 55)) -> DataFrame:
    """The log table after all scheduled loads, with some of them taken out again."""
    return undo_runs(spark, loaded_table(spark, tables_dir), run_ids)


def load_with_new_fields(
    spark: SparkSession, tables_dir: str, fields: tuple[str, ...] = ("userAgent", "region")
) -> DataFrame:
    """All scheduled loads into a log table that first gains columns for newly delivered fields."""
    name = fresh_name("log_ingest_wide")
    create_or_merge(stored_of(spark, tables_dir), name)
    add_columns(spark, name, fields)
    tie_break = (*LOG_FIELDS, *fields, *CURRENT_NAMES)
    return load_schedule(spark, feed_of(spark, tables_dir), schedule_of(spark, tables_dir), name,
                         tie_break=tie_break, more_fields=fields)


def replay_in_buckets(spark: SparkSession, tables_dir: str, n_buckets: int = 64) -> DataFrame:
    """Every scheduled load into a key-bucketed table, rewriting only touched buckets."""
    table = replay_bucketed(spark, feed_of(spark, tables_dir), schedule_of(spark, tables_dir),
                            fresh_name("log_ingest_bkt"), stored_of(spark, tables_dir), n_buckets)
    return table.select(*STORED_COLUMNS, "bucket")


def backfill(spark: SparkSession, tables_dir: str, day: str = "2024-01-22",
             loaded_at: dt.datetime = dt.datetime(2024, 1, 25, 12, 0, 0, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Every hour folder of one date loaded in hour order, as a backfill."""
    return backfill_day(spark, feed_of(spark, tables_dir), day, fresh_name("log_backfill"), loaded_at,
                        stored_of(spark, tables_dir))


def final_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct keys (null is one) and rows with status '200' of the final table."""
    final = final_log_table(spark, tables_dir)
    null_key = F.max(F.col("traceId").isNull().cast("long"))
    return final.agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_distinct("traceId") + F.coalesce(null_key, F.lit(0))).alias("distinct_keys"),
        F.count(F.when(F.col("statusCode") == "200", 1)).alias("rows_200"),
    )


# ---- stand-ins on the shared events table ------------------------------------

def events_two_batch_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two overlapping log batches from events merged keep-the-latest; rows per status."""
    from ledgerline.plans.standins import status_counts, two_batch_upsert

    events = read_table(spark, tables_dir, "events")
    return status_counts(two_batch_upsert(events, fresh_name("events_logs")))


def events_latest_per_user_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest event per user and event type."""
    from ledgerline.plans.standins import latest_event_per_user_type

    return latest_event_per_user_type(read_table(spark, tables_dir, "events"))
