"""Care of the log table: move old days to an archive, reconcile it with deliveries, rebuild it from files."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.payloads import payload_struct
from ledgerline.operators.load_table import replace_rows
from ledgerline.operators.tables import (
    drop_stage,
    rewrite_table,
    save_table,
    set_table_property,
    stage,
    table_exists,
    table_property,
)
from ledgerline.plans.ingest import STORED_COLUMNS, VERSION
from ledgerline.plans.log_jobs import feed_of, final_log_table, fresh_name, loaded_table, schedule_of
from ledgerline.sources.logs import LOG_FIELDS, LogFeed, event_time, is_log_file

#: Columns with the personal data of members.
PAYLOADS = ("request", "response")
#: Table property that holds the step, first day to stay and name of an unfinished move to the archive.
PENDING_MOVE = "ledgerline.pending_move"


def archive_old_days(spark: SparkSession, table: str, archive: str, days: int = 3) -> None:
    """Keep the last ``days`` batch dates in ``table`` and move older rows to ``archive``.

    Each move fills one partition of the archive, and only then do exactly those rows
    leave the table. The table's properties tell how far a move has come, so calling
    again after a stop completes it; a finished move leaves nothing to do.
    """
    columns = spark.table(table).columns
    if not table_exists(spark, archive):
        save_table(spark.table(table).limit(0).withColumn("move", F.lit("")), archive, partition_by=["move"])
    pending = table_property(spark, table, PENDING_MOVE)
    if pending is None:
        newest = spark.table(table).agg(F.max("p_dt")).first()[0]
        if newest is None:
            return
        first_day = (dt.date.fromisoformat(newest) - dt.timedelta(days=days - 1)).isoformat()
        if spark.table(table).where(F.col("p_dt") < first_day).isEmpty():
            return
        step, move = "copy", uuid.uuid4().hex
        set_table_property(spark, table, PENDING_MOVE, f"{step}|{first_day}|{move}")
    else:
        step, first_day, move = pending.split("|")
    old = F.coalesce(F.col("p_dt") < first_day, F.lit(False))
    if step == "copy":
        spark.sql(f"INSERT OVERWRITE TABLE {archive} PARTITION (move = '{move}') SELECT * FROM {{rows}}",
                  rows=spark.table(table).where(old))
        set_table_property(spark, table, PENDING_MOVE, f"remove|{first_day}|{move}")
    moved = spark.table(archive).where(F.col("move") == move).select(*columns)
    rows = spark.table(table)
    rewrite_table(rows.where(~old).unionByName(rows.where(old).exceptAll(moved)), table)
    set_table_property(spark, table, PENDING_MOVE, None)


def trace_places(records: DataFrame, table_rows: DataFrame) -> DataFrame:
    """Where each delivered trace of a folder is now: live, superseded by another folder's row, or missing."""
    delivered = records.where(F.col("traceId").isNotNull()).select("dt", "hh", "traceId").distinct()
    place = (
        F.when(F.col("p_dt").isNull(), "missing")
        .when((F.col("p_dt") == F.col("dt")) & (F.col("p_hh") == F.col("hh")), "live")
        .otherwise("superseded")
    )
    return delivered.join(table_rows, "traceId", "left").select("dt", "hh", "traceId", place.alias("place"))


def reconcile_folders(places: DataFrame, table_rows: DataFrame, schedule: DataFrame) -> DataFrame:
    """Per hour folder: scheduled runs, delivered traces by place, and table rows it did not deliver."""
    kinds = ["live", "superseded", "missing"]
    delivered = places.groupBy("dt", "hh").agg(
        F.count(F.lit(1)).alias("delivered"), *[F.count(F.when(F.col("place") == kind, 1)).alias(kind) for kind in kinds]
    )
    held = table_rows.groupBy(F.col("p_dt").alias("dt"), F.col("p_hh").alias("hh")).agg(F.count(F.lit(1)).alias("held"))
    runs = schedule.groupBy(F.col("base_dt").alias("dt"), F.col("p_hh").alias("hh")).agg(F.count(F.lit(1)).alias("runs"))
    joined = delivered.join(held, ["dt", "hh"], "full").join(runs, ["dt", "hh"], "left").na.fill(0)
    return joined.select("dt", "hh", "runs", "delivered", *kinds, (F.col("held") - F.col("live")).alias("unsourced"))


def rebuild_from_files(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Build the log table anew from the delivered files alone, with the file and line of each row.

    The latest folder that holds a trace gives its row; within a folder the record
    greatest in the log fields wins, then the later file and line. Load times follow the
    order of the folders. ``<table>_skipped`` lists folders without a log-*.json file.
    """
    files = spark.read.format("binaryFile").load(f"{root.rstrip('/')}/*/*/*").select(F.split("path", "/").alias("_p"))
    folders = files.groupBy(F.element_at("_p", -3).alias("dt"), F.element_at("_p", -2).alias("hh")).agg(
        F.max(is_log_file(F.element_at("_p", -1))).alias("_read"), F.count(F.lit(1)).alias("ignored_files")
    )
    save_table(folders.where(~F.col("_read")).drop("_read"), f"{table}_skipped")
    records = LogFeed(spark, root=root).all_records(("dt", "hh", "file_name", "line_no"))
    best = F.max(F.struct("dt", "hh", *LOG_FIELDS[1:], "file_name", "line_no"))
    hours = F.unix_date(F.col("dt").cast("date")) * 24 + F.col("hh").cast("int")
    loaded = F.timestamp_add("MICROSECOND", hours, F.lit(dt.datetime.now()))
    rebuilt = records.groupBy("traceId").agg(best.alias("_best")).select("traceId", "_best.*").withColumn(VERSION, loaded)
    named = rebuilt.withColumnsRenamed({"dt": "p_dt", "hh": "p_hh"})
    return save_table(named.select(*STORED_COLUMNS, "file_name", "line_no"), table)


def inactive_members(rows: DataFrame, days: int) -> DataFrame:
    """Members, by lower-cased email, whose last request lies over ``days`` days before anybody's latest.

    A member's requests are those with their email in either payload. Members without a
    readable time are not among them.
    """
    seen = rows.select(F.explode(F.array(*_members())).alias("member"), event_time(F.col("time")).alias("at"))
    last = seen.where("member IS NOT NULL AND at IS NOT NULL").groupBy("member").agg(F.max("at").alias("last"))
    latest = last.agg(F.max("last").alias("latest"))
    return last.join(F.broadcast(latest), F.col("last") < F.col("latest") - F.lit(dt.timedelta(days=days))).select("member")


def _members() -> list[Column]:
    """The member that each payload belongs to, null without an email."""
    return [F.lower(payload_struct(F.col(side))["email"]) for side in PAYLOADS]


def erase_members(spark: SparkSession, table: str, days: int = 3) -> DataFrame:
    """Empty every payload of members who have been inactive for over ``days`` days; requests stay.

    ``table`` is one that keeps its loads. They are replaced by the erased rows, so no
    earlier load goes on holding the data. Returns the rows with ``erased``, true where a
    payload was emptied. A second run finds nothing more to erase.
    """
    rows = spark.table(table)
    listed = stage(inactive_members(rows, days), "inactive-members")
    gone = spark.read.parquet(listed)
    marked = rows
    for side, member in zip(PAYLOADS, _members()):
        found = gone.select(F.col("member").alias(f"_{side}"))
        marked = marked.join(found, member == F.col(f"_{side}"), "left")
    emptied = {side: F.when(F.col(f"_{side}").isNotNull(), "{}").otherwise(F.col(side)) for side in PAYLOADS}
    erased = F.coalesce(*[f"_{side}" for side in PAYLOADS]).isNotNull()
    result = marked.withColumn("erased", erased).withColumns(emptied).select(*rows.columns, "erased")
    result = spark.read.parquet(stage(result, "erased"))
    replace_rows(result, table)
    drop_stage(spark, listed)
    return result


def member_erasure(spark: SparkSession, tables_dir: str, days: int = 3) -> DataFrame:
    """The log table after all scheduled loads, without the personal data of long-inactive members."""
    return erase_members(spark, loaded_table(spark, tables_dir), days)


def log_retention_archive(spark: SparkSession, tables_dir: str, days: int = 3) -> DataFrame:
    """The log table and its archive after a move, read back together."""
    table = fresh_name("log_ingest")
    save_table(final_log_table(spark, tables_dir), table)
    archive_old_days(spark, table, f"{table}_archive", days)
    live, archived = spark.table(table), spark.table(f"{table}_archive").drop("move")
    return live.withColumn("place", F.lit("live")).unionByName(archived.withColumn("place", F.lit("archive")))


def ingest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered traces against the final table per folder; missing ones are saved with their folder."""
    table = fresh_name("log_missing")
    final = final_log_table(spark, tables_dir).where(F.col("traceId").isNotNull()).select("traceId", "p_dt", "p_hh")
    rows = spark.read.parquet(stage(final, table))
    places = spark.read.parquet(stage(trace_places(feed_of(spark, tables_dir).all_records(), rows), table))
    save_table(places.where("place = 'missing'").drop("place"), table)
    return reconcile_folders(places, rows, schedule_of(spark, tables_dir))
