"""Structured Streaming over the log feed and the sales feed.

Log files are read as a file stream of ``<root>/<dt>/<hh>/log-*.json``, and
every line keeps its folder and file name. Hour folders arrive in (dt, hh)
order. Every job processes a
micro-batch in ``foreachBatch`` with the batch's folders taken in order, so a
micro-batch holding several folders gives the same result as one micro-batch
per folder, and results never depend on where the batch boundaries fall.
Progress (which files were read) lives in the checkpoint; the sinks are
catalog tables written idempotently, so a restart neither loses nor repeats
a file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.load_table import create_or_merge
from ledgerline.operators.tables import rewrite_table, save_table, stage, table_exists
from ledgerline.plans.ingest import KEY, STORED_COLUMNS, TIE_BREAK, VERSION
from ledgerline.plans.log_reports import all_null, is_server_error
from ledgerline.plans.retail import line_revenue
from ledgerline.sources.logs import LOG_FILE_GLOB, event_time, hour_of, parse_log_records

def log_line_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                    numbered: bool = False) -> DataFrame:
    """A stream of raw log lines (dt, hh, file_name, line) from log-*.json files.

    With ``numbered`` lines also carry their line_no. Each file is then read
    whole and split on ``\\n``, so it must fit in an executor's memory.
    """
    reader = spark.readStream.format("text").option("wholetext", numbered).option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(f"{root.rstrip('/')}/*/*/{LOG_FILE_GLOB}")
    parts = F.split(F.col("_metadata.file_path"), "/")
    folder = [F.element_at(parts, i).alias(name) for i, name in ((-3, "dt"), (-2, "hh"), (-1, "file_name"))]
    if not numbered:
        return files.select(*folder, F.col("value").alias("line"))
    lines = files.select(*folder, F.posexplode(F.split(F.col("value"), "\n")).alias("_pos", "line"))
    return lines.select("dt", "hh", "file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "line")


def folder_order(batch: DataFrame) -> DataFrame:
    """The batch's distinct folders with their position (1..n) in (dt, hh) order.

    One row per folder of one micro-batch, so it is small by construction.
    """
    folders = batch.select("dt", "hh").distinct()
    return folders.withColumn("_folder", F.row_number().over(Window.orderBy("dt", "hh")))


def _run(query_builder, checkpoint: str):
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def current_table(spark: SparkSession, *tables: str) -> DataFrame:
    """Tables a stream's micro-batches rewrote, with this session's file listing refreshed."""
    for t in tables:
        spark.catalog.refreshTable(t)
    return spark.table(tables[0])


# ---- continuous ingest ----------------------------------------------------------

def merge_folders(batch_lines: DataFrame, table: str, loaded_at: dt.datetime | None = None) -> None:
    """Merge one micro-batch of log lines into ``table``, folder by folder in order.

    Folder i of the batch is stamped with its dt and hh and load time
    ``loaded_at`` + i microseconds (default: now), so later folders win, then
    the whole batch is merged keep-the-latest in one pass.
    """
    spark = batch_lines.sparkSession
    records = parse_log_records(batch_lines, keep=["dt", "hh"])
    base = F.lit(loaded_at).cast("timestamp") if loaded_at else F.current_timestamp()
    order = folder_order(batch_lines)
    stamped = records.join(order, ["dt", "hh"]).select(
        *[F.col(c) for c in STORED_COLUMNS[:9]],
        F.col("dt").alias("p_dt"),
        F.col("hh").alias("p_hh"),
        F.timestamp_add("MICROSECOND", F.col("_folder"), base).alias(VERSION),
    )
    create_or_merge(stamped, table, KEY, VERSION, TIE_BREAK)


def stream_log_ingest(spark: SparkSession, root: str, table: str, checkpoint: str,
                      initial: DataFrame | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest every log-*.json file that has arrived under ``root`` into ``table``.

    Runs the stream until the available files are processed (call again as
    folders arrive; the checkpoint makes it resume where it stopped).
    """
    if not table_exists(spark, table):
        if initial is None:
            raise ValueError(f"table {table} does not exist and no initial rows were given")
        create_or_merge(initial.select(*STORED_COLUMNS), table)
    lines = log_line_stream(spark, root, max_files_per_trigger)
    _run(lines.writeStream.foreachBatch(lambda df, _epoch: merge_folders(df, table)), checkpoint)
    return current_table(spark, table)


# ---- status counts with a watermark ---------------------------------------------

# Each table is partitioned by micro-batch, so a repeated micro-batch replaces its own rows.
COUNTS_SCHEMA = "window_start timestamp_ntz, statusCode string, records bigint, batch_id bigint"
FOLDERS_SCHEMA = "dt string, hh string, max_event_time timestamp_ntz, dropped bigint, batch_id bigint"


def _replace_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Make ``rows`` the only rows that ``table`` holds for a micro-batch."""
    rows.sparkSession.sql(
        f"INSERT OVERWRITE TABLE {table} PARTITION (batch_id = {int(batch_id)}) SELECT * FROM {{rows}}", rows=rows
    )


def count_with_watermark(batch_lines: DataFrame, batch_id: int, counts_table: str, folders_table: str,
                         delay_hours: int = 2) -> None:
    """Store one micro-batch's on-time records, counted per event hour and status.

    The watermark of a folder is the greatest event time of all earlier folders
    (those of earlier micro-batches, kept in ``folders_table``, and earlier ones
    of this batch) minus ``delay_hours``. Records below it are not counted;
    ``folders_table`` says how many there were per folder. Running a
    micro-batch again gives the same tables.
    """
    spark = batch_lines.sparkSession
    for t in (counts_table, folders_table):
        spark.catalog.refreshTable(t)
    timed = parse_log_records(batch_lines, keep=["dt", "hh"]).withColumn("_t", event_time(F.col("time"))) \
        .where(F.col("_t").isNotNull())
    prior = spark.table(folders_table).where(F.col("batch_id") < batch_id).select(F.max("max_event_time")).scalar()
    per_folder = timed.groupBy("dt", "hh").agg(F.max("_t").alias("max_event_time"))
    earlier = Window.orderBy("dt", "hh").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.greatest(F.max("max_event_time").over(earlier), prior)
    marks = per_folder.withColumn("_mark", seen - F.lit(dt.timedelta(hours=delay_hours)))
    late = F.coalesce(F.col("_t") < F.col("_mark"), F.lit(False))
    judged = timed.join(marks, ["dt", "hh"]).withColumn("_late", late)
    kept = judged.where(~F.col("_late")).groupBy(hour_of(F.col("_t")).alias("window_start"), "statusCode").agg(
        F.count(F.lit(1)).alias("records")
    )
    _replace_batch(kept, counts_table, batch_id)
    folders = judged.groupBy("dt", "hh", "max_event_time").agg(F.count(F.when(F.col("_late"), 1)).alias("dropped"))
    _replace_batch(folders, folders_table, batch_id)


def status_counts(spark: SparkSession, prefix: str) -> DataFrame:
    """On-time records per event hour and status over all micro-batches so far."""
    return current_table(spark, f"{prefix}_counts").groupBy("window_start", "statusCode").agg(
        F.sum("records").alias("records")
    )


def stream_status_counts(spark: SparkSession, root: str, prefix: str, checkpoint: str) -> DataFrame:
    """Streaming count of on-time log records per event hour and status.

    Keeps ``<prefix>_counts`` and, with the records dropped as late per folder,
    ``<prefix>_folders``. Both belong to the one ``checkpoint`` that numbers the
    micro-batches.
    """
    counts, folders = f"{prefix}_counts", f"{prefix}_folders"
    for table, schema in ((counts, COUNTS_SCHEMA), (folders, FOLDERS_SCHEMA)):
        if not table_exists(spark, table):
            save_table(spark.createDataFrame([], schema), table, partition_by=["batch_id"])
    lines = log_line_stream(spark, root)
    _run(lines.writeStream.foreachBatch(lambda df, i: count_with_watermark(df, i, counts, folders)), checkpoint)
    return status_counts(spark, prefix)


# ---- first record per trace -----------------------------------------------------

DEDUP_COLUMNS = STORED_COLUMNS[:9] + ["dt", "hh"]


def emit_first_records(batch_lines: DataFrame, out_table: str) -> None:
    """Append, for each trace not yet emitted, its first record of this micro-batch.

    "First" is the least (dt, hh, file_name, line_no). The minimum is a
    two-phase aggregation, and traces already in ``out_table`` are skipped,
    which also makes a repeated micro-batch harmless.
    """
    spark = batch_lines.sparkSession
    spark.catalog.refreshTable(out_table)
    records = parse_log_records(batch_lines, keep=["dt", "hh", "file_name", "line_no"]).where(
        F.col("traceId").isNotNull()
    )
    first = records.groupBy("traceId").agg(
        F.min(F.struct("dt", "hh", "file_name", "line_no", *STORED_COLUMNS[1:9])).alias("_f")
    ).select("traceId", *[F.col("_f")[c].alias(c) for c in STORED_COLUMNS[1:9]], "_f.dt", "_f.hh")
    fresh = first.join(spark.table(out_table).select("traceId"), "traceId", "left_anti")
    path = stage(fresh.select(*DEDUP_COLUMNS), "stream-dedup")
    spark.read.parquet(path).write.mode("append").saveAsTable(out_table)


def stream_trace_dedup(spark: SparkSession, root: str, out_table: str, checkpoint: str) -> DataFrame:
    """Pass on only the first record of each trace; returns the emitted records."""
    if not table_exists(spark, out_table):
        schema = T.StructType([T.StructField(c, T.IntegerType() if c == "elapsedTimeMillis" else T.StringType())
                               for c in DEDUP_COLUMNS])
        save_table(spark.createDataFrame([], schema), out_table)
    lines = log_line_stream(spark, root, numbered=True)
    _run(lines.writeStream.foreachBatch(lambda df, _e: emit_first_records(df, out_table)), checkpoint)
    return current_table(spark, out_table)


# ---- server error alerts --------------------------------------------------------

ALERT_SCHEMA = "dt string, hh string, records bigint, server_errors bigint, error_share double"


def raise_alerts(folder_totals: DataFrame, alerts_table: str, threshold: float) -> None:
    """Replace the alert rows of the folders in this update, keeping those above ``threshold``."""
    spark = folder_totals.sparkSession
    spark.catalog.refreshTable(alerts_table)
    updated = folder_totals.withColumn("error_share", F.col("server_errors") / F.col("records"))
    fresh = updated.where(F.col("error_share") > threshold)
    keep = spark.table(alerts_table).join(updated.select("dt", "hh"), ["dt", "hh"], "left_anti")
    rewrite_table(keep.unionByName(fresh.select(*keep.columns)), alerts_table)


def stream_error_alerts(spark: SparkSession, root: str, alerts_table: str, checkpoint: str,
                        threshold: float = 0.1) -> DataFrame:
    """Alert on hour folders whose share of server errors exceeds ``threshold``.

    Per-folder totals are a native stateful streaming aggregation (update
    mode), so a folder split over several micro-batches is still judged on
    all of its records.
    """
    if not table_exists(spark, alerts_table):
        save_table(spark.createDataFrame([], ALERT_SCHEMA), alerts_table)
    records = parse_log_records(log_line_stream(spark, root), keep=["dt", "hh"]).where(~all_null())
    totals = records.groupBy("dt", "hh").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(is_server_error(F.col("statusCode")), 1)).alias("server_errors"),
    )
    sink = totals.writeStream.outputMode("update").foreachBatch(
        lambda df, _e: raise_alerts(df, alerts_table, threshold)
    )
    _run(sink, checkpoint)
    return current_table(spark, alerts_table)


# ---- running store totals -------------------------------------------------------

SALES_SCHEMA = "Date string, Price double, Product_ID string, Quantity bigint, Store_ID string"


def stream_store_totals(spark: SparkSession, source: str, totals_table: str, checkpoint: str,
                        max_files_per_trigger: int | None = 1) -> DataFrame:
    """Running records, units and revenue per store over a stream of sales JSON Lines files.

    A native stateful aggregation keeps the totals in the checkpointed state
    store; each micro-batch rewrites the totals table from the complete
    result, so order and batching never change the final table.
    """
    reader = spark.readStream.schema(SALES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    sales = reader.json(source)
    totals = sales.where(F.col("Store_ID").isNotNull()).groupBy("Store_ID").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("Quantity").alias("units"),
        F.sum(line_revenue()).alias("revenue"),
    )

    def publish(df: DataFrame, _epoch: int) -> None:
        out = df.select("Store_ID", "records", F.col("units").cast("bigint").alias("units"),
                        F.col("revenue").cast("decimal(38,2)").alias("revenue"))
        save_table(out, totals_table)

    _run(totals.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return current_table(spark, totals_table)
